"""Actual stays: an entry and the exit that follows it, past midnight too.

The exposure rule never pairs entries with exits. Crowd counts need pairs, and so
does a check of where the rule misjudges people. A stay is an entry and an exit of
one person at one venue with no other event of theirs there in between. The exit is
on the same or the next calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.config import CHECK_IN, CHECK_OUT
from venuetrace.operators.exposure import exposure_evidence


def actual_stays(visits: DataFrame) -> DataFrame:
    """``person_id, location, entry_ts, exit_ts`` of every stay; log order and repeated rows change nothing.

    An instant with both an entry and an exit is a stay of no length, and also ends
    the stay before it and begins the next. The log is dealt once, by person, venue and
    day, so a frequent visitor is spread over many tasks. Only an entry that ends its
    day and an exit that begins one are looked at again, to find stays past midnight.
    """
    has = lambda status: F.max(F.col("status") == status)
    day = ["person_id", "location", "day"]
    log = visits.select("person_id", "location", F.to_date("event_ts").alias("day"), "event_ts", "status").repartition(*day)
    instants = log.groupBy(*day, "event_ts").agg(has(CHECK_IN).alias("enters"), has(CHECK_OUT).alias("leaves"))
    order = Window.partitionBy(*day).orderBy("event_ts")
    following = F.lead(F.struct("event_ts", "leaves")).over(order)
    seen = instants.withColumns({"following": following, "place": F.row_number().over(order)})
    exits = F.array(
        F.when(F.col("leaves"), F.col("event_ts")), F.when(F.col("following.leaves"), F.col("following.event_ts"))
    )
    stays = seen.where("enters").select("person_id", "location", F.col("event_ts").alias("entry_ts"), F.explode(exits).alias("exit_ts"))
    last_entry = F.when(F.col("enters") & F.col("following").isNull(), F.col("event_ts"))
    first_exit = F.when(F.col("leaves") & (F.col("place") == 1), F.col("event_ts"))
    ends = F.array(
        F.struct(F.col("day").alias("night"), last_entry.alias("entry_ts"), F.lit(None).cast("timestamp_ntz").alias("exit_ts")),
        F.struct(F.date_sub("day", 1).alias("night"), F.lit(None).cast("timestamp_ntz").alias("entry_ts"), first_exit.alias("exit_ts")),
    )
    ends = seen.where(last_entry.isNotNull() | first_exit.isNotNull()).select("person_id", "location", F.inline(ends))
    nights = ends.where("entry_ts IS NOT NULL OR exit_ts IS NOT NULL").groupBy("person_id", "location", "night")
    overnight = nights.agg(F.max("entry_ts").alias("entry_ts"), F.max("exit_ts").alias("exit_ts")).where("entry_ts IS NOT NULL").drop("night")
    return stays.unionByName(overnight).where(F.col("exit_ts").isNotNull())


def _by_date(stays: DataFrame) -> DataFrame:
    """A row for each calendar date of a stay, with ``event_date``."""
    first, last = F.to_date("entry_ts"), F.to_date("exit_ts")
    return stays.withColumn("event_date", F.explode(F.array_distinct(F.array(first, last))))


def venue_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Per venue and date: the distinct people inside, the most at one instant, and the first such instant.

    Both ends of a stay count as inside. Someone who leaves and enters at one instant
    counts once. Events are summed per instant before the sweep, so even the busiest
    venue has at most one row for each instant of a day.
    """
    place = ["location", "event_date"]
    midnight = F.col("event_date").cast("timestamp_ntz")
    pieces = _by_date(actual_stays(visits)).select(
        "person_id", *place, F.greatest("entry_ts", midnight).alias("begin"), F.col("exit_ts").alias("end")
    )
    goes_on = F.col("end") > F.col("begin")
    today = F.to_date("end") == F.col("event_date")
    turn = lambda at, was_in, stays_in: F.struct(F.col(at).alias("at"), was_in.alias("was_in"), stays_in.alias("stays_in"))
    turns = F.array(turn("begin", F.lit(False), goes_on), F.when(goes_on & today, turn("end", F.lit(True), F.lit(False))))
    # What an instant changes for one person: stays that touch are one presence.
    turns = pieces.where("location IS NOT NULL").select("person_id", *place, F.inline(turns)).where("at IS NOT NULL")
    turns = turns.repartition("person_id", *place).groupBy("person_id", *place, "at").agg(F.max("was_in").alias("was_in"), F.max("stays_in").alias("stays_in"))
    own = Window.partitionBy("person_id", *place).orderBy("at")
    turns = turns.withColumn("again", F.row_number().over(own) > 1)
    change = lambda flag: F.sum((~F.col(flag)).cast("long"))
    steps = turns.groupBy(*place, "at").agg(change("was_in").alias("came"), change("stays_in").alias("went"), change("again").alias("people"))
    so_far = Window.partitionBy(*place).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inside = F.sum("came").over(so_far) - F.sum("went").over(so_far) + F.col("went")
    peak = F.min(F.struct((-F.col("inside")).alias("negated"), "at"))
    peaks = steps.withColumn("inside", inside).groupBy(*place).agg(F.sum("people").alias("people"), peak.alias("peak"))
    return peaks.select(*place, "people", (-F.col("peak.negated")).alias("peak_people"), F.col("peak.at").alias("peak_ts"))


def ids_in_two_places(visits: DataFrame) -> DataFrame:
    """IDs that were inside two or more venues at once for longer than an instant, so several people may use them.

    Returns ``person_id, overlap_seconds, most_venues, first_ts``. Stays are cut at
    midnight and swept by person and date, which spreads a frequent visitor over many
    tasks. Stays at one venue touch at most, so the stays open at a time are venues.
    """
    midnight = F.col("event_date").cast("timestamp_ntz")
    begin, end = F.greatest("entry_ts", midnight), F.least("exit_ts", midnight + F.expr("INTERVAL 1 DAY"))
    pieces = _by_date(actual_stays(visits)).select("person_id", "event_date", begin.alias("begin"), end.alias("end"))
    turns = F.inline(F.array(*(F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("begin", 1), ("end", -1)))))
    day = ["person_id", "event_date"]
    turns = pieces.where(F.col("begin") < F.col("end")).select(*day, turns).groupBy(*day, "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*day).orderBy("at")
    venues = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    lasts = F.timestamp_diff("MICROSECOND", "at", F.lead("at").over(order))
    inside = turns.select("person_id", "at", venues.alias("venues"), lasts.alias("lasts")).where(F.col("venues") > 1)
    return inside.groupBy("person_id").agg(
        (F.sum("lasts") / 1e6).alias("overlap_seconds"), F.max("venues").alias("most_venues"), F.min("at").alias("first_ts")
    )


def misjudged_exposures(visits: DataFrame, cases: DataFrame) -> DataFrame:
    """People and cases on which the exposure rule and the actual stays disagree.

    ``rule_only``: the rule says exposed, but no stay holds the case, as between two
    visits of a day. ``stay_only``: a stay holds the case, but the rule misses it, as
    past midnight. All given cases count.
    """
    case = cases.select(F.col("seq").alias("case_seq"), "location", "case_ts", F.to_date("case_ts").alias("event_date"))
    # A stay that holds a case begins on the day before it at the earliest, and ends on the day after it at the latest.
    days = case.select("location", F.explode(F.array(*(F.date_add("event_date", i) for i in (-1, 0, 1)))).alias("day")).distinct()
    near = visits.withColumn("day", F.to_date("event_ts")).join(days, ["location", "day"], "left_semi")
    held = _by_date(actual_stays(near)).join(case, ["location", "event_date"])
    held = held.where(F.col("case_ts").between(F.col("entry_ts"), F.col("exit_ts")))
    columns = ["person_id", "case_seq", "location", "case_ts"]
    judged = exposure_evidence(visits, cases).select(*columns, F.lit("rule_only").alias("verdict"))
    both = judged.unionByName(held.select(*columns, F.lit("stay_only").alias("verdict")))
    verdicts = both.groupBy(*columns).agg(F.min("verdict").alias("verdict"), F.max("verdict").alias("other"))
    return verdicts.where(F.col("verdict") == F.col("other")).drop("other")
