"""How far recent cases may have spread through meetings at venues.

A person is present at a venue from their first entry to their last exit of a day.
Whoever is present there at the same time may meet. Round k finds the earliest
instant at which a chain of at most k meetings reaches each person, and only those
who were reached earlier than before pass it on in the next round.

Meetings are never written as pairs of people. Per venue and day, the contagious
presences of reached people are merged into spans without a gap. Whoever comes
during a span meets someone at once, and whoever comes earlier meets someone when the
span begins. A crowded venue has few spans, because its presences overlap.

Each round writes only its spans and the people it reached earlier. After a few rounds
these are few, so that Spark broadcasts them and no longer moves the presences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.config import CHECK_IN, CHECK_OUT, DEFAULT_AS_OF, LOOKBACK_DAYS
from venuetrace.functions.times import lookback_cutoff
from venuetrace.operators.exposure import exposures, visits_from
from venuetrace.sources.workspace import stored_table

PLACE = ["location", "event_date"]


def presences(visits: DataFrame) -> DataFrame:
    """Per person, venue and date: present from the first entry to the last exit, if in that order."""
    at = lambda status: F.when(F.col("status") == status, F.col("event_ts"))
    days = visits.groupBy("person_id", "location", F.to_date("event_ts").alias("event_date"))
    found = days.agg(F.min(at(CHECK_IN)).alias("begin"), F.max(at(CHECK_OUT)).alias("end"))
    return found.where(F.col("begin") <= F.col("end"))


def contagious_spans(present: DataFrame, reached: DataFrame) -> DataFrame:
    """Per venue and date, the gapless times ``since`` to ``until`` at which some of ``reached`` can pass it on."""
    carriers = present.join(reached, "person_id").withColumn("since", F.greatest("begin", "reached_ts"))
    carriers = carriers.where(F.col("since") <= F.col("end")).groupBy(*PLACE, "since").agg(F.max("end").alias("until"))
    in_order = Window.partitionBy(*PLACE).orderBy("since")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = carriers.withColumn("starts", F.coalesce(F.col("since") > before, F.lit(True)).cast("int"))
    spans = starts.withColumn("span", F.sum("starts").over(in_order)).groupBy(*PLACE, "span")
    return spans.agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("span")


def first_meetings(present: DataFrame, spans: DataFrame) -> DataFrame:
    """``person_id, met_ts``: when each person is first present during one of ``spans``."""
    met = present.join(spans, PLACE).where((F.col("begin") <= F.col("until")) & (F.col("since") <= F.col("end")))
    return met.groupBy("person_id").agg(F.min(F.greatest("begin", "since")).alias("met_ts"))


def onward_contacts(visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Everyone whom recent cases may have reached: ``person_id, steps, reached_ts``.

    ``steps`` is the fewest meetings on any chain, 0 for exposed people, and
    ``reached_ts`` the earliest instant of any chain. Each round is written to the
    shared checkpoint folder, so a lost executor costs one round at most. Rounds end
    when nobody is reached earlier.
    """
    first_day = lookback_cutoff(as_of, days).date()
    present = stored_table(presences(visits_from(visits, first_day)), "spread")
    exposed = exposures(visits, cases, as_of, days).groupBy("person_id").agg(F.min("case_ts").alias("reached_ts"))
    latest = stored_table(exposed, "spread")
    reached = latest.withColumn("round", F.lit(0))
    number = 0
    while not latest.isEmpty():
        number += 1
        spans = stored_table(contagious_spans(present, latest), "spread")
        met = stored_table(first_meetings(present, spans), "spread")
        known = reached.join(met, "person_id").where(F.col("reached_ts") <= F.col("met_ts")).select("person_id")
        latest = stored_table(met.join(known, "person_id", "left_anti").withColumnRenamed("met_ts", "reached_ts"), "spread")
        reached = reached.unionByName(latest.withColumn("round", F.lit(number)))
    steps = F.min("round").cast("long").alias("steps")
    return reached.groupBy("person_id").agg(steps, F.min("reached_ts").alias("reached_ts"))
