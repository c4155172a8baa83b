"""The end-of-day run: store the pending requests, then find whom they newly expose.

A run has a name, and everything it writes is a batch of that name. A run that was
stopped anywhere is simply run again: it replaces what it had written, and counts as
new only what the tables without its own batches don't show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetrace.config import DEFAULT_AS_OF, LOOKBACK_DAYS, MONITOR_DAYS
from venuetrace.functions.times import lookback_cutoff
from venuetrace.operators import storing
from venuetrace.operators.exposure import exposure_summary, exposures
from venuetrace.operators.identity import first_registration
from venuetrace.sources.store import BATCH_COLUMN, read_cases, read_visits, write_batch


def nightly_run(
    spark: SparkSession,
    store: str,
    run: str,
    visit_requests: DataFrame,
    group_requests: DataFrame,
    declarations: DataFrame,
    registrations: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Stores the requests under ``store`` as run ``run`` and returns everyone exposed.

    ``store`` holds ``visits`` and ``cases``; the run adds to them and to ``rejected``,
    and writes the people with new exposures to ``to_tell``. Returns ``person_id, name,
    exposure_count, new_exposures, latest_exposure_date, monitor_until``.
    """
    visits_path, cases_path, rejected = f"{store}/visits", f"{store}/cases", f"{store}/rejected"
    singles, groups, cases = (f"{run}-{kind}" for kind in ("singles", "groups", "cases"))
    storing.store_visit_requests(visit_requests, visits_path, rejected, singles)
    storing.store_group_requests(group_requests, visits_path, rejected, groups)
    storing.store_declarations(declarations, cases_path, rejected, cases)

    first_day = F.lit(lookback_cutoff(as_of, days).date())  # prunes the date partitions
    log = read_visits(spark, visits_path).where(F.col("event_date") >= first_day)
    declared = read_cases(spark, cases_path).where(F.col("case_date") >= first_day)
    earlier = ~F.col(BATCH_COLUMN).isin(singles, groups, cases)
    found = exposures(log, declared, as_of, days)
    before = exposures(log.where(earlier), declared.where(earlier), as_of, days).select("person_id", "case_seq", F.lit(1).alias("known"))
    found = found.join(before, ["person_id", "case_seq"], "left")
    new = found.groupBy("person_id").agg(F.count_if(F.col("known").isNull()).alias("new_exposures"))
    people = exposure_summary(found, "person_id", MONITOR_DAYS).join(new, "person_id")
    people = people.join(first_registration(registrations), "person_id", "left").select(
        "person_id", "name", "exposure_count", "new_exposures", "latest_exposure_date", "monitor_until"
    )
    write_batch(people.where(F.col("new_exposures") > 0), f"{store}/to_tell", run)
    return people
