"""The exposure jobs agree with independent DuckDB SQL over the test tables."""

import pytest

from tests.conftest import assert_same_rows, duck_rows, scale_dir
from venuetrace.plans import exposure

CASES = [
    ("recent_cases", exposure.recent_cases, exposure.RECENT_CASES_SQL),
    ("venue_day_events", exposure.venue_day_events, exposure.VENUE_DAY_EVENTS_SQL),
    ("candidate_stays", exposure.candidate_stays, exposure.CANDIDATE_STAYS_SQL),
    ("stays_covering_cases", exposure.stays_covering_cases, exposure.STAYS_COVERING_CASES_SQL),
    ("first_matching_stay", exposure.first_matching_stay, exposure.FIRST_MATCHING_STAY_SQL),
    ("exposures", exposure.exposures, exposure.EXPOSURES_SQL),
    ("exposures_for_requested", exposure.exposures_for_requested, exposure.EXPOSURES_FOR_REQUESTED_SQL),
    ("exposure_status", exposure.exposure_status, exposure.EXPOSURE_STATUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    root = scale_dir(data_root, scale)
    assert_same_rows(job(spark, root), duck_rows(root, sql))
