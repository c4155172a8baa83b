"""Jobs that follow the exposure check agree with SQL over the test tables."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck_rows, scale_dir
from venuetrace.config import CHECK_IN, CHECK_OUT
from venuetrace.operators import nightly, storing
from venuetrace.operators.followup import possible_exposures
from venuetrace.operators.outbreaks import case_clusters
from venuetrace.operators.spread import contagious_spans, onward_contacts, presences
from venuetrace.operators.stays import ids_in_two_places, misjudged_exposures, venue_peak_occupancy
from venuetrace.plans import followup
from venuetrace.schemas import CASES, VISITS
from venuetrace.sources import store

JOBS = [
    ("venue_peak_occupancy", followup.venue_peak_occupancy, followup.VENUE_PEAK_OCCUPANCY_SQL),
    ("misjudged_exposures", followup.misjudged_exposures, followup.MISJUDGED_EXPOSURES_SQL),
    ("possible_exposures", followup.possible_exposures, followup.POSSIBLE_EXPOSURES_SQL),
    ("ids_in_two_places", followup.ids_in_two_places, followup.IDS_IN_TWO_PLACES_SQL),
    ("case_clusters", followup.case_clusters, followup.CASE_CLUSTERS_SQL),
    ("onward_contacts", followup.onward_contacts, followup.ONWARD_CONTACTS_SQL),
    ("exposed_families", followup.exposed_families, followup.EXPOSED_FAMILIES_SQL),
    ("late_logged_exposures", followup.late_logged_exposures, followup.LATE_LOGGED_EXPOSURES_SQL),
    (
        "alert_changes_after_declarations",
        followup.alert_changes_after_declarations,
        followup.ALERT_CHANGES_AFTER_DECLARATIONS_SQL,
    ),
    ("repaired_batches", followup.repaired_batches, followup.REPAIRED_BATCHES_SQL),
    ("nightly_tracing_run", followup.nightly_tracing_run, followup.NIGHTLY_TRACING_RUN_SQL),
    ("venue_case_load", followup.venue_case_load, followup.VENUE_CASE_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    root = scale_dir(data_root, scale)
    assert_same_rows(job(spark, root), duck_rows(root, sql))


# People, venues and times below are made up.
def _log(spark, *stays):
    """Visit rows from (person, venue, entry, exit); a missing end is left out."""
    rows = []
    for person, venue, *ends in stays:
        for status, ts in zip(("Check-in", "Check-out"), ends):
            if ts is not None:
                rows.append((len(rows), person, venue, ts, status))
    return spark.createDataFrame(rows, VISITS)


def _at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_chains_within_a_day_and_over_several_days(spark):
    visits = _log(
        spark,
        ("A", "Cafe", _at(20, 9), _at(20, 12)),  # exposed at 10:00
        ("B", "Cafe", _at(20, 9), _at(20, 9, 30)),  # left before the case
        ("C", "Cafe", _at(20, 12), _at(20, 13)),  # arrives as A leaves
        ("D", "Cafe", _at(20, 12, 30), _at(20, 14)),  # meets C only
        ("D", "Gym", _at(22, 8), _at(22, 9)),
        ("E", "Gym", _at(22, 8, 30), _at(22, 10)),  # two days later
        ("E", "Cafe", _at(19, 9), _at(19, 12)),
        ("F", "Cafe", _at(19, 9), _at(19, 12)),  # met E before E was reached
        ("A", "Gym", _at(22, 9, 45), _at(22, 11)),  # a shorter, later chain to E
    )
    cases = spark.createDataFrame([(1, "Cafe", _at(20, 10))], CASES)
    found = {tuple(r) for r in onward_contacts(visits, cases).collect()}
    assert found == {("A", 0, _at(20, 10)), ("C", 1, _at(20, 12)), ("D", 2, _at(20, 12, 30)), ("E", 1, _at(22, 8, 30))}


def test_contagious_presences_merge_into_spans_without_gaps(spark):
    visits = _log(
        spark,
        ("A", "Cafe", _at(20, 8), _at(20, 12)),  # reached at 9:00
        ("B", "Cafe", _at(20, 10), _at(20, 11)),  # leaves before A does
        ("C", "Cafe", _at(20, 12), _at(20, 13)),  # arrives as A leaves
        ("D", "Cafe", _at(20, 13, 1), _at(20, 14)),
        ("E", "Cafe", _at(20, 15), _at(20, 16)),  # reached after leaving
        ("A", "Gym", _at(20, 17), _at(20, 18)),
    )
    times = [(p, _at(20, 9)) for p in "ABCD"] + [("E", _at(20, 17))]
    reached = spark.createDataFrame(times, "person_id string, reached_ts timestamp_ntz")
    found = {(r.location, r.since, r.until) for r in contagious_spans(presences(visits), reached).collect()}
    assert found == {
        ("Cafe", _at(20, 9), _at(20, 13)), ("Cafe", _at(20, 13, 1), _at(20, 14)), ("Gym", _at(20, 17), _at(20, 18)),
    }


def test_peak_counts_people_overnight_and_at_one_instant(spark):
    visits = _log(
        spark,
        ("A", "Bar", _at(20, 22), _at(21, 2)),
        ("B", "Bar", _at(20, 23), _at(21, 1)),
        ("C", "Bar", _at(21, 1), _at(21, 3)),  # arrives as B leaves: all three are inside
        ("D", "Pool", _at(20, 9), _at(20, 10)),
        ("D", "Pool", _at(20, 10), _at(20, 11)),  # leaves and enters at one instant: one person
        ("E", "Pool", _at(20, 9), _at(22, 9)),  # two dates later: no stay
        ("F", "Pool", _at(20, 12), _at(20, 12)),
    )
    found = {tuple(r) for r in venue_peak_occupancy(visits.union(visits)).collect()}
    day = lambda d: dt.date(2024, 3, d)
    assert found == {
        ("Bar", day(20), 2, 2, _at(20, 23)), ("Bar", day(21), 3, 3, _at(21, 1)), ("Pool", day(20), 2, 1, _at(20, 9)),
    }


def test_rule_and_stays_disagree_between_visits_and_past_midnight(spark):
    visits = _log(
        spark,
        ("A", "Bar", _at(20, 9), _at(20, 10)),
        ("A", "Bar", _at(20, 14), _at(20, 15)),
        ("B", "Bar", _at(20, 23), _at(21, 2)),
        ("C", "Bar", _at(20, 11), _at(20, 13)),
    )
    cases = spark.createDataFrame([(1, "Bar", _at(20, 12)), (2, "Bar", _at(21, 1))], CASES)
    found = {(r.person_id, r.case_seq, r.verdict) for r in misjudged_exposures(visits, cases).collect()}
    assert found == {("A", 1, "rule_only"), ("B", 2, "stay_only")}


def test_missing_entries_and_exits_hide_exposures(spark):
    visits = _log(
        spark,
        ("A", "Bar", _at(20, 9), None),  # never left
        ("B", "Bar", None, _at(20, 12)),  # never entered, left as the case was there
        ("C", "Bar", _at(20, 9), None),
        ("C", "Gym", _at(20, 11), None),  # went on elsewhere before the case
        ("D", "Bar", _at(20, 9), _at(20, 13)),  # exposed
        ("E", "Bar", _at(20, 12), None),
        ("E", "Gym", _at(20, 12), None),  # one of two events at the latest instant is enough
        ("F", "Bar", _at(19, 9), None),  # another date
        ("G", "Gym", _at(20, 12), None),
        ("G", "Bar", None, _at(20, 13)),  # seen elsewhere as the case was at the bar
    )
    cases = spark.createDataFrame([(1, "Bar", _at(20, 12))], CASES)
    found = {(r.person_id, r.missing, r.event_ts) for r in possible_exposures(visits.union(visits), cases).collect()}
    assert found == {("A", "Check-out", _at(20, 9)), ("B", "Check-in", _at(20, 12)), ("E", "Check-out", _at(20, 12))}


def test_an_id_in_two_places_across_midnight(spark):
    visits = _log(
        spark,
        ("A", "Bar", _at(20, 22), _at(21, 2)),
        ("A", "Gym", _at(20, 23), _at(21, 1)),
        ("A", "Spa", _at(21, 0, 30), _at(21, 1, 30)),
        ("B", "Bar", _at(20, 9), _at(20, 10)),
        ("B", "Gym", _at(20, 10), _at(20, 11)),  # begins as the other ends
        ("C", "Bar", _at(20, 9), _at(20, 11)),
        ("C", "Gym", _at(20, 10), _at(20, 10)),  # an instant only
    )
    assert [tuple(r) for r in ids_in_two_places(visits.union(visits)).collect()] == [("A", 9000.0, 3, _at(20, 23))]


def test_cases_are_linked_by_people_and_days(spark):
    ends = lambda day, venue, *people: [(p, venue, _at(day, 9), _at(day, 11)) for p in people]
    visits = _log(spark, *ends(1, "Bar", "A", "B"), *ends(15, "Gym", "A"), *ends(29, "Spa", "A"), *ends(30, "Pub", "B"), *ends(30, "Zoo", "B", "C"))
    times = [(1, "Bar", _at(1, 10)), (2, "Gym", _at(15, 10)), (3, "Spa", _at(29, 10, 1)), (4, "Pub", _at(30, 10)), (5, "Zoo", _at(30, 9)), (6, "Inn", _at(30, 9))]
    found = {tuple(r)[0]: tuple(r)[3:] for r in case_clusters(visits, spark.createDataFrame(times, CASES)).collect()}
    assert found == {1: (1, 2, 2), 2: (1, 2, 2), 3: (3, 1, 1), 4: (4, 2, 2), 5: (4, 2, 2), 6: (6, 1, 0)}


def test_nightly_run_stopped_after_any_write_can_be_repeated(spark, data_root, tmp_path, monkeypatch):
    root = scale_dir(data_root, "sf0.001")
    expected = duck_rows(root, followup.NIGHTLY_TRACING_RUN_SQL)
    write = store.write_batch
    for stop in range(3, 9):  # two writes copy the tables, six store the requests

        def failing(*args, count=iter(range(1, 100))):
            write(*args)
            if next(count) == stop:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patched:
            for module in (store, storing, nightly):
                patched.setattr(module, "write_batch", failing)
            with pytest.raises(RuntimeError):
                followup.nightly_tracing_run(spark, root, str(tmp_path))
    for _ in range(2):
        assert_same_rows(followup.nightly_tracing_run(spark, root, str(tmp_path)), expected)
    told = spark.read.schema("person_id string").parquet(f"{tmp_path}/to_tell").collect()
    assert sorted(r.person_id for r in told) == sorted(r[0] for r in expected if r[3])


def _moved_rows(df):
    """The plan beneath the last window: what is dealt to the tasks that find stays."""
    return df._jdf.queryExecution().optimizedPlan().toString().rsplit("\n", 1)[0].rsplit("Window [", 1)[1]


@pytest.mark.parametrize("job", [ids_in_two_places, misjudged_exposures])
def test_stays_are_found_without_doubling_the_log(spark, job):
    visits, cases = (spark.createDataFrame([], t) for t in (VISITS, CASES))
    plan = _moved_rows(job(visits, cases) if job is misjudged_exposures else job(visits))
    assert "Generate" not in plan.split("Union")[0].split("Join")[0]


def test_stays_far_from_any_case_are_not_looked_for(spark):
    """The rule is judged on stays up to the day after a case; longer ones and those at other venues are no stays of it."""
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    log = [
        ("A", "Mall", at(9, 22), CHECK_IN), ("A", "Mall", at(10, 2), CHECK_OUT),
        ("B", "Mall", at(10, 22), CHECK_IN), ("B", "Mall", at(11, 2), CHECK_OUT),
        ("C", "Mall", at(9, 1), CHECK_IN), ("C", "Mall", at(11, 2), CHECK_OUT),
        ("D", "Zoo", at(9, 22), CHECK_IN), ("D", "Zoo", at(10, 2), CHECK_OUT),
    ]
    visits = spark.createDataFrame([(i, p, place, ts, status) for i, (p, place, ts, status) in enumerate(log)], "seq long, person_id string, location string, event_ts timestamp_ntz, status string")
    cases = spark.createDataFrame([(1, "Mall", at(10, 1)), (2, "Mall", at(10, 23))], "seq long, location string, case_ts timestamp_ntz")
    found = {(r.person_id, r.case_seq, r.verdict) for r in misjudged_exposures(visits, cases).collect()}
    assert found == {("A", 1, "stay_only"), ("B", 2, "stay_only")}
    assert "LeftSemi" in _moved_rows(misjudged_exposures(visits, cases))
