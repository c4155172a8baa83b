"""Import of saved tables: positions over several files, unreadable rows, stops and repeats."""

import datetime as dt

import pytest

from tests.conftest import bag
from venuetrace.operators import old_store
from venuetrace.sources.store import read_cases, read_people, read_visits

VISITS = [
    ("P1", "2024-01-20", "10:00:00", " Mall", "Check-in"),
    (None, "2024-01-20", "10:00:00", "Mall", "Check-in"),
    ("P1", "2024-1-20", "10:15:00", "Mall", "Check-out"),
    ("P1", "2024-01-20", "10:00:00", " Mall", "Check-in"),  # a repeated row is a row of its own
    ("P2", "2024-01-21", "24:00:00", "Mall", "Check-in"),
    ("P2", "2024-01-21", "23:59:59", None, "Check-in"),
    ("p2 ", "2024-02-29", "00:00:00", "公园", "Check-out"),
]


@pytest.fixture
def saved(spark, tmp_path):
    """The made-up log in files of two rows each, an empty file among them, with a registry and a case log."""
    for i in range(0, len(VISITS) + 2, 2):
        rows = spark.createDataFrame(VISITS[i : i + 2], "NRIC string, Date string, Time string, Location string, Status string")
        rows.coalesce(1).write.parquet(f"{tmp_path}/old/visits/{i}")
    people = spark.createDataFrame([("P1", "Ann"), (None, "Bob"), ("P1", None)], "NRIC string, Name string")
    people.coalesce(1).write.parquet(f"{tmp_path}/old/people")
    cases = [("Mall", "2024-01-20", "10:05:00"), ("Mall", "20/01/2024", "10:05:00"), (None, "2024-01-20", "10:05:00")]
    spark.createDataFrame(cases, "Location string, Date string, Time string").coalesce(1).write.parquet(f"{tmp_path}/old/cases")
    return {
        "visits": spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/old/visits"),
        "people": spark.read.parquet(f"{tmp_path}/old/people"),
        "cases": spark.read.parquet(f"{tmp_path}/old/cases"),
    }


def test_import_keeps_the_order_of_the_log_and_nothing_twice(spark, saved, tmp_path, monkeypatch):
    rejected = f"{tmp_path}/rejected"

    def run():
        old_store.import_visits(saved["visits"], f"{tmp_path}/visits", rejected, "old")
        old_store.import_people(saved["people"], f"{tmp_path}/people", rejected, "old")
        old_store.import_cases(saved["cases"], f"{tmp_path}/cases", rejected, "old")

    for write in ("append_visits", "append_people", "append_cases"):
        with monkeypatch.context() as patched:
            patched.setattr(old_store, write, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run()
    run()
    run()

    morning = dt.datetime(2024, 1, 20, 10)
    visits = read_visits(spark, f"{tmp_path}/visits").select("seq", "person_id", "location", "event_ts", "status")
    assert bag(visits.collect()) == bag([
        (1, "P1", " Mall", morning, "Check-in"),
        (4, "P1", " Mall", morning, "Check-in"),
        (7, "p2 ", "公园", dt.datetime(2024, 2, 29), "Check-out"),
    ])
    people = read_people(spark, f"{tmp_path}/people").select("seq", "person_id", "name")
    assert bag(people.collect()) == bag([(1, "P1", "Ann"), (3, "P1", None)])
    cases = read_cases(spark, f"{tmp_path}/cases").select("seq", "location", "case_ts")
    assert bag(cases.collect()) == bag([(1, "Mall", dt.datetime(2024, 1, 20, 10, 5))])
    aside = spark.read.parquet(rejected).select("source", "seq", "reason")
    assert bag(aside.collect()) == bag([
        ("old visits", 2, "missing person_id"),
        ("old visits", 3, "invalid date or time text"),
        ("old visits", 5, "invalid date or time text"),
        ("old visits", 6, "missing location"),
        ("old registry", 2, "missing person_id"),
        ("old cases", 2, "invalid date or time text"),
        ("old cases", 3, "missing location"),
    ])


def test_positions_are_added_without_moving_the_rows(spark, saved):
    """Only the sizes of the files are sent around, also where Spark would not broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = old_store.with_positions(saved["visits"])
        plan = placed._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r.seq for r in placed.orderBy("seq").collect()] == list(range(1, len(VISITS) + 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
