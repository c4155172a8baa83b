"""The tracing rules on small hand-built tables, and the skew paths against the plain ones.

All people, venues and times here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import bag, scale_dir
from venuetrace.functions.numbering import number_rows, number_rows_in_blocks
from venuetrace.functions.times import valid_date_time
from venuetrace.operators import exposure, history, identity, ingest, receipts
from venuetrace.schemas import CASES, VISITS
from venuetrace.sources.tables import read_table

IN, OUT = "Check-in", "Check-out"
AS_OF = "2024-03-25 12:00:00"


def ts(text):
    return dt.datetime.fromisoformat(text)


# (seq, person, venue, time, status); each person shows one case of the rule.
VISIT_ROWS = [
    # P1: inside the case instant; a second, later-logged but earlier entry is not the evidence.
    (10, "P1", "Cafe A", "2024-03-20 14:30:00", IN),
    (20, "P1", "Cafe A", "2024-03-20 13:00:00", IN),
    (11, "P1", "Cafe A", "2024-03-20 16:00:00", OUT),
    # P2: entry and exit exactly at the case instant (closed interval).
    (30, "P2", "Cafe A", "2024-03-20 15:00:00", IN),
    (31, "P2", "Cafe A", "2024-03-20 15:00:00", OUT),
    # P3: two visits with the case in the gap: some entry before, some exit after.
    (40, "P3", "Cafe A", "2024-03-20 10:00:00", IN),
    (41, "P3", "Cafe A", "2024-03-20 11:00:00", OUT),
    (42, "P3", "Cafe A", "2024-03-20 17:00:00", IN),
    (43, "P3", "Cafe A", "2024-03-20 18:00:00", OUT),
    # P4: a lone entry.
    (50, "P4", "Cafe A", "2024-03-20 14:00:00", IN),
    # P5: overnight stay, entry on the day before.
    (60, "P5", "Cafe A", "2024-03-19 22:00:00", IN),
    (61, "P5", "Cafe A", "2024-03-20 16:00:00", OUT),
    # P6 and P7: the venue written with padding or in lower case.
    (70, "P6", "Cafe A ", "2024-03-20 14:00:00", IN),
    (71, "P6", "Cafe A ", "2024-03-20 16:00:00", OUT),
    (80, "P7", "cafe a", "2024-03-20 14:00:00", IN),
    (81, "P7", "cafe a", "2024-03-20 16:00:00", OUT),
    # P8: left before the case.
    (90, "P8", "Cafe A", "2024-03-20 13:00:00", IN),
    (91, "P8", "Cafe A", "2024-03-20 14:00:00", OUT),
    # P9: every row logged twice (replayed copies).
    (100, "P9", "Cafe A", "2024-03-20 14:00:00", IN),
    (100, "P9", "Cafe A", "2024-03-20 14:00:00", IN),
    (101, "P9", "Cafe A", "2024-03-20 16:00:00", OUT),
    (101, "P9", "Cafe A", "2024-03-20 16:00:00", OUT),
    # P10: at an old case (before the lookback) and at a future one.
    (110, "P10", "Cafe A", "2024-03-01 14:00:00", IN),
    (111, "P10", "Cafe A", "2024-03-01 16:00:00", OUT),
    (112, "P10", "Cafe A", "2024-03-30 08:00:00", IN),
    (113, "P10", "Cafe A", "2024-03-30 10:00:00", OUT),
    # P11: the exit was logged first, hours late.
    (121, "P11", "Cafe A", "2024-03-20 14:00:00", IN),
    (120, "P11", "Cafe A", "2024-03-20 16:00:00", OUT),
]

CASE_ROWS = [
    (1001, "Cafe A", "2024-03-20 15:00:00"),
    (1002, "Cafe A", "2024-03-20 15:00:00"),  # declared twice
    (1003, "Cafe A", "2024-03-01 15:00:00"),  # older than the lookback
    (1004, "Cafe A", "2024-03-30 09:00:00"),  # after the as-of instant, still recent
]

# person, exposure_no, case_seq, check-in, check-out (case 1001/1002 at 15:00 on 2024-03-20).
EXPECTED = [
    ("P1", 1, 1001, "2024-03-20 14:30:00", "2024-03-20 16:00:00"),
    ("P1", 2, 1002, "2024-03-20 14:30:00", "2024-03-20 16:00:00"),
    ("P2", 1, 1001, "2024-03-20 15:00:00", "2024-03-20 15:00:00"),
    ("P2", 2, 1002, "2024-03-20 15:00:00", "2024-03-20 15:00:00"),
    ("P3", 1, 1001, "2024-03-20 10:00:00", "2024-03-20 18:00:00"),
    ("P3", 2, 1002, "2024-03-20 10:00:00", "2024-03-20 18:00:00"),
    ("P9", 1, 1001, "2024-03-20 14:00:00", "2024-03-20 16:00:00"),
    ("P9", 2, 1002, "2024-03-20 14:00:00", "2024-03-20 16:00:00"),
    ("P10", 1, 1004, "2024-03-30 08:00:00", "2024-03-30 10:00:00"),
    ("P11", 1, 1001, "2024-03-20 14:00:00", "2024-03-20 16:00:00"),
    ("P11", 2, 1002, "2024-03-20 14:00:00", "2024-03-20 16:00:00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    visits = spark.createDataFrame([(s, p, v, ts(t), st) for s, p, v, t, st in VISIT_ROWS], VISITS)
    cases = spark.createDataFrame([(s, v, ts(t)) for s, v, t in CASE_ROWS], CASES)
    return visits, cases


def _expected_rows():
    case_ts = {s: ts(t) for s, _, t in CASE_ROWS}
    return [(p, n, c, "Cafe A", case_ts[c], ts(i), ts(o)) for p, n, c, i, o in EXPECTED]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_exposure_rule_on_hand_built_rows(spark, tables, threshold):
    visits, cases = tables
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        found = exposure.exposures(visits, cases, AS_OF, 14)
        assert found.columns == exposure.EXPOSURE_COLUMNS
        assert bag(found.collect()) == bag(_expected_rows())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize(
    "date,time,valid",
    [
        ("2024-01-20", "10:15:00", True),
        ("2024-01-20", "10:15:00\n", False),
        ("2024-01-20\n", "10:15:00", False),
        ("2024-02-30", "10:15:00", False),
        ("2024-01-20", "24:00:00", False),
        (" 2024-01-20", "10:15:00", False),
        ("2024-01-20", None, False),
    ],
)
def test_only_exact_date_and_time_text_is_valid(spark, date, time, valid):
    row = spark.createDataFrame([(date, time)], "d string, t string").select(valid_date_time("d", "t").alias("valid"))
    assert row.first().valid is valid


def test_status_counts_and_monitoring(spark, tables):
    visits, cases = tables
    people = spark.createDataFrame([(p,) for p in ["P1", "P4", "P10", "P12"]], "person_id string")
    found = exposure.exposures(visits, cases, AS_OF, 14, people=people)
    rows = {r.person_id: r for r in exposure.exposure_status(people, found).collect()}
    assert rows["P1"].exposure_count == 2 and rows["P1"].exposed
    assert rows["P1"].monitor_until == dt.date(2024, 4, 3)
    assert rows["P10"].latest_exposure_date == dt.date(2024, 3, 30)
    assert rows["P4"].exposure_count == 0 and not rows["P4"].exposed and rows["P4"].monitor_until is None
    assert rows["P12"].exposure_count == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_numbering_in_blocks_equals_window(spark, data_root, scale):
    visits = read_table(spark, scale_dir(data_root, scale), "visits")
    cols = ["person_id", "seq", "line_no"]
    plain = bag(number_rows(visits, "person_id", "seq", "line_no").select(*cols).collect())
    # The small block spreads every frequent visitor over many blocks; the large one holds the whole log.
    for block in (50, 10**9):
        split = number_rows_in_blocks(visits, "person_id", "seq", "line_no", block=block)
        assert bag(split.select(*cols).collect()) == plain
    assert sorted(split.columns) == sorted(visits.columns + ["line_no"])


def test_hot_key_spread_over_tasks_is_numbered_without_gaps(spark):
    # One made-up person holds most rows, with ties on seq.
    rows = [(i // 2, "HOT", "V", dt.datetime(2024, 1, 1), IN) for i in range(3000)]
    rows += [(i, f"C{i % 7}", "V", dt.datetime(2024, 1, 1), OUT) for i in range(70)]
    # Rows without a person or a request number are numbered too.
    rows += [(i if i % 3 else None, None, "V", dt.datetime(2024, 1, 1), OUT) for i in range(300)]
    df = spark.createDataFrame(rows, VISITS).repartition(6)
    numbered = history.numbered_history(df, block=100)
    nobody = sorted(r.line_no for r in numbered.where("person_id IS NULL").collect())
    assert nobody == list(range(1, 301))
    hot = sorted((r.line_no, r.seq) for r in numbered.where(F.col("person_id") == "HOT").collect())
    assert [n for n, _ in hot] == list(range(1, 3001))
    assert [s for _, s in hot] == sorted(s for _, s in hot)
    for cold in numbered.where(F.col("person_id") != "HOT").groupBy("person_id").agg(
        F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count(F.lit(1)).alias("n")
    ).collect():
        assert (cold.lo, cold.hi) == (1, cold.n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_receipts_cover_every_request_once(spark, data_root, scale):
    root = scale_dir(data_root, scale)
    names = ["registrations", "visit_requests", "declarations", "logins", "officer_attempts", "officers"]
    tabs = {n: read_table(spark, root, n) for n in names}
    got = receipts.receipts(*(tabs[n] for n in names))
    assert got.columns == receipts.RECEIPT_COLUMNS
    rows = got.collect()
    keys = [(r.kind, r.seq) for r in rows]
    assert len(keys) == len(set(keys))
    expected_keys = set()
    kinds = {
        "register": "registrations",
        "visit": "visit_requests",
        "declare": "declarations",
        "login": "logins",
        "officer_login": "officer_attempts",
    }
    for kind, table in kinds.items():
        expected_keys |= {(kind, r.seq) for r in tabs[table].select("seq").distinct().collect()}
    assert set(keys) == expected_keys
    ok = {(r.kind, r.seq): r.ok for r in rows}
    accepted = {r.seq for r in ingest.ingest_visit_requests(tabs["visit_requests"]).select("seq").collect()}
    assert {s for (k, s), v in ok.items() if k == "visit" and v} == accepted
    logged_in = {r.seq for r in identity.resolve_logins(tabs["logins"], tabs["registrations"]).collect() if r.registered}
    assert {s for (k, s), v in ok.items() if k == "login" and v} == logged_in
    credentials = {r.credential for r in tabs["officer_attempts"].select("credential").collect()}
    credentials |= {r.credential for r in tabs["officers"].collect()}
    assert not any(c and c in r.text for r in rows for c in credentials)
    assert all("\n" not in r.text for r in rows)


def test_sql_over_tables_binds_values(spark, data_root, tables):
    from venuetrace.sources.sql import query_folder, query_tables

    root = scale_dir(data_root, "sf0.001")
    sql = (
        "SELECT * FROM {visits} WHERE location = :venue AND to_date(event_ts) = :day "
        "AND status = :status"
    )
    args = {"venue": "Grand Harbour Mall", "day": dt.date(2024, 3, 20), "status": IN}
    got = query_folder(spark, root, sql, ["visits"], args)
    want = exposure.venue_day_events(read_table(spark, root, "visits"), "Grand Harbour Mall", "2024-03-20")
    assert bag(got.collect()) == bag(want.collect())
    # A made-up venue name with a quote is matched as plain text.
    visits, _ = tables
    quoted = visits.union(
        spark.createDataFrame([(999, "PQ", "Joe's Bar", ts("2024-03-20 09:00:00"), IN)], VISITS)
    )
    hit = query_tables(spark, "SELECT person_id FROM {v} WHERE location = :venue", {"v": quoted}, {"venue": "Joe's Bar"})
    assert [r.person_id for r in hit.collect()] == ["PQ"]


def test_wanted_histories_move_the_log_once(spark):
    rows = [(i, p, "v", ts("2024-03-01 08:00:00"), "Check-in") for i, p in enumerate("abab")]
    visits = spark.createDataFrame(rows, VISITS)
    wanted = spark.createDataFrame([(7, "a"), (8, "a"), (9, "c")], "login_seq long, person_id string")
    found = history.numbered_history(visits, block=2, wanted=wanted).select("login_seq", "line_no", "seq").collect()
    assert sorted(map(tuple, found)) == [(7, 1, 0), (7, 2, 2), (8, 1, 0), (8, 2, 2)]
