"""Stored and streamed tables: equal to the batch answers, after replays and restarts."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, bag, duck_rows, scale_dir
from venuetrace.operators import exposure, exposure_store, identity, ingest, registry, storing
from venuetrace.plans import ingest as ingest_plans
from venuetrace.plans import stores
from venuetrace.schemas import CASES, LOGINS, REGISTRATIONS, VISITS
from venuetrace.sources.store import REJECTED_STORE, append_visits, merge_visit_files, read_store, read_visits
from venuetrace.sources.tables import read_table, read_table_stream
from venuetrace.streaming import crowd
from venuetrace.streaming import jobs as streams

JOBS = [
    ("append_visits_idempotent", stores.append_visits_idempotent, stores.APPEND_VISITS_IDEMPOTENT_SQL),
    ("upsert_registry", stores.upsert_registry, stores.UPSERT_REGISTRY_SQL),
    ("maintain_exposures", stores.maintain_exposures, stores.MAINTAIN_EXPOSURES_SQL),
    ("stream_visit_requests", stores.stream_visit_requests, stores.STREAM_VISIT_REQUESTS_SQL),
    ("stream_group_requests", stores.stream_group_requests, stores.STREAM_GROUP_REQUESTS_SQL),
    ("stream_declarations", stores.stream_declarations, stores.STREAM_DECLARATIONS_SQL),
    ("stream_registrations", stores.stream_registrations, stores.STREAM_REGISTRATIONS_SQL),
    ("stream_officer_audit", stores.stream_officer_audit, stores.STREAM_OFFICER_AUDIT_SQL),
    ("stream_login_alerts", stores.stream_login_alerts, stores.STREAM_LOGIN_ALERTS_SQL),
    ("stream_venue_crowd", stores.stream_venue_crowd, stores.STREAM_VENUE_CROWD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_store_job_matches_sql(spark, data_root, scale, name, job, sql):
    root = scale_dir(data_root, scale)
    assert_same_rows(job(spark, root), duck_rows(root, sql))


def _split_by_seq(df, parts):
    """Splits a table into ``parts`` slices in seq order (a test input layout)."""
    return df.repartitionByRange(parts, "seq").withColumn("slice", F.spark_partition_id())


def test_append_replay_adds_nothing_and_keeps_other_batches(spark, data_root):
    root = scale_dir(data_root, "odd")
    out = tempfile.mkdtemp(prefix="visit-log-")
    first = stores.append_visits_idempotent(spark, root, out)
    before = bag(first.collect())
    again = stores.append_visits_idempotent(spark, root, out)
    assert bag(again.collect()) == before
    extra = read_table(spark, root, "visits").limit(5)
    append_visits(extra, out, "extra")
    after = bag(read_visits(spark, out).select("seq", "person_id", "location", "event_ts", "status").collect())
    assert after - before == bag(extra.collect())
    assert before - after == bag([])


def test_registry_merge_in_batches_with_replays(spark, data_root):
    root = scale_dir(data_root, "odd")
    regs = read_table(spark, root, "registrations")
    sliced = _split_by_seq(regs, 4).persist()
    out = tempfile.mkdtemp(prefix="registry-")
    for i in [3, 1, 1, 2, 0, 3, 0]:  # late batches and replays
        registry.merge_registrations(sliced.where(F.col("slice") == i).drop("slice"), out, f"slice-{i}")
    expected = identity.first_registration(regs).collect()
    assert_same_rows(registry.registry_view(spark, out), expected)


def test_exposure_store_merges_equal_full_recompute(spark, data_root):
    root = scale_dir(data_root, "odd")
    visits, cases = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    new_visits = ingest.ingest_visit_requests(read_table(spark, root, "visit_requests"))
    new_cases = ingest.ingest_declarations(read_table(spark, root, "declarations"))
    out = tempfile.mkdtemp(prefix="exposure-store-")
    exposure_store.merge_batch(spark, out, "stored", visits, cases)
    v_sliced = _split_by_seq(new_visits, 3).persist()
    c_sliced = _split_by_seq(new_cases, 3).persist()
    for i in [0, 1, 1, 2, 0]:
        exposure_store.merge_batch(
            spark, out, f"batch-{i}",
            v_sliced.where(F.col("slice") == i).drop("slice"),
            c_sliced.where(F.col("slice") == i).drop("slice"),
        )
    full = exposure.exposures(visits.unionByName(new_visits), cases.unionByName(new_cases))
    assert_same_rows(exposure_store.read_exposures(spark, out), full.collect())


def test_visit_stream_restart_loses_and_repeats_nothing(spark, data_root):
    root = scale_dir(data_root, "odd")
    requests = read_table(spark, root, "visit_requests")
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "in")
    table = os.path.join(source, "visit_requests.parquet")
    sliced = _split_by_seq(requests, 4).persist()
    # A replayed copy of early requests arrives again in a later file.
    replayed = requests.orderBy("seq").limit(30)

    def add(df):
        df.coalesce(1).write.mode("append").parquet(table)

    add(sliced.where(F.col("slice") == 0).drop("slice"))
    add(sliced.where(F.col("slice") == 1).drop("slice"))

    def run():
        q = streams.stream_visit_requests(
            read_table_stream(spark, source, "visit_requests", files_per_batch=1),
            os.path.join(work, "visits"), os.path.join(work, "rejected"), os.path.join(work, "checkpoint"),
        )
        q.awaitTermination()
        assert q.exception() is None

    run()
    add(sliced.where(F.col("slice") == 2).drop("slice"))
    add(replayed)
    add(sliced.where(F.col("slice") == 3).drop("slice"))
    run()
    got = read_visits(spark, os.path.join(work, "visits")).select("seq", "person_id", "location", "event_ts", "status")
    assert_same_rows(got, ingest.ingest_visit_requests(requests).collect())
    rejected = spark.read.parquet(os.path.join(work, "rejected")).select("source", "seq", "reason")
    expected_rejects = ingest.rejected_requests(
        requests,
        read_table(spark, root, "group_requests").limit(0),
        read_table(spark, root, "declarations").limit(0),
    )
    assert_same_rows(rejected, expected_rejects.collect())


def test_streams_restart_after_a_crash_between_write_and_commit(spark, data_root, monkeypatch):
    """The first run writes the accepted rows of a batch and then fails; a restart completes the batch in place."""
    root = scale_dir(data_root, "odd")
    jobs = {
        "visit_requests": (streams.stream_visit_requests, ingest.ingest_visit_requests, VISITS.names),
        "group_requests": (streams.stream_group_requests, ingest.ingest_group_requests, ["seq", "member_pos", "person_id"]),
        "declarations": (streams.stream_declarations, ingest.ingest_declarations, CASES.names),
    }
    for table, (stream, batch, columns) in jobs.items():
        work = tempfile.mkdtemp(prefix="crash-")

        def run(checkpoint="checkpoint"):
            query = stream(read_table_stream(spark, root, table), f"{work}/rows", f"{work}/rejected", f"{work}/{checkpoint}")
            query.awaitTermination()

        with monkeypatch.context() as patched:
            patched.setattr(storing, "_quarantine", lambda *_: 1 / 0)
            with pytest.raises(StreamingQueryException):
                run()
        run()
        expected = bag(batch(read_table(spark, root, table)).select(*columns).collect())
        stored = spark.read.parquet(f"{work}/rows").select(*columns)
        assert bag(stored.collect()) == expected
        run("another checkpoint")  # a second stream adds its own rows to the same table
        assert bag(spark.read.parquet(f"{work}/rows").select(*columns).collect()) == expected + expected


def test_a_half_written_batch_is_repaired(spark, data_root):
    rows = read_table(spark, scale_dir(data_root, "odd"), "visits")
    out = tempfile.mkdtemp(prefix="half-")
    append_visits(rows.limit(20), out, "b")
    append_visits(rows, out, "b")
    assert_same_rows(read_visits(spark, out).select(*VISITS.names), rows.collect())


def test_unrelated_visits_leave_the_exposure_evidence_alone(spark):
    # Made-up people and venues.
    out = tempfile.mkdtemp(prefix="evidence-")
    day = lambda hour: dt.datetime(2024, 3, 20, hour)
    stay = lambda seq, person, venue: [(seq, person, venue, day(9), "Check-in"), (seq + 1, person, venue, day(11), "Check-out")]
    cases = spark.createDataFrame([(1, "Cafe A", day(10)), (2, "Cafe B", day(10))], CASES)
    exposure_store.merge_batch(spark, out, "first", spark.createDataFrame(stay(10, "P1", "Cafe A"), VISITS), cases)
    exposure_store.merge_batch(spark, out, "second", spark.createDataFrame(stay(20, "P2", "Cafe B"), VISITS))
    evidence = spark.read.parquet(f"{out}/exposure_evidence").select("batch_id", "person_id").collect()
    assert {tuple(r) for r in evidence} == {("first", "P1"), ("second", "P2")}
    assert {(r.person_id, r.case_seq) for r in exposure_store.read_exposures(spark, out).collect()} == {("P1", 1), ("P2", 2)}


def test_batch_ingest_stores_accepted_and_rejected_requests(spark, data_root):
    root = scale_dir(data_root, "odd")
    out = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        accepted = ingest_plans.ingest_visit_requests(spark, root, out)
        ingest_plans.ingest_group_requests(spark, root, out)
    rejected = read_store(spark, f"{out}/rejected", REJECTED_STORE).where("source = 'visit_requests'")
    seqs = [r.seq for r in accepted.select("seq").union(rejected.select("seq")).collect()]
    assert sorted(seqs) == sorted(r.seq for r in read_table(spark, root, "visit_requests").select("seq").distinct().collect())
    receipts = spark.read.parquet(f"{out}/group_receipts").drop("batch_id")
    assert_same_rows(receipts, ingest.group_receipts(read_table(spark, root, "group_requests")).collect())


def test_login_stream_sees_a_back_dated_case_at_the_next_login(spark):
    # Made-up people, venue and requests.
    work = tempfile.mkdtemp(prefix="login-stream-")
    source = os.path.join(work, "in")
    logins_table = os.path.join(source, "logins.parquet")
    cases_table = os.path.join(work, "cases")
    regs = spark.createDataFrame([(1, "P1", "Ann", dt.datetime(2024, 3, 1))], REGISTRATIONS)
    visits = spark.createDataFrame(
        [
            (10, "P1", "Cafe A", dt.datetime(2024, 3, 20, 14, 0), "Check-in"),
            (11, "P1", "Cafe A", dt.datetime(2024, 3, 20, 16, 0), "Check-out"),
        ],
        VISITS,
    )
    spark.createDataFrame([], CASES).write.parquet(cases_table)

    def login(seq, utc):
        spark.createDataFrame([(seq, "P1", utc)], LOGINS).coalesce(1).write.mode("append").parquet(logins_table)

    def run():
        q = streams.stream_login_alerts(
            read_table_stream(spark, source, "logins", files_per_batch=1),
            lambda: (regs, visits, spark.read.schema(CASES).parquet(cases_table)),
            os.path.join(work, "alerts"),
            os.path.join(work, "checkpoint"),
        )
        q.awaitTermination()
        assert q.exception() is None

    login(100, dt.datetime(2024, 3, 21, 1, 0))
    run()
    # The case is declared afterwards, for an instant before the first login.
    spark.createDataFrame([(500, "Cafe A", dt.datetime(2024, 3, 20, 15, 0))], CASES).write.mode("append").parquet(
        cases_table
    )
    login(101, dt.datetime(2024, 3, 22, 1, 0))
    run()
    alerts = spark.read.parquet(os.path.join(work, "alerts")).select("login_seq", "case_seq").collect()
    assert [(r.login_seq, r.case_seq) for r in alerts] == [(101, 500)]


def test_batches_ingested_into_one_folder_keep_all_rows(spark, data_root, tmp_path):
    root = scale_dir(data_root, "odd")
    jobs = {
        "visit_requests": (ingest_plans.ingest_visit_requests, ingest.ingest_visit_requests, "visits"),
        "group_requests": (ingest_plans.ingest_group_requests, ingest.ingest_group_requests, "visits"),
        "declarations": (ingest_plans.ingest_declarations, ingest.ingest_declarations, "cases"),
        "registrations": (ingest_plans.ingest_registrations, ingest.ingest_registrations, "people"),
    }
    for table, (job, rows, stored) in jobs.items():
        given = read_table(spark, root, table)
        for half in (0, 1):
            given.where(F.col("seq") % 2 == half).write.parquet(f"{tmp_path}/in{half}/{table}.parquet")
        for half in (0, 1, 0):  # the first batch comes again
            job(spark, f"{tmp_path}/in{half}", f"{tmp_path}/{table}")
        found = spark.read.parquet(f"{tmp_path}/{table}/{stored}").select("seq").collect()
        assert sorted(found) == sorted(rows(given).select("seq").collect())


def test_merged_visit_log_has_few_files_and_survives_stops_and_replays(spark, data_root, tmp_path, monkeypatch):
    log = str(tmp_path / "visits")
    visits = spark.read.parquet(f"{scale_dir(data_root, 'sf0.001')}/visits.parquet").where("event_ts < '2024-01-05'")
    batches = {f"b{i}": visits.where(F.pmod(F.hash("seq", "person_id"), F.lit(4)) == i) for i in range(4)}
    stored = lambda: read_visits(spark, log).select(*VISITS.names)
    for name in ("b0", "b1", "b2"):
        append_visits(batches[name], log, name)
    first_three = [tuple(r) for name in ("b0", "b1", "b2") for r in batches[name].collect()]

    with monkeypatch.context() as patched:  # stopped between writing the rows and counting the merge

        def stop(*_):
            raise RuntimeError("stopped")

        patched.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)
        with pytest.raises(RuntimeError):
            merge_visit_files(spark, log)
    assert_same_rows(stored(), first_three)
    for _ in range(2):
        merge_visit_files(spark, log)
        append_visits(batches["b1"], log, "b1")
        assert_same_rows(stored(), first_three)
    dates = visits.select(F.to_date("event_ts")).distinct().count()
    assert len(stored().inputFiles()) == dates

    for _ in range(2):  # later batches are added, replayed and merged in turn
        append_visits(batches["b3"], log, "b3")
        assert_same_rows(stored(), visits.collect())
        merge_visit_files(spark, log)
        assert_same_rows(stored(), visits.collect())
        assert len(stored().inputFiles()) == dates
    assert {r.batch_id for r in read_visits(spark, log).select("batch_id").distinct().collect()} == set(batches)


def test_merged_files_hold_equal_venues_side_by_side(spark, data_root, tmp_path):
    log = f"{tmp_path}/log"
    visits = read_table(spark, os.path.join(data_root, "sf0.001"), "visits")
    append_visits(visits, log, "stored")
    merge_visit_files(spark, log)
    files = glob.glob(f"{log}-merged/1/rows/*/*.parquet")
    assert files
    for file in files[:5]:
        keys = [(r.location, r.person_id) for r in spark.read.parquet(file).coalesce(1).select("location", "person_id").collect()]
        assert keys == sorted(keys)


def test_crowd_counts_late_and_replayed_rows_over_restarts(spark, tmp_path, monkeypatch):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 25, hour, minute)
    batches = [
        [(1, "a", "Mall", at(9), "Check-in"), (2, "b", "Mall", at(9, 30), "Check-in"), (3, "a", "Park", at(8), "Check-in")],
        [(1, "a", "Mall", at(9), "Check-in"), (4, "a", "Mall", at(11), "Check-out")],  # a replay and an exit
        [(5, "b", "Mall", at(9, 10), "Check-out"), (6, "c", "Mall", at(13), "Check-in")],  # logged late; after the instant
        [(7, "a", "Park", at(8), "Check-out"), (8, "d", "Gym", at(12), "Check-in"), (9, "e", "Gym", at(0) - dt.timedelta(1), "Check-in")],
    ]
    expected = [
        {("Mall", 2, at(9, 30)), ("Park", 1, at(8))},
        {("Mall", 1, at(11)), ("Park", 1, at(8))},
        {("Mall", 1, at(11)), ("Park", 1, at(8))},
        {("Mall", 1, at(11)), ("Park", 0, at(8)), ("Gym", 1, at(12))},
    ]

    def run():
        visits = read_table_stream(spark, str(tmp_path), "visits")
        query = streams.stream_venue_crowd(visits, at(12), f"{tmp_path}/crowd", f"{tmp_path}/checkpoint")
        query.awaitTermination()

    for rows, counts in zip(batches, expected):
        spark.createDataFrame(rows, VISITS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/visits.parquet")

        def write_and_stop(*given):
            crowd.store_crowd(*given)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patched:  # stopped after the write, before the batch counts as done
            patched.setattr(streams, "store_crowd", write_and_stop)
            with pytest.raises(StreamingQueryException):
                run()
        run()
        assert {tuple(r) for r in crowd.read_crowd(spark, f"{tmp_path}/crowd").collect()} == counts
