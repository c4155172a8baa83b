"""Properties of the exposure job on generated logs, and the shape of its plan.

The logs are generated: made-up people at two venues over two days, with
entries and exits at random minutes, repeated rows and repeated cases.
"""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import bag, scale_dir
from venuetrace.functions.numbering import number_rows
from venuetrace.operators import exposure
from venuetrace.schemas import CASES, VISITS
from venuetrace.sources.tables import read_table

AS_OF = "2024-03-21 12:00:00"
DAYS = [dt.date(2024, 3, 20), dt.date(2024, 3, 21)]
VENUES = ["Hall", "Hall "]
PEOPLE = ["A", "B", "C"]


def _instant(day, minute):
    return dt.datetime.combine(DAYS[day], dt.time()) + dt.timedelta(minutes=minute)


events = st.lists(
    st.tuples(
        st.sampled_from(PEOPLE),
        st.sampled_from(VENUES),
        st.integers(0, 1),
        st.integers(0, 24 * 60 - 1),
        st.sampled_from(["Check-in", "Check-out"]),
    ),
    min_size=0,
    max_size=14,
)
cases = st.lists(
    st.tuples(st.sampled_from(VENUES), st.integers(0, 1), st.integers(0, 24 * 60 - 1)),
    min_size=1,
    max_size=4,
)
SETTINGS = settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def _frames(spark, event_rows, case_rows, copies=()):
    visits = [
        (i + 1, p, v, _instant(d, m), s) for i, (p, v, d, m, s) in enumerate(event_rows)
    ]
    visits += [visits[i % len(visits)] for i in copies] if visits else []
    cases_ = [(1000 + i, v, _instant(d, m)) for i, (v, d, m) in enumerate(case_rows)]
    return spark.createDataFrame(visits, VISITS), spark.createDataFrame(cases_, CASES)


def _answer(df):
    return bag(df.collect())


@SETTINGS
@given(event_rows=events, case_rows=cases, copies=st.lists(st.integers(0, 20), max_size=3))
def test_exposures_equal_the_stay_chain(spark, event_rows, case_rows, copies):
    visits, cases_ = _frames(spark, event_rows, case_rows, copies)
    direct = exposure.exposures(visits, cases_, AS_OF, 14)
    stays = exposure.stays_covering_cases(visits, cases_, AS_OF, 14)
    first = stays.groupBy("person_id", "case_seq", "location", "case_ts").agg(
        F.min_by(F.struct("check_in_ts", "check_out_ts"), F.struct("in_seq", "out_seq")).alias("pick")
    )
    chain = number_rows(first, "person_id", "case_seq", "exposure_no").select(
        "person_id", "exposure_no", "case_seq", "location", "case_ts", "pick.check_in_ts", "pick.check_out_ts"
    )
    assert _answer(direct) == _answer(chain)


@SETTINGS
@given(event_rows=events, case_rows=cases, extra=st.tuples(
    st.sampled_from(PEOPLE), st.sampled_from(VENUES), st.integers(0, 1), st.integers(0, 1439),
    st.sampled_from(["Check-in", "Check-out"]),
))
def test_adding_an_event_never_removes_an_exposure(spark, event_rows, case_rows, extra):
    visits, cases_ = _frames(spark, event_rows, case_rows)
    more, _ = _frames(spark, event_rows + [extra], case_rows)
    key = ["person_id", "case_seq"]
    before = {tuple(r) for r in exposure.exposures(visits, cases_, AS_OF, 14).select(*key).collect()}
    after = {tuple(r) for r in exposure.exposures(more, cases_, AS_OF, 14).select(*key).collect()}
    assert before <= after


@SETTINGS
@given(event_rows=events, case_rows=cases, person=st.sampled_from(PEOPLE), parts=st.integers(1, 5))
def test_one_person_and_repartitioning_change_nothing(spark, event_rows, case_rows, person, parts):
    visits, cases_ = _frames(spark, event_rows, case_rows)
    full = exposure.exposures(visits, cases_, AS_OF, 14)
    spread = exposure.exposures(visits.repartition(parts), cases_.repartition(parts), AS_OF, 14)
    assert _answer(full) == _answer(spread)
    people = visits.sparkSession.createDataFrame([(person,)], "person_id string")
    one = exposure.exposures(visits, cases_, AS_OF, 14, people=people)
    assert _answer(one) == _answer(full.where(F.col("person_id") == person))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exposure_plan_has_no_product_udf_or_global_window(spark, data_root):
    root = scale_dir(data_root, "sf0.001")
    visits, cases_ = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    plan = _plan(exposure.exposures(visits, cases_))
    for banned in ["CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]:
        assert banned not in plan
    assert "Window [row_number()" in plan and "[person_id#" in plan
    # The visit scan is pruned to the five columns and filtered by the lookback date.
    assert "GreaterThanOrEqual(event_ts,2024-03-11T00:00)" in plan
