"""Every job with DuckDB SQL agrees with it over the test tables."""

import datetime as dt
import time

import pytest

from tests.conftest import assert_same_rows, duck_rows, scale_dir
from venuetrace.plans import ingest, people, questions, summaries

JOBS = [
    ("venue_visitors_by_sql", questions.venue_visitors_by_sql, questions.VENUE_VISITORS_SQL),
    ("stamp_local_time", ingest.stamp_local_time, ingest.STAMP_LOCAL_TIME_SQL),
    ("parse_event_times", ingest.parse_event_times, ingest.PARSE_EVENT_TIMES_SQL),
    ("ingest_visit_requests", ingest.ingest_visit_requests, ingest.INGEST_VISIT_REQUESTS_SQL),
    ("expand_groups", ingest.expand_groups, ingest.EXPAND_GROUPS_SQL),
    ("ingest_group_requests", ingest.ingest_group_requests, ingest.INGEST_GROUP_REQUESTS_SQL),
    ("group_receipts", ingest.group_receipts, ingest.GROUP_RECEIPTS_SQL),
    ("ingest_declarations", ingest.ingest_declarations, ingest.INGEST_DECLARATIONS_SQL),
    ("ingest_registrations", ingest.ingest_registrations, ingest.INGEST_REGISTRATIONS_SQL),
    ("rejected_requests", ingest.rejected_requests, ingest.REJECTED_REQUESTS_SQL),
    ("union_logs", ingest.union_logs, ingest.UNION_LOGS_SQL),
    ("export_visits_text", ingest.export_visits_text, ingest.EXPORT_VISITS_TEXT_SQL),
    ("export_cases_text", ingest.export_cases_text, ingest.EXPORT_CASES_TEXT_SQL),
    ("first_registration", people.first_registration, people.FIRST_REGISTRATION_SQL),
    ("resolve_logins", people.resolve_logins, people.RESOLVE_LOGINS_SQL),
    ("repeat_registrations", people.repeat_registrations, people.REPEAT_REGISTRATIONS_SQL),
    ("unregistered_visitors", people.unregistered_visitors, people.UNREGISTERED_VISITORS_SQL),
    ("people_without_history", people.people_without_history, people.PEOPLE_WITHOUT_HISTORY_SQL),
    ("verify_officers", people.verify_officers, people.VERIFY_OFFICERS_SQL),
    ("officer_failed_attempts", people.officer_failed_attempts, people.OFFICER_FAILED_ATTEMPTS_SQL),
    ("location_history", people.location_history, people.LOCATION_HISTORY_SQL),
    ("numbered_history", people.numbered_history, people.NUMBERED_HISTORY_SQL),
    ("login_history", people.login_history, people.LOGIN_HISTORY_SQL),
    ("history_report", people.history_report, people.HISTORY_REPORT_SQL),
    ("exposed_people_per_case", summaries.exposed_people_per_case, summaries.EXPOSED_PEOPLE_PER_CASE_SQL),
    ("exposures_per_venue_day", summaries.exposures_per_venue_day, summaries.EXPOSURES_PER_VENUE_DAY_SQL),
    ("monitoring_list", summaries.monitoring_list, summaries.MONITORING_LIST_SQL),
    ("exposure_report", summaries.exposure_report, summaries.EXPOSURE_REPORT_SQL),
    (
        "new_exposures_from_declarations",
        summaries.new_exposures_from_declarations,
        summaries.NEW_EXPOSURES_FROM_DECLARATIONS_SQL,
    ),
    ("login_exposure_alerts", summaries.login_exposure_alerts, summaries.LOGIN_EXPOSURE_ALERTS_SQL),
    ("login_exposure_status", summaries.login_exposure_status, summaries.LOGIN_EXPOSURE_STATUS_SQL),
    ("login_exposure_report", summaries.login_exposure_report, summaries.LOGIN_EXPOSURE_REPORT_SQL),
    ("exposure_trend", summaries.exposure_trend, summaries.EXPOSURE_TREND_SQL),
    ("unpaired_events", summaries.unpaired_events, summaries.UNPAIRED_EVENTS_SQL),
    ("unmatched_case_venues", summaries.unmatched_case_venues, summaries.UNMATCHED_CASE_VENUES_SQL),
    ("venue_text_variants", summaries.venue_text_variants, summaries.VENUE_TEXT_VARIANTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    root = scale_dir(data_root, scale)
    assert_same_rows(job(spark, root), duck_rows(root, sql))


def test_values_in_a_question_are_only_data(spark, data_root):
    root = scale_dir(data_root, "sf0.001")
    assert questions.venue_visitors_by_sql(spark, root, values={"location": "x' OR '1'='1"}).count() == 0
    found = questions.venue_visitors_by_sql(spark, root, "SELECT count(*) AS n FROM {cases} WHERE location = :v", {"v": "'"})
    assert found.first().n == 0


def test_questions_may_hold_braces_and_plain_table_names(spark, data_root):
    root = scale_dir(data_root, "sf0.001")
    ask = lambda sql: questions.venue_visitors_by_sql(spark, root, sql).first()[0]
    expected = duck_rows(root, "SELECT count(*) FROM visits WHERE regexp_full_match(person_id, 'P[0-9]{9}')")[0][0]
    assert ask("SELECT count(*) FROM visits WHERE person_id RLIKE '^P[0-9]{9}$'") == expected > 0
    assert ask("WITH v AS (SELECT * FROM {visits}) SELECT count(*) FROM v, (SELECT '{}' AS x)") > 0


def test_default_period_does_not_depend_on_the_time_zone(spark, data_root, monkeypatch):
    root = scale_dir(data_root, "sf0.001")
    expected = duck_rows(root, questions.VENUE_VISITORS_SQL)
    try:
        monkeypatch.setenv("TZ", "Asia/Singapore")
        time.tzset()
        assert_same_rows(questions.venue_visitors_by_sql(spark, root), expected)
        period = {"start": dt.datetime(2024, 3, 11, 12), "end": dt.datetime(2024, 3, 25, 12)}
        assert_same_rows(questions.venue_visitors_by_sql(spark, root, values=period), expected)
    finally:
        monkeypatch.undo()
        time.tzset()


def _exchanges(plan, column):
    """How often a physical plan moves rows that hold ``column``."""
    children = plan.children()
    below = sum(_exchanges(children.apply(i), column) for i in range(children.size()))
    return below + (plan.nodeName() == "Exchange" and f"{column}#" in plan.output().toString())


@pytest.fixture
def shuffled(spark):
    """No table is small enough to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_history_report_moves_the_log_once(spark, data_root, shuffled):
    report = people.history_report(spark, scale_dir(data_root, "sf0.001"))
    assert _exchanges(report._jdf.queryExecution().executedPlan(), "location") == 1


def test_login_report_moves_the_log_once(spark, data_root, shuffled):
    report = summaries.login_exposure_report(spark, scale_dir(data_root, "sf0.001"))
    assert _exchanges(report._jdf.queryExecution().executedPlan(), "status") == 1
