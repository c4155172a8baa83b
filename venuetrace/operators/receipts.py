"""The one-line acknowledgement every request receives.

Covers registrations, single check-ins and check-outs, case declarations,
person log-ins and officer log-ins. Names, IDs and venues are copied exactly
into the text; a credential never appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.config import LOCAL_OFFSET_HOURS, RPC_CHECK_IN
from venuetrace.operators.identity import resolve_logins, verify_officers
from venuetrace.operators.ingest import declaration_verdicts, ingest_registrations, visit_request_verdicts

RECEIPT_COLUMNS = ["kind", "seq", "ok", "text"]


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _receipt(df: DataFrame, kind: str, ok: Column, text: Column) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), "seq", ok.alias("ok"), text.alias("text"))


def receipts(
    registrations: DataFrame,
    visit_requests: DataFrame,
    declarations: DataFrame,
    logins: DataFrame,
    officer_attempts: DataFrame,
    officers: DataFrame,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """One row per distinct (kind, seq): whether it succeeded and its reply line."""
    register = _receipt(
        ingest_registrations(registrations),
        "register",
        F.lit(True),
        F.format_string("New in the registry: %s, ID %s.", _text("name"), _text("person_id")),
    )

    visits = visit_request_verdicts(visit_requests, offset_hours)
    verb = F.when(F.col("rpc") == F.lit(RPC_CHECK_IN), F.lit("entry")).otherwise(F.lit("exit"))
    visit_ok = F.col("reason").isNull()
    visit = _receipt(
        visits,
        "visit",
        visit_ok,
        F.when(
            visit_ok,
            F.format_string(
                "Noted for %s, ID %s: %s, %s, %s %s.",
                _text("name"), _text("person_id"), verb, _text("location"),
                _text("date_text"), _text("time_text"),
            ),
        ).otherwise(
            F.format_string(
                "Not noted for %s, ID %s: %s, %s %s (%s).",
                _text("name"), _text("person_id"), _text("location"),
                _text("date_text"), _text("time_text"), F.col("reason"),
            )
        ),
    )

    declared = declaration_verdicts(declarations).dropDuplicates(["seq"])
    declare_ok = F.col("reason").isNull()
    declare = _receipt(
        declared,
        "declare",
        declare_ok,
        F.when(
            declare_ok,
            F.format_string(
                "Case noted: %s, %s %s.", _text("location"), _text("date_text"), _text("time_text")
            ),
        ).otherwise(
            F.format_string(
                "Case not noted: %s, %s %s (%s).",
                _text("location"), _text("date_text"), _text("time_text"), F.col("reason"),
            )
        ),
    )

    resolved = resolve_logins(logins, registrations).dropDuplicates(["seq"])
    login = _receipt(
        resolved,
        "login",
        F.col("registered"),
        F.when(
            F.col("registered"),
            F.format_string("Session open for %s, ID %s.", _text("name"), _text("person_id")),
        ).otherwise(
            F.format_string("No session: the registry has no ID %s.", _text("person_id"))
        ),
    )

    audit = verify_officers(officer_attempts, officers).dropDuplicates(["seq"])
    officer = _receipt(
        audit,
        "officer_login",
        F.col("accepted"),
        F.when(F.col("accepted"), F.lit("Officer session open.")).otherwise(
            F.lit("No officer session: ID and credential do not belong together.")
        ),
    )
    return register.unionByName(visit).unionByName(declare).unionByName(login).unionByName(officer)
