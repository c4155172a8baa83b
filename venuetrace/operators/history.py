"""Location history: every logged entry and exit of a person, in log order.

History has no time limit, keeps repeated rows and follows log order (``seq``),
not event time, because that is the order requests were received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from venuetrace.config import NUMBERING_BLOCK
from venuetrace.functions.numbering import number_rows_in_blocks
from venuetrace.operators.exposure import restrict_to_people
from venuetrace.operators.identity import successful_logins

VISIT_COLUMNS = ["seq", "person_id", "location", "event_ts", "status"]
HISTORY_COLUMNS = ["person_id", "line_no", "seq", "location", "event_ts", "status"]


def location_history(visits: DataFrame, people: DataFrame) -> DataFrame:
    """Every visit row of the given people, of any date, duplicates kept."""
    return restrict_to_people(visits, people).select(*VISIT_COLUMNS)


def numbered_history(visits: DataFrame, block: int = NUMBERING_BLOCK, wanted: DataFrame | None = None) -> DataFrame:
    """Each person's visit rows numbered 1..n by seq.

    With ``wanted``, only the people in it, once for each of their rows there and with its other columns first.

    A visitor seen everywhere may hold a large share of the log, so rows are
    numbered within blocks of ``block`` request numbers, each in its own task.
    """
    more = [] if wanted is None else [c for c in wanted.columns if c != "person_id"]
    return number_rows_in_blocks(visits, "person_id", "seq", "line_no", block=block, wanted=wanted).select(
        *more, *HISTORY_COLUMNS
    )


def login_history(logins: DataFrame, registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """For each successful login, the person's numbered history.

    The history is numbered once per person, so repeated logins do not repeat that
    work, and the log is moved once, whatever number of people logged in.
    """
    ok = successful_logins(logins, registrations).selectExpr("seq AS login_seq", "person_id")
    return numbered_history(visits, wanted=ok)
