"""Text renderings of the typed results, one row per line.

Reports are the last step: every job above returns typed rows, and these
functions render them as numbered text lines, one set per requested person (or
login). Every requested person gets at least one line, so an empty answer is
an explicit message rather than a missing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.config import MONITOR_DAYS
from venuetrace.functions.times import date_text, time_text

REPORT_COLUMNS = ["person_id", "line_no", "text"]

HISTORY_HEADING = "Events logged under this ID, first logged first"
NO_HISTORY = "There is no location history under this ID."
EXPOSURE_HEADING = "Stays that overlap a declared case"
EXPOSURE_COLUMNS_HEADING = "number, venue, date, entry, exit"
NO_EXPOSURE = "There is no exposure to report."


def _line(number: Column | int, text: Column | str) -> Column:
    number, text = (x if isinstance(x, Column) else F.lit(x) for x in (number, text))
    return F.struct(number.cast("long").alias("line_no"), text.alias("text"))


def _lines(number: str, headings: list[str], text: Column) -> Column:
    """The line of a row numbered by ``number``; the first row of a key also gives the ``headings``."""
    own = F.array(_line(F.col(number) + len(headings), text))
    heads = F.array(*(_line(i + 1, h) for i, h in enumerate(headings)))
    return F.when(F.col(number) == 1, F.concat(heads, own)).otherwise(own)


def _report(
    requested: DataFrame, rows: DataFrame, key: list[str], number: str, headings: list[str], text: Column, nothing: str, closing: Column | None = None
) -> DataFrame:
    """The lines of every requested key, from one pass over its ``rows`` numbered by ``number``.

    The first row of a key also gives the ``headings``, and each row the lines of
    ``closing``. A key without rows gets the line ``nothing``.
    """
    lines = _lines(number, headings, text)
    if closing is not None:
        lines = F.concat(lines, closing)
    lines = F.when(F.col(number).isNull(), F.array(_line(1, nothing))).otherwise(lines)
    found = requested.select(*key).distinct().join(rows, key, "left")
    return found.select(*key, F.explode(lines).alias("line")).select(*key, "line.line_no", "line.text")


def history_report(people: DataFrame, numbered: DataFrame, history: DataFrame) -> DataFrame:
    """Heading plus one line per history row, or one no-history line.

    ``numbered`` is the numbered history (see ``numbered_history``) of just the
    requested people, so its rows become lines where they are. ``history`` is the
    same before numbering; only its IDs are read, to find people without any.
    """
    text = F.format_string(
        "%d) %s %s %s %s",
        F.col("line_no"),
        date_text("event_ts"),
        time_text("event_ts"),
        F.col("location"),
        F.col("status"),
    )
    told = numbered.select("person_id", F.explode(_lines("line_no", [HISTORY_HEADING], text)).alias("line"))
    silent = people.select("person_id").distinct().join(history.select("person_id"), "person_id", "left_anti")
    lines = told.unionByName(silent.select("person_id", _line(1, NO_HISTORY).alias("line")))
    return lines.select("person_id", "line.line_no", "line.text")


def exposure_lines(
    exposure_rows: DataFrame,
    requested: DataFrame,
    key: list[str],
    monitor_days: int = MONITOR_DAYS,
) -> DataFrame:
    """Report lines per requested key (a person, or a login and its person).

    ``exposure_rows`` are numbered exposures carrying ``key`` columns and
    ``exposure_no``; ``requested`` lists every key that gets a report. The last
    exposure also gives the monitoring advice.
    """
    of_key = Window.partitionBy(*key)
    rows = exposure_rows.withColumns(
        {"_count": F.count(F.lit(1)).over(of_key), "_latest": F.max(F.to_date("case_ts")).over(of_key)}
    )
    text = F.format_string(
        "%d) %s %s %s %s",
        F.col("exposure_no"),
        F.col("location"),
        date_text("case_ts"),
        time_text("check_in_ts"),
        time_text("check_out_ts"),
    )
    advice = F.format_string(
        "Please monitor your health for %d days from the latest exposure date, %s (until %s).",
        F.lit(monitor_days),
        F.col("_latest").cast("string"),
        F.date_add("_latest", monitor_days).cast("string"),
    )
    headings = [EXPOSURE_HEADING, EXPOSURE_COLUMNS_HEADING]
    closing = F.filter(F.array(_line(F.col("_count") + len(headings) + 1, advice)), lambda _: F.col("exposure_no") == F.col("_count"))
    return _report(requested, rows, key, "exposure_no", headings, text, NO_EXPOSURE, closing)


def exposure_report(people: DataFrame, exposure_rows: DataFrame, monitor_days: int = MONITOR_DAYS) -> DataFrame:
    """Exposure check text per requested person."""
    return exposure_lines(exposure_rows, people, ["person_id"], monitor_days)
