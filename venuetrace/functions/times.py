"""Local time, text dates and times, and time validation as column expressions.

Every function here works on ``TIMESTAMP_NTZ`` columns with field arithmetic
only, so the result never depends on ``spark.sql.session.timeZone`` (Spark's
``date_format`` and ``date_trunc`` shift NTZ values inside daylight-saving gaps
of the session zone).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuetrace.config import LOCAL_OFFSET_HOURS

# Shapes of typed date and time text: yyyy-MM-dd and HH:mm:ss with hour 00-23, without a line break at the end.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_to_seconds(ts: Column | str) -> Column:
    """Drops the fraction of a second of an NTZ timestamp."""
    ts = _col(ts)
    fraction = F.date_part(F.lit("SECOND"), ts) - F.second(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def local_from_utc(utc_ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC wall time plus a fixed offset, cut to whole seconds."""
    shifted = _col(utc_ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return cut_to_seconds(shifted)


def date_text(ts: Column | str) -> Column:
    """The calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return F.to_date(_col(ts)).cast("string")


def time_text(ts: Column | str) -> Column:
    """The time of day of a timestamp as ``HH:mm:ss`` text, fractions dropped."""
    ts = _col(ts)
    return F.concat_ws(
        ":",
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
        F.lpad(F.second(ts).cast("string"), 2, "0"),
    )


def valid_date_time(date_txt: Column | str, time_txt: Column | str) -> Column:
    """True when the texts are exactly ``yyyy-MM-dd`` naming a real date and
    ``HH:mm:ss`` with hour 00-23; false (never null) otherwise."""
    d, t = _col(date_txt), _col(time_txt)
    shaped = d.rlike(DATE_TEXT_PATTERN) & t.rlike(TIME_TEXT_PATTERN)
    real_date = F.try_to_date(d, "yyyy-MM-dd").isNotNull()
    return F.coalesce(shaped & real_date, F.lit(False))


def local_timestamp(date_txt: Column | str, time_txt: Column | str) -> Column:
    """The local timestamp named by valid date and time text, else null."""
    d, t = _col(date_txt), _col(time_txt)
    day = F.to_date(d, "yyyy-MM-dd").cast("timestamp_ntz")
    offset = F.make_dt_interval(
        F.lit(0),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"),
    )
    return F.when(valid_date_time(d, t), day + offset)


def ntz_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that Catalyst folds and pushes to the scan."""
    return F.lit(to_local_text(value)).cast("timestamp_ntz")


def to_local_text(value: str | _dt.datetime | _dt.date) -> str:
    """Normalises an as-of value to ``yyyy-MM-dd HH:mm:ss``, cut to whole seconds."""
    if isinstance(value, _dt.datetime):
        return value.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    parsed = _dt.datetime.fromisoformat(str(value).strip())
    return parsed.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def to_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    return _dt.datetime.strptime(to_local_text(value), "%Y-%m-%d %H:%M:%S")


def lookback_cutoff(as_of: str | _dt.datetime, days: int) -> _dt.datetime:
    """The first instant that still counts as recent: as-of minus ``days``."""
    return to_datetime(as_of) - _dt.timedelta(days=days)
