"""Timestamp bucketing, rounding and label formatting.

Trip and weather times are wall-clock values (`TIMESTAMP_NTZ`). Spark's `date_trunc` returns a
zoned timestamp and would shift non-existent local hours in a daylight-saving session, so the
truncations here rebuild the value from its fields instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_literal(value: str | dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal, e.g. '2024-01-01 00:00:00'."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def clock_timestamp(c: ColumnOrName) -> Column:
    """Coerce to a wall-clock timestamp with no zone conversion."""
    return _col(c).cast("timestamp_ntz")


def parse_clock_text(c: ColumnOrName) -> Column:
    """Parse text of the form 'yyyy-MM-ddTHH:mm' (e.g. '2024-01-05T13:00') into a wall-clock
    timestamp. NULL when the text is NULL, has another form or names no real clock time; no
    error is raised under ANSI mode and no time zone is involved."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"

    def field(i: int) -> Column:
        return F.regexp_extract(_col(c), pattern, i).try_cast("int")

    return F.try_make_timestamp_ntz(field(1), field(2), field(3), field(4), field(5), F.lit(0))


def trunc_hour(c: ColumnOrName) -> Column:
    """Floor a wall-clock timestamp to the hour."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def trunc_day(c: ColumnOrName) -> Column:
    """Floor a wall-clock timestamp to midnight."""
    return _col(c).cast("date").cast("timestamp_ntz")


def trunc_month(c: ColumnOrName) -> Column:
    """First instant of the timestamp's calendar month."""
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def hour_of_day(c: ColumnOrName) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(_col(c))


def iso_weekday(c: ColumnOrName) -> Column:
    """Day of the week, 1 = Monday through 7 = Sunday."""
    return F.weekday(_col(c)) + 1


def local_to_utc_clock(c: ColumnOrName, zone: str) -> Column:
    """Read a wall-clock timestamp as local time in `zone` and return the UTC wall clock."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(c))


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Round a double to `digits` places with ties to even on the scaled value, the way
    NumPy and pandas round (0.125 -> 0.12, 0.575 -> 0.57)."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def share_label(count: ColumnOrName, pct: ColumnOrName) -> Column:
    """A label such as '1,234,567 (12.2%)': the count with thousands separators and the
    percentage with one decimal, rounded from the exact binary value with ties to even."""
    return F.concat(
        F.format_number(_col(count), 0), F.lit(" ("), F.format_number(_col(pct), 1), F.lit("%)")
    )
