"""Scalar column functions. All are built-in Spark expressions, so they stay inside
whole-stage code generation, and none depends on the session time zone."""

from tripmart.functions.scalars import (
    clock_literal,
    clock_timestamp,
    hour_of_day,
    iso_weekday,
    local_to_utc_clock,
    parse_clock_text,
    round_half_even,
    share_label,
    trunc_day,
    trunc_hour,
    trunc_month,
)

__all__ = [
    "clock_literal",
    "clock_timestamp",
    "hour_of_day",
    "iso_weekday",
    "local_to_utc_clock",
    "parse_clock_text",
    "round_half_even",
    "share_label",
    "trunc_day",
    "trunc_hour",
    "trunc_month",
]
