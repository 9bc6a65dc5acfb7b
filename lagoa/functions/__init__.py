"""Column expressions: all are built-in Spark expressions, so they run inside
whole-stage code generation with no Python per row."""

from lagoa.functions.dates import local_date, local_time, parse_day_month_year, to_utc_instant
from lagoa.functions.numbers import (
    classify_threshold,
    demand_potential,
    digits_to_long,
    format_currency,
    is_whole_number,
    parse_decimal_comma,
    parse_integer,
    parse_locale_number,
    parse_mixed_decimal,
    round_half_up,
)

__all__ = [
    "classify_threshold",
    "demand_potential",
    "digits_to_long",
    "format_currency",
    "is_whole_number",
    "local_date",
    "local_time",
    "parse_day_month_year",
    "parse_decimal_comma",
    "parse_integer",
    "parse_locale_number",
    "parse_mixed_decimal",
    "round_half_up",
    "to_utc_instant",
]
