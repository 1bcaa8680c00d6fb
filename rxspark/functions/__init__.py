"""Column expressions: parsing, formatting and rule predicates."""

from rxspark.functions.expressions import (
    AMOUNT_PATTERN,
    BIRTH_NUMBER_PATTERN,
    DAY_MONTH_YEAR_PATTERN,
    birth_number_ok,
    exact_mean,
    instant_as_ntz,
    ntz_as_instant,
    is_missing,
    month_of,
    number_text,
    parse_amount,
    parse_day_month_year,
    rx_label,
    too_long,
    too_many_digits,
    without_slashes,
)

__all__ = [
    "AMOUNT_PATTERN",
    "BIRTH_NUMBER_PATTERN",
    "DAY_MONTH_YEAR_PATTERN",
    "birth_number_ok",
    "exact_mean",
    "instant_as_ntz",
    "ntz_as_instant",
    "is_missing",
    "month_of",
    "number_text",
    "parse_amount",
    "parse_day_month_year",
    "rx_label",
    "too_long",
    "too_many_digits",
    "without_slashes",
]
