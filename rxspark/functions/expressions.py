"""Column expressions shared by the checks, loads and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birth number: six digits, an optional slash, then three or four digits, and
# nothing else. `\A` and `\z` anchor at the very ends: `$` would also accept a
# final newline.
BIRTH_NUMBER_PATTERN = r"\A[0-9]{6}/?[0-9]{3,4}\z"

# Day.month.year as typed at the counter: one or two digits for day and month.
DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"

# An amount with '.' as the decimal mark and at most two decimals.
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"

# Label of the prescription-only flag in reports: 1 is "yes", anything else "no".
RX_LABEL_YES = "Ano"
RX_LABEL_NO = "Ne"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, text: bool) -> Column:
    """Null, or for text exactly empty; blanks-only text is a value."""
    c = col(c)
    return (c.isNull() | (c == F.lit(""))) if text else c.isNull()


def too_long(c: Column | str, max_bytes: int) -> Column:
    """Text longer than `max_bytes` UTF-8 bytes; null is never too long."""
    return F.coalesce(F.octet_length(col(c)) > F.lit(max_bytes), F.lit(False))


def too_many_digits(c: Column | str, max_digits: int) -> Column:
    """An integer whose absolute value has more than `max_digits` digits."""
    c = col(c)
    bound = 10**max_digits
    return F.coalesce((c >= F.lit(bound)) | (c <= F.lit(-bound)), F.lit(False))


def without_slashes(c: Column | str) -> Column:
    """Birth numbers compare with every '/' removed."""
    return F.translate(col(c), "/", "")


def birth_number_ok(c: Column | str) -> Column:
    return col(c).rlike(BIRTH_NUMBER_PATTERN)


def rx_label(c: Column | str) -> Column:
    return F.when(col(c) == 1, F.lit(RX_LABEL_YES)).otherwise(F.lit(RX_LABEL_NO))


def parse_day_month_year(c: Column | str) -> Column:
    """Date from exactly D.M.YYYY text, or null when the text or the date is invalid."""
    c = col(c)
    parsed = F.try_to_timestamp(c, F.lit("d.M.yyyy")).cast("date")
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), parsed)


def parse_amount(c: Column | str) -> Column:
    """decimal(10,2) from '159.60' or '159.6', or null (a decimal comma fails)."""
    c = col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("decimal(10,2)"))


def number_text(c: Column | str) -> Column:
    """A decimal in plain notation with '.', without trailing fractional zeros.

    59.80 gives '59.8', 100.00 gives '100' and -0.50 gives '-0.5'; null stays null.
    """
    # A small decimal such as 0E-20 casts to scientific notation unless ANSI mode is on.
    text = F.when(col(c) == 0, F.lit("0")).otherwise(col(c).cast("string"))
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1")
    return F.regexp_replace(trimmed, r"\.\z", "")


def month_of(c: Column | str) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of a decimal sum, exact or rounded half up to 20 places; null on 0 rows."""
    return F.try_divide(total.cast("decimal(38,20)"), count.cast("decimal(20,0)"))


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_as_instant(c: str) -> Column:
    """A timestamp without zone read as UTC wall time, as a zoned timestamp.

    Event-time watermarks need a zoned timestamp; going through microseconds
    since the epoch keeps the result independent of the session time zone.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_NTZ_EPOCH}, {c})"))


def instant_as_ntz(c: str) -> Column:
    """The inverse of `ntz_as_instant`: UTC wall time of a zoned timestamp."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({c}), {_NTZ_EPOCH})")
