"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split sees it: Java's Unicode \s (which
# includes the no-break space) plus the four information separators.
_WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
_OUTER_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# M/d/yyyy H:mm with one- or two-digit month, day and hour.
_MINUTE_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; a null predicate gives 0, never null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def round_half_even(c: Column | str, scale: int) -> Column:
    """Round a double to ``scale`` decimals, ties to even, on the scaled value.

    This is what a vectorised round of floats does: multiply, round to the
    nearest integer with ties to even, divide. Adding 0.0 turns -0.0 into 0.0.
    """
    factor = F.lit(float(10**scale))
    return F.rint(_col(c) * factor) / factor + F.lit(0.0)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimals with ties away from zero, as SQL ROUND does."""
    return F.round(_col(c), scale) + F.lit(0.0)


def pct(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """100 * numerator / denominator, rounded; null when the denominator is 0 or null."""
    ratio = F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
    return round_half_up(ratio, scale)


def normalize_space(c: Column | str) -> Column:
    """Collapse each run of Unicode white space to one space and trim; nulls stay null."""
    return F.trim(F.regexp_replace(_col(c), _WHITESPACE_RUN, " "))


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, keeping inner runs."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def parse_minute_timestamp(c: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` text into a zoneless timestamp.

    Null text and text that is not a real date and time both give null; the
    result never depends on the session time zone or ANSI setting.
    """
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _MINUTE_TIMESTAMP, i).cast("int")

    matches = text.rlike(_MINUTE_TIMESTAMP)
    built = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(matches, built)


def year_month(date_col: Column | str) -> Column:
    """The ``yyyy-MM`` label of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")
