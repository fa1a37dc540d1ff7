"""Missing-value spellings, lenient number parsing and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletext.presets import NULL_SPELLINGS

# Decimal text. A cast alone would also take "7f", "7.25d", "0x1p3" and "inf".
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_null_spelling(value: Column, spellings: list[str] = NULL_SPELLINGS) -> Column:
    """True when ``value`` minus edge spaces is a missing-value spelling.

    Only the space character is trimmed; a tab keeps ``"\\tnull"`` a value.
    Null input gives null (neither true nor false).
    """
    return F.trim(value).isin(list(spellings))


def null_if_spelled(value: Column, spellings: list[str] = NULL_SPELLINGS) -> Column:
    """``value``, or null when it is a missing-value spelling."""
    return F.when(is_null_spelling(value, spellings), F.lit(None)).otherwise(value)


def parse_number(value: Column, type_name: str, strict: bool = False) -> Column:
    """Parse text into ``int`` or ``double``; edge white space is ignored.

    Lenient (default): text that is no number of the type becomes null, so
    ``"2.0"`` is no int and ``"N/A"`` no double, nor is anything but finite
    decimal text. Strict: what Spark's ANSI cast refuses raises an error.
    """
    if strict:
        return value.cast(type_name)
    parsed = value.try_cast(type_name)
    if type_name in ("double", "float"):
        finite = F.abs(parsed) < F.lit(float("inf"))
        parsed = F.when(value.rlike(DECIMAL_PATTERN) & finite, parsed)
    return parsed


def is_unparseable(value: Column, type_name: str) -> Column:
    """True for non-null text, not a missing spelling, that does not parse."""
    return (value.isNotNull() & ~F.coalesce(is_null_spelling(value), F.lit(False))
            & parse_number(value, type_name).isNull())


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a double half-up at ``scale`` decimals, on its decimal text."""
    return F.round(value, scale)


def fixed_decimals(value: Column, scale: int = 2, null_text: str | None = None) -> Column:
    """Text of ``value`` with exactly ``scale`` decimals, rounded half-up.

    A null value gives ``null_text`` (null by default): ``format_string``
    itself would print a precision-truncated ``"null"`` such as ``"nu"``.
    """
    text = F.format_string(f"%.{scale}f", F.round(value, scale))
    return F.when(value.isNull(), F.lit(null_text)).otherwise(text)
