"""Typing of uploaded text fields with built-in expressions only.

Uploads carry every value as text.  These expressions decide whether a value
is numeric, turn numbers written with either decimal mark into exact decimals,
and parse date-times written ISO, month-first or day-first.  Anything that
does not parse becomes null; nothing raises, so one bad value never fails a
batch.

Each helper takes a SQL expression (usually a column name) and returns Spark
SQL text; ``col`` wraps it as a Column.  Writing the larger expressions as
SQL text keeps plan construction to one call per expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally one ',' or '.' followed by more digits;
# surrounding white space allowed.  '1.234,56' and 'abc' are not numeric.
NUMBER_RE = r"^\s*([+-]?)([0-9]+)(?:[.,]([0-9]+))?\s*$"

INT_MIN, INT_MAX = -2147483648, 2147483647

# Date-times: 'yyyy-MM-dd', 'M/d/yyyy' or 'd/M/yyyy', each optionally followed
# by a space or 'T' and H:mm, H:mm:ss or H:mm:ss.fraction.
_TIME_RE = r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
ISO_DATE_RE = r"^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME_RE + r"\s*$"
SLASH_DATE_RE = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME_RE + r"\s*$"


def regex_literal(pattern: str) -> str:
    """A raw SQL string literal holding ``pattern`` verbatim."""
    if "'" in pattern:
        raise ValueError("pattern must not contain a single quote")
    return f"r'{pattern}'"


_NUM = regex_literal(NUMBER_RE)


def col(sql: str) -> Column:
    return F.expr(sql)


def is_numeric(x: str) -> str:
    """True when the text is a plain number (null text gives false)."""
    return f"coalesce(({x}) RLIKE {_NUM}, false)"


def _part(x: str, idx: int) -> str:
    return f"regexp_extract({x}, {_NUM}, {idx})"


def measure(x: str) -> str:
    """Exact DECIMAL(18,2), rounded half-up (2.675 gives 2.68); null when the
    text is empty, not numeric or too large.

    Half-up at 2 places depends only on the third decimal digit, so the
    fraction is cut to 3 digits before rounding: no double rounding.
    """
    exact = (f"concat({_part(x, 1)}, {_part(x, 2)}, '.', "
             f"rpad(substring({_part(x, 3)}, 1, 3), 3, '0'))")
    return (f"CASE WHEN {is_numeric(x)} THEN "
            f"try_cast(round(try_cast({exact} AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END")


def integer_part(x: str) -> str:
    """The numeric value truncated toward zero, as DECIMAL(38,0) (null when not
    numeric or beyond 38 digits)."""
    return (f"CASE WHEN {is_numeric(x)} THEN "
            f"try_cast(concat({_part(x, 1)}, {_part(x, 2)}) AS DECIMAL(38,0)) END")


def int_out_of_range(x: str) -> str:
    """Numeric text whose integer part does not fit a 32-bit INT."""
    whole = integer_part(x)
    return (f"({is_numeric(x)} AND ({whole} IS NULL OR {whole} < {INT_MIN} "
            f"OR {whole} > {INT_MAX}))")


def order_number(x: str) -> str:
    """INT truncated toward zero; null when empty, not numeric or outside INT."""
    whole = integer_part(x)
    return f"CASE WHEN {whole} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({whole} AS INT) END"


def _timestamp(x: str, pattern: str, year: int, month: int, day: int) -> str:
    p = regex_literal(pattern)

    def g(i: int) -> str:
        return f"regexp_extract({x}, {p}, {i})"

    def or_zero(i: int) -> str:
        return f"CASE WHEN {g(i)} = '' THEN '0' ELSE {g(i)} END"
    seconds = (f"CAST(concat({or_zero(6)}, '.', rpad(substring({g(7)}, 1, 6), 6, '0')) "
               f"AS DECIMAL(8,6))")
    made = (f"try_make_timestamp_ntz(CAST({g(year)} AS INT), CAST({g(month)} AS INT), "
            f"CAST({g(day)} AS INT), CAST({or_zero(4)} AS INT), CAST({or_zero(5)} AS INT), "
            f"{seconds})")
    # A seconds field of 60 would roll over to the next minute; it is invalid.
    return f"CASE WHEN ({x}) RLIKE {p} AND CAST({or_zero(6)} AS INT) < 60 THEN {made} END"


def parse_sale_time(x: str) -> str:
    """First valid reading among ISO, month-first and day-first; else null.
    '05/06/2024' is May 6; '31/12/2024' can only be day-first."""
    return (f"coalesce({_timestamp(x, ISO_DATE_RE, 1, 2, 3)}, "
            f"{_timestamp(x, SLASH_DATE_RE, 3, 1, 2)}, {_timestamp(x, SLASH_DATE_RE, 3, 2, 1)})")


def round_to_minute(ts: str) -> str:
    """Nearest whole minute (30 seconds and more round up), computed on the
    wall-clock fields so no time zone is involved.  May move the day, month or
    year; null when the result would leave the timestamp range."""
    floor = (f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), "
             f"minute({ts}), 0)")
    return (f"CASE WHEN second({ts}) >= 30 THEN try_add({floor}, INTERVAL 1 MINUTE) "
            f"ELSE {floor} END")
