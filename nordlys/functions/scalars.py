"""Scalar column functions.

Every function takes and returns ``Column`` objects and uses only built-in
Spark SQL functions, so nothing leaves the JVM. Parsing never raises under
ANSI mode: bad text becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers and decimal numbers as published in statistics CSV cells.
# Anything else ('.', ':', 'NaN', junk) is treated as missing.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUM_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# ISO forms seen in the feeds: seconds with Z or an offset, and minutes with Z
# or an offset (electricity documents write 2020-01-01T23:00Z).
_MINUTE_ISO = "yyyy-MM-dd'T'HH:mmXXX"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col) -> Column:
    """ISO text with ``Z`` or an offset to a UTC instant; bad text gives NULL."""
    c = _c(col)
    return F.coalesce(F.try_to_timestamp(c), F.try_to_timestamp(c, F.lit(_MINUTE_ISO)))


def clean_int(col) -> Column:
    """Text to int when it is a whole number, else NULL (leading zeros ignored)."""
    c = _c(col)
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("int"))


def clean_long(col) -> Column:
    """Text to bigint when it is a whole number, else NULL."""
    c = _c(col)
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("bigint"))


def clean_double(col) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _c(col)
    return F.when(c.rlike(_NUM_TEXT), F.trim(c).try_cast("double"))


def top_coded_age(col) -> Column:
    """Age labels such as ``007`` or ``105+`` to integers (``105+`` is 105)."""
    return clean_int(F.regexp_replace(_c(col), r"\+$", ""))


def month_date(year, month) -> Column:
    """First day of the month from year and month text; impossible gives NULL."""
    text = F.concat_ws("-", _c(year), F.lpad(_c(month), 2, "0"), F.lit("01"))
    return F.try_to_date(text, "yyyy-MM-dd")


def quarter_start(col) -> Column:
    """``1997K4`` to the quarter's first day (1997-10-01); other text NULL."""
    c = _c(col)
    y = F.regexp_extract(c, r"^([0-9]{4})K([1-4])$", 1)
    q = F.regexp_extract(c, r"^([0-9]{4})K([1-4])$", 2)
    return F.when(y != "", F.make_date(y.cast("int"), q.cast("int") * 3 - 2, F.lit(1)))


def year_start(year) -> Column:
    """1 January 00:00 UTC of an integer year, as a timestamp."""
    y = _c(year)
    return F.make_timestamp(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def utc_text(ts, pattern: str = "yyyyMMddHHmm") -> Column:
    """Format a UTC instant (the session zone is UTC)."""
    return F.date_format(_c(ts), pattern)


def format_hour_at_offset(ts, offset: str = "+01:00") -> Column:
    """Hour-floored ISO text of an instant shown at a fixed offset."""
    shifted = F.from_utc_timestamp(_c(ts), offset)
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH':00:00'"), F.lit(offset))


def day_at_offset(ts, offset: str = "+01:00") -> Column:
    """Calendar date of an instant at a fixed offset from UTC."""
    return F.to_date(F.from_utc_timestamp(_c(ts), offset))


def local_date_of_iso(col) -> Column:
    """The date written in an ISO text (its local date, offset ignored)."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def local_wall_time_of_iso(col) -> Column:
    """The wall-clock time written in an ISO text, without its offset."""
    return F.try_to_timestamp(F.substring(_c(col), 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def percent_to_fraction(col) -> Column:
    """Null-preserving percentage / 100."""
    return _c(col) / F.lit(100.0)


def safe_ratio(num, den) -> Column:
    """``num / den`` that is NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def split_unit_label(label) -> tuple[Column, Column]:
    """Split a per-unit column label into (Type, Generation Unit).

    The label is split once on `` | ``; ``Actual Aggregated`` is removed from
    the first part, and a missing second part becomes ``Unknown``.
    """
    parts = F.split(_c(label), r" \| ", 2)
    kind = F.trim(F.regexp_replace(F.get(parts, 0), "Actual Aggregated", ""))
    unit = F.coalesce(F.get(parts, 1), F.lit("Unknown"))
    return kind, unit
