"""Scalar column helpers.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits, optional fraction; blanks around.
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# A whole number: optional sign and digits; blanks around.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_blanks(c: str | Column) -> Column:
    """Remove trailing blanks (spaces), as text keys are compared without them."""
    return F.rtrim(_col(c))


def lenient_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Read number text into ``decimal(precision, scale)``, rounding half up.

    Text that is not a plain decimal number (``n/a``, ``x``, empty, ``1e3``) or
    that does not fit is NULL.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), F.trim(c).try_cast(DecimalType(precision, scale)))


def integer_text(c: str | Column) -> Column:
    """True when the text is a whole number (sign, digits, blanks around)."""
    return _col(c).rlike(INTEGER_TEXT)


def buddhist_work_date(c: str | Column) -> Column:
    """Work date from delivery-date text ``dd?MM?yy``.

    Day is characters 1-2, month 4-5 and year 7-8; separators and later
    characters are ignored. The year is 2000 + yy, less 43 when yy >= 43, so
    Buddhist-era 68 is 2025. A piece that is not an integer, or a day that
    does not exist, gives NULL.
    """
    c = _col(c)
    day = F.substring(c, 1, 2).try_cast("int")
    month = F.substring(c, 4, 2).try_cast("int")
    yy = F.substring(c, 7, 2).try_cast("int")
    year = F.lit(2000) + yy - F.when(yy >= 43, F.lit(43)).otherwise(F.lit(0))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def parse_dmy_date(c: str | Column) -> Column:
    """Date from ``dd/MM/yyyy`` text; anything else is NULL."""
    return F.try_to_date(_col(c), "dd/MM/yyyy")


def right_chars(c: str | Column, pad: str, n: int) -> Column:
    """Last ``n`` characters of ``pad`` followed by the text; NULL stays NULL.

    Unlike ``lpad``, longer text keeps its right end ('123' in 2 gives '23').
    """
    return F.right(F.concat(F.lit(pad), _col(c)), F.lit(n))


def format_grouped(c: str | Column, decimals: int) -> Column:
    """Round half up, then format with comma thousands separators."""
    return F.format_number(F.round(_col(c), decimals), decimals)


def key_text(*cols: Column) -> Column:
    """Join key values as text with '|', NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
