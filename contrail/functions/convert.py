"""Text-to-type conversions with fail-fast semantics and date shape checks.

Conversions of kept raw values must fail the job when the text does not convert,
whatever the session's ANSI setting: ``strict`` raises through ``raise_error``
when a non-NULL input gives a NULL result. All of it stays inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A strictly shaped date: four digits, dash, two digits, dash, two digits, nothing after.
STRICT_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
# Leading year-month-day with one- or two-digit month and day, as the lenient parser reads it.
LENIENT_DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})"

# Year, month and day as the legacy parser reads them: numbers of any length, blanks before each.
LEGACY_DATE_PREFIX = r"^[ \t]*([0-9]+)-[ \t]*([0-9]+)-[ \t]*([0-9]+)"


def strict(converted: Column, original: Column, what: str) -> Column:
    """``converted``, raising an error when ``original`` is not NULL but ``converted`` is.

    The conversion stands in the expression once, so that it runs once for each value.
    """
    message = F.concat(F.lit(f"cannot convert {what}: "), original.cast("string"))
    return F.coalesce(converted, F.when(original.isNotNull(), F.raise_error(message)))


def to_int(col: Column, what: str = "integer") -> Column:
    """Whole number from text; leading zeros and surrounding blanks are ignored."""
    return strict(col.try_cast(T.IntegerType()), col, what)


def to_measure(col: Column, data_type: T.DataType, what: str = "measure") -> Column:
    """Measure from text, the exact text ``NaN`` being NULL."""
    return F.when(col != "NaN", strict(col.try_cast(data_type), col, what))


def to_date_strict(col: Column, what: str = "date") -> Column:
    """Calendar date from ``yyyy-MM-dd`` text; an impossible date fails the job."""
    return strict(F.try_to_date(col, "yyyy-MM-dd"), col, what)


def real_date(col: Column) -> Column:
    """Date when the text is exactly ``yyyy-mm-dd`` and a real calendar date, else NULL."""
    return F.when(col.rlike(STRICT_DATE_SHAPE), F.try_to_date(col, "yyyy-MM-dd"))


def lenient_date(col: Column) -> Column:
    """Date read from the text's leading year-month-day.

    Accepts one- or two-digit month and day and ignores whatever follows
    (``2021-3-7``, ``2021-03-07 00:00``); impossible dates and other forms give NULL.
    """
    prefix = F.regexp_extract(col, LENIENT_DATE_PREFIX, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-M-d"))


def legacy_date(col: Column) -> Column:
    """Date as Spark's legacy parser reads ``yyyy-MM-dd``, in any session.

    Takes every text that ``lenient_date`` takes, and also numbers of any length with blanks
    before them (``21-003-7`` is in the year 21). Not read alike: days before 1583, which the
    legacy parser counts in the Julian calendar, numbers with an exponent (``2E3``) or in other
    scripts' digits, and months or days beyond 32 bits.
    """
    year, month, day = (F.regexp_extract(col, LEGACY_DATE_PREFIX, k).try_cast("int") for k in (1, 2, 3))
    padded = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when((year >= 1) & month.isNotNull() & day.isNotNull(), padded.try_cast("date"))


def date_shape_ok(col: Column) -> Column:
    """True when the text has the strict date shape (digits only; the calendar is not checked)."""
    return col.rlike(STRICT_DATE_SHAPE)
