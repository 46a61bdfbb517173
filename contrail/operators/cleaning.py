"""Row filters, de-duplication and the typed projection of the cleaned layer."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import convert
from contrail.functions.missing import nullify
from contrail.schema import DATE, INT, MEASURE, NA_TOKENS, RAW_COLUMNS, REQUIRED_COLUMNS, Profile

# Rows that one task compares at once when equal ones are removed: about 200 MB of memory.
ROWS_COMPARED_AT_ONCE = 200_000


def all_present(columns: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """True when none of ``columns`` is NULL (empty text and the text NaN count as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require(df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows whose ``columns`` are all non-NULL."""
    return df.where(all_present(columns))


def matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches the regular expression ``pattern``."""
    return df.where(F.col(column).rlike(pattern))


def dedup(df: DataFrame, most_rows: int | None = None, together: Iterable[str] = ()) -> DataFrame:
    """Each distinct row once; NULLs compare equal.

    Equal rows are brought together first and compared then. As nearly all rows are distinct,
    comparing them where they are read would keep whole input splits in memory and drop little.
    A task keeps its distinct rows in memory, so the number of tasks grows with the rows:
    ``most_rows``, if the caller knows a bound, else their count. Rows that agree in the columns
    ``together`` (default: all) go to the same task, so grouping by these moves no row again.
    """
    rows = df.count() if most_rows is None else most_rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_COMPARED_AT_ONCE))
    return df.repartition(tasks, *(together or df.columns)).dropDuplicates()


def nullify_tokens(df: DataFrame, columns: Iterable[str] = RAW_COLUMNS,
                   tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Every cell of ``columns`` equal to one of ``tokens`` becomes NULL; a narrow projection."""
    tokens = list(tokens)
    cols = set(columns)
    return df.select([nullify(F.col(c), tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def conform(df: DataFrame, profile: Profile) -> DataFrame:
    """Typed projection of raw rows into the profile's silver columns.

    Dates, whole numbers and measures must convert; a value that does not fails the job.
    """
    out = []
    for name, source, kind in profile.silver_columns:
        raw = F.col(source)
        if kind == DATE:
            value = convert.to_date_strict(raw, f"{source} to date")
        elif kind == INT:
            value = convert.to_int(raw, f"{source} to integer")
        elif kind == MEASURE:
            value = convert.to_measure(raw, profile.measure_type, f"{source} to number")
        else:
            value = raw
        out.append(value.alias(name))
    return df.select(out)


def silver(raw: DataFrame, profile: Profile, together: Iterable[str] = ()) -> DataFrame:
    """Cleaned flight rows of ``profile`` from the 32 raw text columns.

    curated: required fields, strict date shape, convert, then distinct typed rows.
    direct: distinct raw rows first, then required fields, date shape and convert.
    ``together``: see ``dedup``; for curated rows only.
    """
    if profile.dedup_raw_first:
        kept = dedup(raw.select(*RAW_COLUMNS))
        kept = matching(require(kept), "FL_DATE", convert.STRICT_DATE_SHAPE)
    else:
        kept = matching(require(raw), "FL_DATE", convert.STRICT_DATE_SHAPE)
    typed = conform(kept, profile)
    # Counting the raw rows reads none of their values, and cleaning only drops some.
    return dedup(typed, raw.count(), together) if profile.dedup_typed else typed
