"""Data-quality audits over raw text columns: token counts, first failed rule, date forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import convert



def token_and_null_counts(df: DataFrame, columns: Sequence[str], token: str) -> DataFrame:
    """One row per column: rows equal to ``token`` exactly and rows that are NULL.

    A single aggregate pass computes all counts; ``stack`` then turns the one wide row
    into one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count(F.when(F.col(c) == token, F.lit(1))).alias(f"t_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `t_{c}`, `n_{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, nan_rows, null_rows)")


def token_census(df: DataFrame, columns: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """(column_name, token, cells) for every token or NULL occurring in each column.

    Each row is unpivoted to (column, cell) pairs inside the scan's stage and kept only
    when the cell is NULL or a token, so almost every pair is dropped at once; partial
    aggregation then leaves one row per (column, token) per task before the exchange.
    Measured faster than one wide aggregate with a counter per (column, token).
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell"))
                                for c in columns]))
    long = df.select(cells.alias("p")).select("p.column_name", "p.cell")
    hits = long.where(F.col("cell").isNull() | F.col("cell").isin(list(tokens)))
    return hits.groupBy("column_name", F.col("cell").alias("token")).agg(F.count(F.lit(1)).alias("cells"))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL."""
    out = None
    for name, failed in rules:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def date_shape(col: Column) -> Column:
    """Class of a date text: null, strict (yyyy-mm-dd, real date), lenient, or invalid."""
    strict = convert.real_date(col).isNotNull()
    lenient = convert.lenient_date(col).isNotNull()
    return (F.when(col.isNull(), "null").when(strict, "strict").when(lenient, "lenient")
            .otherwise("invalid"))
