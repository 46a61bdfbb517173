"""Grouped statistics used by the reports: rates, percentiles, sketches and shares.

Every function is a declarative aggregate, so Spark runs it as a partial (map-side)
aggregate, one exchange on the group keys and a final aggregate. Percentile buffers
hold value counts, not rows, so a hot group costs memory in its distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def pct(numerator: Column, denominator: Column) -> Column:
    """100 times ``numerator`` over ``denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, F.lit(100.0) * numerator.cast("double") / denominator.cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def mean_double(col: Column) -> Column:
    """Exact mean of the non-NULL values as a double; NULL if none."""
    return F.avg(col).cast("double")


def share_within(df: DataFrame, part_keys: Sequence[str], count_col: str, out: str) -> DataFrame:
    """Adds ``out``: 100 times ``count_col`` over its total within ``part_keys`` (NULL keys are a part).

    Run on already aggregated rows; each partition holds one group's buckets only.
    """
    w = Window.partitionBy(*part_keys)
    return df.withColumn(out, F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str], min_count: int, count_name: str) -> DataFrame:
    """Linear-interpolation percentiles of the non-NULL ``value`` per group.

    The p-th percentile of sorted v(0)..v(n-1) is v(i) + f (v(i+1) - v(i)) with
    i + f = p (n - 1). Groups with fewer than ``min_count`` values are dropped.
    """
    v = F.col(value).cast("double")
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.percentile(v, list(probs)).alias("_p"))
    return agg.where(F.col(count_name) >= min_count).select(
        *keys, count_name, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                       names: Sequence[str], min_count: int, count_name: str,
                       accuracy: int = 1000) -> DataFrame:
    """Sketch-based percentiles of the non-NULL ``value`` per group (rank error about 1/accuracy)."""
    v = F.col(value).cast("double")
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.percentile_approx(v, list(probs), accuracy).alias("_p"))
    return agg.where(F.col(count_name) >= min_count).select(
        *keys, count_name, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def shrunk_means(df: DataFrame, outer: Sequence[str], inner: Sequence[str], value: str, k: float,
                 count_name: str = "n", inner_mean: str = "inner_mean",
                 outer_mean: str = "outer_mean", adjusted: str = "adjusted_mean") -> DataFrame:
    """Credibility-weighted means: each inner group's mean pulled toward its outer group's mean.

    adjusted = (n m + k M) / (n + k), n and m the inner count and mean, M the outer mean.
    The outer mean comes from the inner sums through a window over the aggregated rows,
    so no second pass over the data and no join.
    """
    v = F.col(value)
    inner_rows = df.where(v.isNotNull()).groupBy(*outer, *inner).agg(
        F.count(F.lit(1)).alias(count_name), F.sum(v).alias("_s"))
    w = Window.partitionBy(*outer)
    m = F.col("_s").cast("double") / F.col(count_name)
    big_m = F.sum("_s").over(w).cast("double") / F.sum(count_name).over(w)
    return (inner_rows
            .withColumn(inner_mean, m)
            .withColumn(outer_mean, big_m)
            .withColumn(adjusted, (F.col(count_name) * F.col(inner_mean) + F.lit(float(k)) * F.col(outer_mean))
                        / (F.col(count_name) + F.lit(float(k))))
            .drop("_s"))


def floor_bin(col: Column, width: int) -> Column:
    """The largest multiple of ``width`` not above ``col``, as an int."""
    return (F.floor(col / F.lit(width)) * F.lit(width)).cast("int")
