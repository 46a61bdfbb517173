"""Ranking and numbering without a single-task global window.

A global ``rank() OVER (ORDER BY ...)`` sends every row to one task. ``global_rank``
instead range-buckets the scores, ranks within each bucket in parallel and adds each
bucket's offset, taken from a prefix sum over the (few) bucket counts. ``number_rows``
does the same with the partitions of a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.lineage import cut

def global_rank(df: DataFrame, score: str, out: str = "rank", buckets: int = 64) -> DataFrame:
    """Adds ``out``: 1 plus the number of rows with a strictly greater ``score`` (ties share a rank).

    Equal scores always fall in the same bucket, so ties never straddle buckets. NULL
    scores rank after all others.
    """
    qs = [i / buckets for i in range(1, buckets)]
    # The cut points are one array, computed by a scalar subquery and inlined into each row.
    cuts = df.select(F.percentile_approx(F.col(score), qs, 10000)).scalar()
    # A score's position among the sorted distinct cut points and itself grows with the
    # score and is equal for equal scores; higher scores get smaller bucket numbers.
    v = F.col(score)
    pos = F.array_position(F.sort_array(F.array_union(cuts, F.array(v))), v)
    bucket = F.when(v.isNull(), F.lit(buckets + 1)).otherwise(F.lit(buckets + 1) - pos)
    b = df.withColumn("_b", bucket)
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("_b").orderBy(F.desc_nulls_last(score))
    ranked = b.withColumn("_r", F.rank().over(w)).join(F.broadcast(offsets), "_b")
    return ranked.withColumn(out, (F.col("_r") + F.col("_off")).cast("int")).drop("_b", "_r", "_off")


def number_rows(df: DataFrame, order: list, out: str = "row") -> DataFrame:
    """Adds ``out``: each row's place, from 0 and without gaps, when sorted by ``order`` (NULLs first).

    Rows equal in ``order`` are numbered in any order, so end it with columns that tell them
    apart; that also keeps a value shared by many rows from filling one partition. The result
    is stored in the checkpoint folder.
    """
    # The id's upper bits hold the partition, the lower 33 the place inside it.
    rows = cut(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    first = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_first"))
    inside = F.col("_id").bitwiseAND((1 << 33) - 1)
    # One row per partition is broadcast.
    return (rows.withColumn("_part", part).join(F.broadcast(first), "_part")
            .withColumn(out, F.col("_first") + inside).drop("_id", "_part", "_first"))
