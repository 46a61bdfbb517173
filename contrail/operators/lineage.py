"""Cutting the lineage of iterative jobs with reliable checkpoints.

Iterative jobs checkpoint their state into the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never forces a replay of every earlier
iteration. Local checkpoints are not used: they live on executors and die with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, taken from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("iterative jobs need spark.checkpoint.dir set to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """``df`` materialised into the reliable checkpoint folder, with its lineage truncated."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
