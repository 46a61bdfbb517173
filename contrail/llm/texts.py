"""Text and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import ensure_checkpoint_dir

# Lower-cases A-Z and nothing else, on UTF-8 bytes.
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

# A document id takes 8 bytes, about 24 in a broadcast hash table: 50 MB at this many.
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_BYTES = 50_000_000


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def read_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that nothing else uses."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever storage it lies; for folders that the same run made."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def broadcast_within(small: DataFrame, size: Column) -> DataFrame:
    """``small`` marked for broadcast if ``size``, the bytes of a row, adds up to 50 MB at most."""
    total = small.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(small) if total <= MAX_BROADCAST_BYTES else small


def id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, with a null text as an empty one."""
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes as ``data``; a null text as empty bytes."""
    return id_and_text(docs).select("doc_id", F.col("text").cast("binary").alias("data"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped`` (one column of ids).

    A small set of ids is broadcast, so the texts are not shuffled; a large one joins by
    shuffle. Column names of ``docs`` cannot clash with the id's.
    """
    ids = dropped.toDF("_dropped_id").distinct()
    ids = broadcast_if_small(ids, MAX_BROADCAST_IDS)
    return docs.join(ids, docs["doc_id"] == ids["_dropped_id"], "left_anti")
