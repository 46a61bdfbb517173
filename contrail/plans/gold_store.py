"""Route statistics stored in hash buckets of their keys and refreshed bucket by bucket.

Corrections touch few routes; rewriting only the buckets that hold touched groups keeps a
refresh in proportion to what changed rather than to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import revisions as R
from contrail.operators.joins import held_in_memory
from contrail.operators.lineage import cut
from contrail.operators.route_stats import GOLD_COLUMNS, curated_gold
from contrail.schema import ROUTE_KEYS
from contrail.sources import catalog

BUCKETS = 256


def bucket() -> Column:
    """The bucket of a route group; NULL and empty text in its keys stay apart in the columns."""
    return F.pmod(F.xxhash64(*ROUTE_KEYS), F.lit(BUCKETS)).cast("int").alias("bucket")


def store(gold: DataFrame, table: str) -> int:
    """Store route statistics partitioned by bucket, replacing ``table``; returns the row count.

    The rows are complete before the old table goes. After a crash in between the table is
    missing, and its callers then store it anew.
    """
    spark = gold.sparkSession
    rows = cut(gold.select(*GOLD_COLUMNS, bucket()))
    spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(table)}")
    (rows.repartition("bucket").write.option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").format("parquet").saveAsTable(table))
    return spark.table(table).count()


def refresh_touched(spark: SparkSession, gold_table: str, silver: DataFrame, latest: DataFrame,
                    changed: DataFrame | None = None, min_rows: int = 10) -> None:
    """Replace only the stored gold rows of the groups that ``changed`` revisions touch.

    The touched groups are recomputed from their cleaned rows with all ``latest`` revisions
    applied; the other rows of their buckets are carried over. The new rows are stored first,
    then written over the old buckets; a rerun after a crash ends in the same table.
    """
    touched = cut(R.touched_groups(silver, latest if changed is None else changed))
    buckets = touched.select(bucket()).distinct()
    old = spark.table(gold_table).join(F.broadcast(buckets), "bucket", "left_semi")  # at most BUCKETS rows
    keep = old.join(touched, R.null_safe_match(old, touched, ROUTE_KEYS), "left_anti")
    affected = silver.join(held_in_memory(touched), R.null_safe_match(silver, touched, ROUTE_KEYS), "left_semi")
    fresh = curated_gold(R.upsert_silver(affected, latest), min_rows)
    rows = cut(keep.select(*GOLD_COLUMNS).unionByName(fresh.select(*GOLD_COLUMNS)).select(*GOLD_COLUMNS, bucket()))
    rows.repartition("bucket").write.insertInto(gold_table, overwrite=True)
    stored = spark.table(gold_table).select("bucket").distinct()
    for emptied in buckets.join(rows, "bucket", "left_anti").join(stored, "bucket", "left_semi").collect():
        spark.sql(f"ALTER TABLE {catalog.quote(gold_table)} DROP IF EXISTS PARTITION (bucket = {emptied['bucket']})")
