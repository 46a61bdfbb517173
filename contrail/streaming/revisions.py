"""The corrections feed as a stream: hourly counts, latest state per flight, live gold.

Resends are removed with a streaming de-duplication on revision_id whose state keeps
every id seen, so no message is ever dropped for lateness. The latest revision of
each flight is kept by a streaming aggregate (``max_by`` over received_at and
revision_id), whose state store holds exactly one row per flight and whose result
does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import revisions as R
from contrail.operators.route_stats import curated_gold
from contrail.schema import FLIGHT_KEY
from contrail.plans import gold_store
from contrail.sources import catalog


def revision_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Streaming DataFrame of revision messages from Parquet files under ``source``."""
    return spark.readStream.schema(schema).parquet(source)


def start_batches(df: DataFrame, mode: str, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler`` and saves its progress under ``checkpoint``."""
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct messages per hour window of received_at (UTC) and status."""
    unique = stream.dropDuplicates(["revision_id"])
    return unique.groupBy(F.window("received_at", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("revisions")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status",
        "revisions")


def start_hourly_counts(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain ``table`` with the hourly message counts; each batch replaces it with the full result."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        catalog.replace_table(batch, table)

    return start_batches(hourly_counts(revision_stream(spark, source, schema)), "complete", publish, checkpoint,
                  available_now)


def latest_state(stream: DataFrame) -> DataFrame:
    """Streaming latest revision per normalised flight key, with its distinct message count."""
    msgs = stream.dropDuplicates(["revision_id"]).withColumn(
        "airline_code", R.normalize_code(F.col("airline_code")))
    fields = list(R.REVISED_FIELDS)
    latest = F.max_by(F.struct(*fields), F.struct("received_at", "revision_id"))
    agg = msgs.groupBy(*FLIGHT_KEY).agg(latest.alias("r"), F.count(F.lit(1)).alias("revisions"))
    return agg.select(*FLIGHT_KEY, *[F.col(f"r.{f}").alias(f) for f in fields], "revisions")


def merge_latest(changed: DataFrame, table: str) -> None:
    """Replace the stored rows of the flights in ``changed`` with their new latest revision."""
    spark = changed.sparkSession
    if not catalog.table_exists(spark, table):
        catalog.replace_table(changed, table)
        return
    kept = spark.table(table).join(changed.select(*FLIGHT_KEY), list(FLIGHT_KEY), "left_anti")
    catalog.replace_table(kept.unionByName(changed), table)


def start_latest_revisions(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding every flight's latest revision, updated per batch for changed flights."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table)

    return start_batches(latest_state(revision_stream(spark, source, schema)), "update", publish, checkpoint,
                  available_now)


def start_gold_maintenance(spark: SparkSession, source: str, schema, silver_table: str, latest_table: str,
                           gold_table: str, checkpoint: str, min_rows: int = 10,
                           available_now: bool = True) -> StreamingQuery:
    """Keep ``gold_table`` equal to the curated statistics of silver with the latest revisions merged.

    Each batch merges the changed flights into ``latest_table`` and recomputes only the
    gold groups those flights touch, rewriting only their buckets of the
    stored gold; a replayed batch recomputes the same groups the same way.
    """
    if not catalog.table_exists(spark, gold_table):
        gold_store.store(curated_gold(spark.table(silver_table), min_rows), gold_table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch runs on the stream's own session; reads and writes both go through it,
        # so each sees the tables as the previous step left them.
        session = batch.sparkSession
        changed = batch.select(*FLIGHT_KEY, *R.REVISED_FIELDS)
        merge_latest(changed, latest_table)
        gold_store.refresh_touched(session, gold_table, session.table(silver_table),
                                   session.table(latest_table), changed=changed, min_rows=min_rows)

    return start_batches(latest_state(revision_stream(spark, source, schema)).drop("revisions"), "update", publish,
                  checkpoint, available_now)
