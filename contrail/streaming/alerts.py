"""Cancellation alerts kept up to date from the corrections feed.

Every micro-batch stores its cancellations by airport and batch and recomputes the alerts of
the airports it names, from all their messages so far. Late and repeated messages, and batches
replayed after a restart, therefore end in the same alerts as an ordered feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.cancellation_alerts import alerts
from contrail.operators.lineage import cut
from contrail.operators.revisions import normalize_code
from contrail.schema import FLIGHT_KEY
from contrail.sources.catalog import quote
from contrail.streaming.drops import write_batch_partition
from contrail.streaming.revisions import revision_stream, start_batches

MESSAGES_DDL = "flight STRING, received_at TIMESTAMP, origin STRING, ingest_batch BIGINT"
ALERTS_DDL = "opened_at TIMESTAMP, closed_at TIMESTAMP, flights BIGINT, origin STRING"


def start_cancellation_alerts(spark: SparkSession, source: str, schema, messages_table: str, alerts_table: str,
                              checkpoint: str, min_flights: int = 2, hours: int = 24,
                              available_now: bool = True) -> StreamingQuery:
    """Keep ``alerts_table`` holding every alert of the feed under ``source`` (see ``alerts``)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(messages_table)} ({MESSAGES_DDL}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (origin, ingest_batch)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(alerts_table)} ({ALERTS_DDL}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (origin)")
    parts = [normalize_code(F.col(k)) if k == "airline_code" else F.col(k).cast("string") for k in FLIGHT_KEY]

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("status = 'cancelled'").select(
            F.to_json(F.array(*parts)).alias("flight"), "received_at", "origin", F.lit(batch_id).cast("bigint").alias("ingest_batch"))
        write_batch_partition(new.distinct(), messages_table)
        stored = batch.sparkSession.table(messages_table)
        # Airports are few; as literals they select the partitions to read.
        touched = [r["origin"] for r in stored.where(F.col("ingest_batch") == batch_id).select("origin").distinct().collect()]
        # An alert may move or grow but never goes, so each airport's rows are simply replaced.
        found = alerts(stored.where(F.col("origin").isin(touched)), min_flights, hours)
        write_batch_partition(cut(found.select("opened_at", "closed_at", "flights", "origin")), alerts_table)

    return start_batches(revision_stream(spark, source, schema), "append", publish, checkpoint, available_now)
