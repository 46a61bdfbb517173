"""Corrections whose flight was never delivered, with deliveries and corrections read as streams.

Each stream stores what its micro-batches hold in partitions of their own: the first delivery
of every flight, and the corrections. ``unmatched`` compares the two. Neither stream forgets a
flight or a message for being late, so the answer does not depend on the order of arrival, and
a batch replayed after a restart rewrites its own partition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.revisions import messages
from contrail.schema import FLIGHT_KEY
from contrail.sources.catalog import quote
from contrail.streaming.drops import write_batch_partition
from contrail.streaming.revisions import start_batches

KEY_DDL = "fl_date DATE, airline_code STRING, fl_number INT, origin STRING, dest STRING"


def _start(stream: DataFrame, reduced, columns: str, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    stream.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({columns}, {KEY_DDL}, ingest_batch BIGINT) USING parquet "
                            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (ingest_batch)")

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = reduced(batch).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
        write_batch_partition(rows.select(*batch.sparkSession.table(table).columns), table)

    return start_batches(stream, "append", load, checkpoint, available_now)


def start_deliveries(flights: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store when each flight of the stream (its key and ``delivered_at``) was first delivered."""
    return _start(flights, lambda batch: batch.groupBy(*FLIGHT_KEY).agg(F.min("delivered_at").alias("delivered_at")),
                  "delivered_at TIMESTAMP", table, checkpoint, available_now)


def start_corrections(revisions: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the corrections of the stream with the keys of their flights."""
    return _start(revisions, messages, "revision_id BIGINT, received_at TIMESTAMP", table, checkpoint, available_now)


def unmatched(spark: SparkSession, deliveries_table: str, corrections_table: str, wait_hours: int = 720,
              as_of: datetime.datetime | None = None) -> DataFrame:
    """Corrections whose flight was not delivered within ``wait_hours`` after they came, each once.

    Only waits that were over at ``as_of`` are reported; by default all are taken to be over.
    """
    first = spark.table(deliveries_table).groupBy(*FLIGHT_KEY).agg(F.min("delivered_at").alias("delivered_at"))
    waiting = (spark.table(corrections_table).drop("ingest_batch").dropDuplicates(["revision_id"])
               .withColumn("wait_until", F.col("received_at") + F.expr(f"INTERVAL {wait_hours} HOURS")))
    if as_of is not None:
        waiting = waiting.where(F.col("wait_until") < F.lit(as_of))
    in_time = F.coalesce(F.col("delivered_at") <= F.col("wait_until"), F.lit(False))
    return waiting.join(first, list(FLIGHT_KEY), "left").where(~in_time).select(
        "revision_id", "received_at", "wait_until", *FLIGHT_KEY)
