"""Delivered CSV lines ingested as a stream, exactly once, into the raw layer.

Each micro-batch is parsed with the batch operators (header binding by name) inside
``foreachBatch`` and written into its own ``ingest_batch`` partition with dynamic
partition overwrite. A replayed batch after a restart rewrites the same partition
with the same rows, so no record is lost or loaded twice. A delivered file must
arrive whole within one source file, so its header and records share a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import drops as D
from contrail.operators.aggregates import count_if
from contrail.schema import RAW_COLUMNS
from contrail.sources.catalog import quote

DROPS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("delivered_at", T.TimestampType()),
])

RAW_WITH_SOURCE_DDL = ", ".join([f"`{c}` STRING" for c in RAW_COLUMNS]
                                + ["source_path STRING", "source_line_no INT", "ingest_batch BIGINT"])


def drop_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered lines from Parquet files under ``source``."""
    reader = spark.readStream.schema(DROPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ensure_raw_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({RAW_WITH_SOURCE_DDL}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (ingest_batch)")


def write_batch_partition(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``df`` (the table is created with dynamic overwrite)."""
    df.write.insertInto(table, overwrite=True)


def start_drop_ingest(spark: SparkSession, source: str, raw_table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the exactly-once ingest of delivered files into ``raw_table``.

    Progress is saved under ``checkpoint``; starting again with the same checkpoint
    resumes after the last committed batch.
    """
    ensure_raw_table(spark, raw_table)

    def load(batch: DataFrame, batch_id: int) -> None:
        recs = D.records_by_name(batch, keep_source=True).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
        write_batch_partition(recs, raw_table)

    writer = drop_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(load).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


ROUTE_KEYS_STREAM = ("airline_code", "origin", "dest")
ROUTE_PARTIALS_DDL = ", ".join([f"`{k}` STRING" for k in ROUTE_KEYS_STREAM]
                               + ["flights BIGINT", "cancelled_flights BIGINT", "arrivals BIGINT",
                                  "arr_delay_sum DOUBLE", "last_delivered_at TIMESTAMP", "ingest_batch BIGINT"])


def valid_records(batch: DataFrame) -> DataFrame:
    """Records of ``batch`` that pass line validation, bound by header name, with delivery time."""
    valid = D.classify_lines(batch).where("reason IS NULL")
    return D.bind_by_name(valid, D.header_places(batch)).select(*RAW_COLUMNS, "delivered_at")


def route_partials(records: DataFrame) -> DataFrame:
    """Per (airline code, origin, dest): records, cancelled ones, arrivals, delay sum, last delivery."""
    arr = F.when(F.col("ARR_DELAY") != "NaN", F.col("ARR_DELAY")).cast("double")
    canc = F.when(F.col("CANCELLED") != "NaN", F.col("CANCELLED")).cast("double")
    part = records.groupBy(*[F.col(k.upper()).alias(k) for k in ROUTE_KEYS_STREAM]).agg(
        F.count(F.lit(1)).alias("flights"), count_if(canc == 1).alias("cancelled_flights"),
        count_if(arr.isNotNull()).alias("arrivals"), F.sum(arr).alias("arr_delay_sum"),
        F.max("delivered_at").alias("last_delivered_at"))
    return part


def start_route_stats(spark: SparkSession, source: str, partials_table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-route partial figures of each micro-batch of delivered files.

    Every batch reduces its valid records to one row per route and writes them to its
    own partition; running figures are the sums over all partitions (``route_totals``),
    so a replayed batch rewrites its own partition and nothing is counted twice.
    Lines that fail validation are left out instead of failing the stream.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(partials_table)} ({ROUTE_PARTIALS_DDL}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (ingest_batch)")

    def load(batch: DataFrame, batch_id: int) -> None:
        part = route_partials(valid_records(batch))
        write_batch_partition(part.withColumn("ingest_batch", F.lit(batch_id).cast("bigint")), partials_table)

    writer = drop_stream(spark, source).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def route_totals(partials: DataFrame) -> DataFrame:
    """Running per-route figures: sums of the per-batch partials, with the mean arrival delay."""
    agg = partials.groupBy(*ROUTE_KEYS_STREAM).agg(
        F.sum("flights").alias("flights"), F.sum("cancelled_flights").alias("cancelled_flights"),
        F.sum("arrivals").alias("arrivals"), F.sum("arr_delay_sum").alias("_s"),
        F.max("last_delivered_at").alias("last_delivered_at"))
    return agg.select(*ROUTE_KEYS_STREAM, "flights", "cancelled_flights", "arrivals",
                      F.when(F.col("arrivals") > 0, F.col("_s") / F.col("arrivals")).alias("avg_arr_delay_min"),
                      "last_delivered_at")
