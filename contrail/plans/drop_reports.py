"""Jobs and reports over the delivered CSV files (the ``flight_drops`` table)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import drops as D
from contrail.operators.lineage import cut
from contrail.plans import layers
from contrail.plans.jobs import layer_tables
from contrail.schema import CURATED, DIRECT
from contrail.sources import catalog, tables

log = logging.getLogger(__name__)


def bronze_load_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delivered files into the direct raw table, binding fields by header name.

    Replaces the table's rows (keeping its definition) and returns the stored rows;
    the row count is reported by the write.
    """
    t = layer_tables(spark, DIRECT)
    records = D.records_by_name(tables.flight_drops(spark, base_dir))
    layers.load_bronze(records, DIRECT, t.bronze)
    return spark.table(t.bronze)


def bronze_load_curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delivered files into the declared 32-column curated raw table by field position.

    Drops and recreates the table, then appends the rows with missing-value tokens as NULL.
    """
    t = layer_tables(spark, CURATED)
    records = D.records_by_position(tables.flight_drops(spark, base_dir))
    layers.load_bronze(records, CURATED, t.bronze)
    return spark.table(t.bronze)


def bronze_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered and records ingested (non-empty lines after each header)."""
    drops = tables.flight_drops(spark, base_dir)
    return drops.agg(
        F.count_distinct("path").alias("files"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), F.lit(1))).alias("records"))


BRONZE_ROW_COUNT_SQL = """
SELECT COUNT(DISTINCT path) AS files, COUNT(*) FILTER (WHERE line_no > 1 AND line <> '') AS records
FROM flight_drops"""


def csv_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered data lines that fail validation, with the first reason each fails.

    Valid records go to the raw layer's ``flights_valid`` table and rejected lines to
    ``flights_rejected``; the log reports how many of each.
    """
    namespace = layer_tables(spark, CURATED).bronze.split(".")[0]
    rejected = f"{namespace}.flights_rejected"
    counts = load_validated_drops(spark, tables.flight_drops(spark, base_dir), f"{namespace}.flights_valid", rejected)
    log.info("delivered lines: %d valid, %d rejected", counts["valid"], counts["rejected"])
    return spark.table(rejected).select("path", "line_no", "reason")


def load_validated_drops(spark: SparkSession, drops: DataFrame, raw_table: str,
                         quarantine_table: str) -> dict[str, int]:
    """Write valid records to ``raw_table`` and rejected lines to ``quarantine_table``.

    Valid lines bind by field position; rejected lines keep path, line number, reason
    and text. Both tables are replaced. Returns the counts of valid and rejected lines.
    The lines are checked once and stored with the result for both.
    """
    classified = cut(D.classify_lines(drops))
    valid = D.records_by_position(classified.where(F.col("reason").isNull()).drop("reason"), tokens=("",))
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "path", F.col("line_no").cast("int").alias("line_no"), "reason", "line")
    return {"valid": catalog.replace_table(valid, raw_table),
            "rejected": catalog.replace_table(rejected, quarantine_table)}


def csv_header_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files whose header line differs from the expected 32 names."""
    drops = tables.flight_drops(spark, base_dir)
    heads = drops.where(F.col("line_no") == 1).select(
        "path", D.header_issue(F.col("line")).alias("issue"), "delivered_at")
    return heads.where(F.col("issue") != "none")


def drop_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One manifest row per delivered file."""
    return D.manifest(tables.flight_drops(spark, base_dir))


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files carrying flights dated before the file's month."""
    return D.late_records(tables.flight_drops(spark, base_dir))


def resend_file_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files repeating an earlier delivery's content, with their original."""
    return D.resent_files(tables.flight_drops(spark, base_dir))


RESEND_FILE_DETECTION_SQL = """
WITH c AS (SELECT path, MAX(delivered_at) AS delivered_at, string_agg(line, chr(10) ORDER BY line_no) AS content,
                  COUNT(*) AS n FROM flight_drops GROUP BY path),
r AS (SELECT *, first_value(path) OVER (PARTITION BY content, n ORDER BY delivered_at, path) AS original_path,
             first_value(delivered_at) OVER (PARTITION BY content, n ORDER BY delivered_at, path) AS original_delivered_at
      FROM c)
SELECT path, original_path, delivered_at, original_delivered_at FROM r WHERE path <> original_path"""
