"""Reading the input tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flight rows: 32 text columns as they came in the raw file."""
    return read_table(spark, base_dir, "flights")


def flight_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered CSV files, one row per line: path, line_no, line, delivered_at."""
    return read_table(spark, base_dir, "flight_drops")


def flight_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrections feed, one row per revision message."""
    return read_table(spark, base_dir, "flight_revisions")


def airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airports")


def carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "carriers")


def cancel_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cancel_reasons")


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern for reading table ``name`` as a file stream.

    The file stream source lists a folder or a glob; the one-character class matches
    exactly ``name.parquet`` whether it is a single file or a folder of parts.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"
