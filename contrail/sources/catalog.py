"""Catalog tables as layer sinks: namespaces, staged replace, truncate-and-insert, append.

A layer write never empties its target when computing the rows fails: the rows are
first materialised into a staging table in the same namespace, and only then does
the target change. A replaced table is kept under another name until the new one is in
place; if a crash comes between, the next use of the table puts it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.observation import Observation
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` if absent (optionally at ``location``); safe to repeat."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(name)}{where}")


def _previous(table: str) -> str:
    return f"{table}__previous"


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` exists, after undoing a replacement that a crash cut short."""
    if spark.catalog.tableExists(table):
        return True
    if not spark.catalog.tableExists(_previous(table)):
        return False
    spark.sql(f"ALTER TABLE {quote(_previous(table))} RENAME TO {quote(table)}")
    spark.catalog.refreshTable(table)
    return True


def _stage(df: DataFrame, table: str) -> tuple[str, int]:
    """Write ``df`` to a fresh staging table next to ``table``; return its name and row count."""
    staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
    seen = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(staging)
    return staging, int(seen.get["rows"])


def replace_table(df: DataFrame, table: str) -> int:
    """Drop and recreate ``table`` with ``df``'s rows and schema; returns the row count.

    The rows are computed into a staging table first, so a failure leaves the old table.
    """
    spark = df.sparkSession
    staging, rows = _stage(df, table)
    swap(spark, staging, table)
    return rows


def swap(spark: SparkSession, staging: str, table: str) -> None:
    """Put ``staging`` in the place of ``table``."""
    if table_exists(spark, table):
        spark.sql(f"DROP TABLE IF EXISTS {quote(_previous(table))}")
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(_previous(table))}")
    spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(table)}")
    spark.sql(f"DROP TABLE IF EXISTS {quote(_previous(table))}")
    # Readers resolved before the swap may hold the old file listing; drop it.
    spark.catalog.refreshTable(table)


def overwrite_rows(df: DataFrame, table: str) -> int:
    """Replace ``table``'s rows with ``df``'s, keeping its definition; create it on first use.

    Rows bind by position, so ``df`` must carry the target's column names in its order.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        return replace_table(df, table)
    target_cols = spark.table(table).columns
    if [c.lower() for c in df.columns] != [c.lower() for c in target_cols]:
        raise ValueError(f"columns {df.columns} do not match {table} columns {target_cols}")
    staging, rows = _stage(df, table)
    try:
        spark.table(staging).write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote(staging)}")
    return rows


def refresh(spark: SparkSession, *tables: str) -> None:
    """Drop ``spark``'s cached file listings of ``tables`` (after another session rewrote them)."""
    for t in tables:
        if table_exists(spark, t):
            spark.catalog.refreshTable(t)


def replace_declared(df: DataFrame, table: str, schema_ddl: str) -> int:
    """Replace ``table`` by one of the declared ``schema_ddl`` holding ``df``'s rows; returns their count.

    The rows are appended to a new table, which takes the old one's place only when complete.
    """
    spark = df.sparkSession
    staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {quote(staging)} ({schema_ddl}) USING parquet")
    try:
        rows = append_rows(df, staging)
    except Exception:
        spark.sql(f"DROP TABLE {quote(staging)}")
        raise
    swap(spark, staging, table)
    return rows


def append_rows(df: DataFrame, table: str) -> int:
    """Append ``df``'s rows to the existing ``table`` (by position); returns the row count."""
    seen = Observation(f"append_{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(seen.get["rows"])
