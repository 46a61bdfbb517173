"""Relational database sink for the route statistics over a standard JDBC connection.

``write_keep_definition`` creates the table on the first run and afterwards truncates it
and inserts, so indexes and column definitions added by others survive reruns. The
rows are materialised into a staging table of the session catalog before the database
is touched, so a failure while computing them never leaves the database table empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources import catalog


def execute(spark: SparkSession, url: str, statement: str, properties: dict[str, str]) -> None:
    """Run one DDL statement on the database from the driver (autocommit)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver", "truncate", "batchsize"):
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def ensure_schema(spark: SparkSession, url: str, schema: str, properties: dict[str, str]) -> None:
    """Create the database schema if absent; Spark's JDBC writer does not create schemas."""
    execute(spark, url, f"CREATE SCHEMA IF NOT EXISTS {schema}", properties)


def write_keep_definition(df: DataFrame, url: str, table: str, properties: dict[str, str],
                          staging_table: str, batchsize: int = 50_000, partitions: int | None = None) -> int:
    """Replace the rows of database ``table`` with ``df``'s, keeping its definition and indexes.

    ``df`` is first stored in the catalog table ``staging_table``; the JDBC write then
    truncates and inserts in batches of ``batchsize`` rows over ``partitions`` connections.
    Returns the row count.
    """
    rows = catalog.replace_table(df, staging_table)
    staged = df.sparkSession.table(staging_table)
    if partitions:
        staged = staged.repartition(partitions)
    opts = dict(properties, truncate="true", batchsize=str(batchsize))
    staged.write.jdbc(url=url, table=table, mode="overwrite", properties=opts)
    return rows


def read(spark: SparkSession, url: str, table: str, properties: dict[str, str], split_by: str | None = None,
         partitions: int = 16) -> DataFrame:
    """The database table's rows.

    ``split_by``, a number, date or timestamp column, lets ``partitions`` tasks read a range
    each; the range is looked up first. Without it, or in an empty table, one task reads all.
    """
    reader = spark.read.format("jdbc").options(url=url, **properties)
    if split_by:
        low, high = reader.option("query", f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}").load().first()
        reader = spark.read.format("jdbc").options(url=url, **properties)
        if low is not None:
            reader = reader.options(partitionColumn=split_by, lowerBound=str(low), upperBound=str(high), numPartitions=str(partitions))
    return reader.option("dbtable", table).load()
