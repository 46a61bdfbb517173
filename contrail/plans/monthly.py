"""Tables stored by flight month, and route statistics for any span of months from stored figures."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import silver
from contrail.operators.route_stats import gold_from_months, monthly_figures
from contrail.plans.jobs import layer_tables
from contrail.plans.plain_sql import GOLD_CURATED_CTE, SILVER_CURATED_CTE
from contrail.schema import CURATED
from contrail.sources import catalog, tables
from contrail.sources.catalog import quote


def replace_months(rows: DataFrame, table: str, months: Iterable[datetime.date] | None = None) -> None:
    """Replace the stored ``months`` (first days) of ``table`` by ``rows``; every month if None.

    ``rows`` have the column ``fl_month`` and lie in these months. Months left without rows are
    emptied, all others stay untouched. A rerun after a crash ends in the same table.
    """
    spark = rows.sparkSession
    if not catalog.table_exists(spark, table):
        (rows.limit(0).write.option("partitionOverwriteMode", "dynamic").partitionBy("fl_month")
         .format("parquet").saveAsTable(table))
    stored = {r["fl_month"] for r in spark.table(table).select("fl_month").distinct().collect()}
    replaced = sorted(stored if months is None else stored.intersection(months))
    kept = Observation(f"months_{uuid.uuid4().hex[:8]}")
    counts = [F.count(F.when(F.col("fl_month") == m, 1)).alias(f"{m}") for m in replaced]
    rows.select(*spark.table(table).columns).observe(kept, F.count(F.lit(1)).alias("rows"), *counts).write.insertInto(
        table, overwrite=True)
    for month in replaced:
        if not kept.get[f"{month}"]:
            spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION (fl_month = DATE '{month}')")


def stats_between(spark: SparkSession, table: str, first: datetime.date, last: datetime.date, min_rows: int = 10) -> DataFrame:
    """Curated route statistics of the months from ``first`` to ``last``, from the figures in ``table``.

    Only the partitions of these months are read. ``min_rows`` applies to the whole span.
    """
    return gold_from_months(spark.table(table).where(F.col("fl_month").between(first, last)), min_rows)


def route_stats_between(spark: SparkSession, base_dir: str, first: datetime.date = datetime.date(2021, 7, 1),
                        last: datetime.date = datetime.date(2023, 6, 1)) -> DataFrame:
    """Route statistics of a span of months (first days, both included), from stored monthly figures."""
    table = f"{layer_tables(spark, CURATED).gold}_months"
    replace_months(monthly_figures(silver(tables.flights(spark, base_dir), CURATED)), table)
    return stats_between(spark, table, first, last)


ROUTE_STATS_BETWEEN_SQL = f"""
WITH {SILVER_CURATED_CTE.replace("silver AS (", "cleaned AS (", 1)},
silver AS (SELECT * FROM cleaned WHERE fl_date BETWEEN DATE '2021-07-01' AND DATE '2023-06-30'),
{GOLD_CURATED_CTE.format(min_rows=10)} SELECT * FROM gold"""
