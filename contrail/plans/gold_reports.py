"""Reports over the route statistics (gold), computed from the raw flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import silver
from contrail.plans.plain_sql import with_gold
from contrail.operators.route_stats import curated_gold, direct_gold
from contrail.schema import CURATED, ROUTE_KEYS
from contrail.sources import tables


def curated_route_stats(spark: SparkSession, base_dir: str, min_rows: int = 10) -> DataFrame:
    return curated_gold(silver(tables.flights(spark, base_dir), CURATED), min_rows)


def gold_route_stats_min_100(spark: SparkSession, base_dir: str, min_rows: int = 100) -> DataFrame:
    """Curated route statistics with the production minimum of ``min_rows`` flights per route."""
    return curated_route_stats(spark, base_dir, min_rows)


def audit_small_samples(spark: SparkSession, base_dir: str, below: int = 50) -> DataFrame:
    """Route statistics resting on fewer than ``below`` flights."""
    g = curated_route_stats(spark, base_dir)
    return g.where(F.col("total_flights") < below).select(
        *ROUTE_KEYS, "total_flights", "avg_arr_delay_min", "cancellation_rate_pct")


def route_rank_within_airline(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """Per airline code, its routes ranked by mean arrival delay (ties share a rank), top ``top``.

    The window runs over the aggregated gold rows, one airline code per partition.
    """
    g = curated_route_stats(spark, base_dir)
    w = Window.partitionBy("airline_code").orderBy(F.desc_nulls_last("avg_arr_delay_min"))
    ranked = g.withColumn("route_rank", F.rank().over(w))
    return ranked.where(F.col("route_rank") <= top).select(
        "airline_code", "airline", "origin", "origin_city", "dest", "dest_city", "total_flights",
        "avg_arr_delay_min", F.col("route_rank").cast("int").alias("route_rank"))


def worst_routes(spark: SparkSession, base_dir: str, by: str, k: int = 10) -> DataFrame:
    """The ``k`` routes of curated gold worst by mean arrival delay or by cancellation rate.

    Ties go to the other metric (NULL last), then the six keys ascending (NULL first).
    Curated gold hides routes with fewer than 10 flights or without any arrival delay,
    such as fully cancelled ones, so they never appear. ``orderBy`` + ``limit`` runs as a
    per-partition top-k and a merge of at most ``k`` rows per partition.
    """
    g = curated_route_stats(spark, base_dir)
    metric, other = (("avg_arr_delay_min", "cancellation_rate_pct") if by == "arrival_delay"
                     else ("cancellation_rate_pct", "avg_arr_delay_min"))
    order = [F.desc_nulls_last(metric), F.desc_nulls_last(other)] + [F.asc_nulls_first(c) for c in ROUTE_KEYS]
    top = g.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *ROUTE_KEYS, "total_flights", "avg_arr_delay_min", "cancellation_rate_pct")


def worst_routes_by_arrival_delay(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return worst_routes(spark, base_dir, "arrival_delay", k)


def worst_routes_by_cancellation_rate(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return worst_routes(spark, base_dir, "cancellation_rate", k)


def profile_gold_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes where the curated and direct statistics disagree or exist on one side only.

    A full outer join on the six keys with NULL matching NULL; both sides are already
    aggregated, so the join moves one row per route.
    """
    raw = tables.flights(spark, base_dir)
    cur = curated_gold(silver(raw, CURATED)).select(
        *ROUTE_KEYS, F.lit(True).alias("in_curated"),
        F.col("total_flights").alias("curated_flights"),
        F.col("avg_arr_delay_min").cast("double").alias("curated_avg_arr_delay"),
        F.col("cancellation_rate_pct").cast("double").alias("curated_cancel_pct"))
    dct = direct_gold(raw).select(
        *[F.col(k).alias(f"d_{k}") for k in ROUTE_KEYS], F.lit(True).alias("in_direct"),
        F.col("total_flights").alias("direct_flights"),
        F.col("avg_arr_delay_min").cast("double").alias("direct_avg_arr_delay"),
        F.col("cancellation_rate_pct").cast("double").alias("direct_cancel_pct"))
    cond = [cur[k].eqNullSafe(dct[f"d_{k}"]) for k in ROUTE_KEYS]
    j = cur.join(dct, cond, "full_outer")
    in_c = F.coalesce(F.col("in_curated"), F.lit(False))
    in_d = F.coalesce(F.col("in_direct"), F.lit(False))
    differs = (~in_c | ~in_d
               | ~F.col("curated_flights").eqNullSafe(F.col("direct_flights"))
               | ~F.col("curated_avg_arr_delay").eqNullSafe(F.col("direct_avg_arr_delay"))
               | ~F.col("curated_cancel_pct").eqNullSafe(F.col("direct_cancel_pct")))
    return j.where(differs).select(
        *[F.when(in_c, F.col(k)).otherwise(F.col(f"d_{k}")).alias(k) for k in ROUTE_KEYS],
        in_c.alias("in_curated"), in_d.alias("in_direct"),
        "curated_flights", "direct_flights", "curated_avg_arr_delay", "direct_avg_arr_delay",
        "curated_cancel_pct", "direct_cancel_pct")


GOLD_ROUTE_STATS_MIN_100_SQL = with_gold("SELECT * FROM gold", min_rows=100)

AUDIT_SMALL_SAMPLES_SQL = with_gold("""
SELECT airline, airline_code, origin, origin_city, dest, dest_city, total_flights, avg_arr_delay_min,
  cancellation_rate_pct FROM gold WHERE total_flights < 50""")

ROUTE_RANK_WITHIN_AIRLINE_SQL = with_gold("""
SELECT * FROM (
  SELECT airline_code, airline, origin, origin_city, dest, dest_city, total_flights, avg_arr_delay_min,
    CAST(rank() OVER (PARTITION BY airline_code ORDER BY avg_arr_delay_min DESC NULLS LAST) AS INTEGER) AS route_rank
  FROM gold) WHERE route_rank <= 3""")

_WORST_ORDER = ("{m} DESC NULLS LAST, {o} DESC NULLS LAST, airline ASC NULLS FIRST, airline_code ASC NULLS FIRST, "
                "origin ASC NULLS FIRST, origin_city ASC NULLS FIRST, dest ASC NULLS FIRST, dest_city ASC NULLS FIRST")


def _worst_sql(metric: str, other: str) -> str:
    order = _WORST_ORDER.format(m=metric, o=other)
    return with_gold(f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, airline, "
                     f"airline_code, origin, origin_city, dest, dest_city, total_flights, avg_arr_delay_min, "
                     f"cancellation_rate_pct FROM gold ORDER BY {order} LIMIT 10")


WORST_ROUTES_BY_ARRIVAL_DELAY_SQL = _worst_sql("avg_arr_delay_min", "cancellation_rate_pct")
WORST_ROUTES_BY_CANCELLATION_RATE_SQL = _worst_sql("cancellation_rate_pct", "avg_arr_delay_min")
