"""Per-airline, per-directed-route statistics (the gold layer) and its building blocks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import convert
from contrail.operators.cleaning import require
from contrail.schema import GOLD_MEASURES, ROUTE_KEYS, Profile

RAW_ROUTE_KEYS = tuple(k.upper() for k in ROUTE_KEYS)
# Curated gold columns in output order.
GOLD_COLUMNS = (*ROUTE_KEYS, "total_flights", *[name for name, _ in GOLD_MEASURES], "total_cancelled",
                "cancellation_rate_pct", "total_diverted", "first_flight_date", "last_flight_date")


def mean2(col: Column) -> Column:
    """Mean of the non-NULL values rounded half away from zero to 2 places; NULL if none."""
    return F.round(F.avg(col), 2)


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """100 times ``numerator`` over ``denominator`` with exact decimal arithmetic, 2 places."""
    return F.round(F.lit(Decimal("100.0")) * numerator / denominator, 2)


def curated_gold(silver: DataFrame, min_rows: int = 10) -> DataFrame:
    """Route statistics of the curated profile from its cleaned rows.

    One row per (airline, code, origin, origin city, dest, dest city) with at least
    ``min_rows`` rows and at least one non-NULL arrival delay. Means are exact decimal
    means rounded to 2 places; sums are exact. One partial/final hash aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("total_flights")]
    aggs += [mean2(F.col(src)).alias(name) for name, src in GOLD_MEASURES]
    aggs += [
        F.sum("cancelled").alias("total_cancelled"),
        rate_pct(F.sum("cancelled"), F.count(F.lit(1))).alias("cancellation_rate_pct"),
        F.sum("diverted").alias("total_diverted"),
        F.min("fl_date").alias("first_flight_date"),
        F.max("fl_date").alias("last_flight_date"),
        F.count("arr_delay").alias("_arrivals"),
    ]
    return _curated_rows(silver.groupBy(*ROUTE_KEYS).agg(*aggs), min_rows)


def _curated_rows(grouped: DataFrame, min_rows: int) -> DataFrame:
    """The groups that curated statistics show, with their columns in order and typed."""
    kept = grouped.where((F.col("total_flights") >= min_rows) & (F.col("_arrivals") > 0))
    return kept.select(
        *ROUTE_KEYS,
        "total_flights",
        *[F.col(name).cast(T.DecimalType(15, 2)).alias(name) for name, _ in GOLD_MEASURES],
        F.col("total_cancelled").cast(T.DecimalType(28, 6)).alias("total_cancelled"),
        F.col("cancellation_rate_pct").cast(T.DecimalType(29, 2)).alias("cancellation_rate_pct"),
        F.col("total_diverted").cast(T.DecimalType(28, 6)).alias("total_diverted"),
        "first_flight_date",
        "last_flight_date",
    )


def monthly_figures(silver: DataFrame) -> DataFrame:
    """Sums and counts per route group and flight month (``fl_month``), which add up exactly."""
    aggs = [F.count(F.lit(1)).alias("total_flights")]
    for name, source in GOLD_MEASURES:
        aggs += [F.sum(source).alias(f"{name}_sum"), F.count(source).alias(f"{name}_rows")]
    return silver.groupBy(*ROUTE_KEYS, F.trunc("fl_date", "month").alias("fl_month")).agg(
        *aggs, F.sum("cancelled").alias("total_cancelled"), F.sum("diverted").alias("total_diverted"),
        F.min("fl_date").alias("first_flight_date"), F.max("fl_date").alias("last_flight_date"))


def gold_from_months(figures: DataFrame, min_rows: int = 10) -> DataFrame:
    """What ``curated_gold`` gives for the cleaned rows behind ``figures`` (see ``monthly_figures``)."""
    def total(name: str) -> Column:
        return F.sum(name).cast(T.DecimalType(28, 6))

    # Rounded at ten places first, as a mean of decimals is.
    means = [F.round(F.try_divide(total(f"{name}_sum"), F.sum(f"{name}_rows")).cast(T.DecimalType(22, 10)), 2).alias(name)
             for name, _ in GOLD_MEASURES]
    return _curated_rows(figures.groupBy(*ROUTE_KEYS).agg(
        F.sum("total_flights").alias("total_flights"), *means, total("total_cancelled").alias("total_cancelled"),
        rate_pct(total("total_cancelled"), F.sum("total_flights")).alias("cancellation_rate_pct"),
        total("total_diverted").alias("total_diverted"), F.min("first_flight_date").alias("first_flight_date"),
        F.max("last_flight_date").alias("last_flight_date"), F.sum("avg_arr_delay_min_rows").alias("_arrivals")), min_rows)


def _float_measure(name: str) -> Column:
    return convert.to_measure(F.col(name), T.FloatType(), f"{name} to number")


def direct_gold(raw: DataFrame, min_rows: int = 10) -> DataFrame:
    """Route statistics of the direct profile straight from raw text rows.

    Repeats are counted and the date shape is not checked; measures are 32-bit
    floats; the cancelled total is rounded to 0 places; dates are read leniently.
    Only the 15 needed columns reach the scan.
    """
    kept = require(raw)
    aggs = [F.count(F.lit(1)).alias("total_flights")]
    aggs += [F.round(F.avg(_float_measure(src.upper())), 2).alias(name) for name, src in GOLD_MEASURES]
    cancelled = F.sum(_float_measure("CANCELLED"))
    aggs += [
        F.round(cancelled, 0).alias("total_cancelled"),
        F.round(F.lit(100.0) * cancelled / F.count(F.lit(1)), 2).alias("cancellation_rate_pct"),
        F.min(convert.lenient_date(F.col("FL_DATE"))).alias("first_flight_date"),
        F.max(convert.lenient_date(F.col("FL_DATE"))).alias("last_flight_date"),
    ]
    grouped = kept.groupBy(*RAW_ROUTE_KEYS).agg(*aggs).where(F.col("total_flights") >= min_rows)
    return grouped.toDF(*ROUTE_KEYS, *[c for c in grouped.columns[len(ROUTE_KEYS):]])


def gold(df: DataFrame, profile: Profile, min_rows: int = 10) -> DataFrame:
    """Route statistics of ``profile``: from cleaned rows (curated) or raw rows (direct)."""
    if profile.name == "curated":
        return curated_gold(df, min_rows)
    return direct_gold(df, min_rows)


def route_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per airline and directed route, with no minimum (required fields present)."""
    counted = require(raw).groupBy(*RAW_ROUTE_KEYS).agg(F.count(F.lit(1)).alias("total_flights"))
    return counted.toDF(*ROUTE_KEYS, "total_flights")
