"""Airport network reports: clusters, importance, travel times, joint disruptions, shared routes."""

from __future__ import annotations

import datetime

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import graph, lineage
from contrail.operators.cleaning import silver
from contrail.operators.itineraries import earliest_arrivals
from contrail.operators.ranking import global_rank
from contrail.plans.jobs import layer_tables
from contrail.plans.silver_reports import disruption_days
from contrail.schema import CURATED
from contrail.sources import catalog, tables


def _network(spark: SparkSession, base_dir: str):
    """Airports (non-NULL origin or dest) and weighted directed edges between different airports."""
    pairs = lineage.cut(silver(tables.flights(spark, base_dir), CURATED)
                        .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
                        .agg(F.count(F.lit(1)).alias("weight")))
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).where(F.col("node").isNotNull()).distinct()
    edges = pairs.where("src <> dst")
    return nodes, edges


def airport_connectivity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airport with the smallest airport code reachable from it and its cluster size."""
    nodes, edges = _network(spark, base_dir)
    cc = graph.connected_components(nodes, edges)
    return cc.select(F.col("node").alias("airport_code"), "component", "component_size")


def airport_hub_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports by random-walk score over the flown network weighted by flights (d = 0.85)."""
    nodes, edges = _network(spark, base_dir)
    scores = graph.pagerank(nodes, edges, damping=0.85)
    ranked = global_rank(scores, "score", "rank")
    return ranked.select(F.col("node").alias("airport_code"), "score", "rank")


def earliest_itineraries(spark: SparkSession, base_dir: str, first: datetime.date = datetime.date(2023, 7, 1),
                         last: datetime.date = datetime.date(2023, 7, 7), min_change: int = 30) -> DataFrame:
    """How soon, in minutes after ``first``, each airport is reached from every other, and with how many flights.

    Uses the flights scheduled from ``first`` to ``last`` that were not cancelled.
    """
    def minutes(hhmm: str):
        return F.expr(f"{hhmm} div 100 * 60 + {hhmm} % 100")

    flown = F.coalesce(F.col("cancelled") != 1, F.lit(True))
    flights = silver(tables.flights(spark, base_dir), CURATED).where(
        F.col("fl_date").between(first, last) & flown & F.col("crs_dep_time").isNotNull() & F.col("crs_arr_time").isNotNull())
    midnight = F.date_diff("fl_date", F.lit(first)).cast("long") * 1440
    overnight = F.when(minutes("crs_arr_time") < minutes("crs_dep_time"), 1440).otherwise(0)
    return earliest_arrivals(flights.select("origin", "dest", (midnight + minutes("crs_dep_time")).alias("departs"),
                                            (midnight + minutes("crs_arr_time") + overnight).alias("arrives")), min_change)


def joint_disruptions(spark: SparkSession, base_dir: str, min_days: int = 3) -> DataFrame:
    """Sets of two or more airports that were all disrupted on at least ``min_days`` same days.

    A disrupted day is one with a quarter of the departures cancelled. Frequent sets are grown
    from a tree of the days' airports, so sets that no day holds are never looked at.
    """
    days = lineage.cut(disruption_days(spark, base_dir, min_flights=1, min_pct=25.0).groupBy("fl_date").agg(
        F.collect_set("origin").alias("items")))
    # The share lies between two whole numbers of days, so rounding cannot move the limit.
    share = min(1.0, (min_days - 0.5) / max(1, days.count()))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(days).freqItemsets
    return found.where((F.size("items") >= 2) & (F.col("freq") >= min_days)).select(
        F.array_sort("items").alias("airports"), F.col("freq").alias("days"))


def store_route_sketches(flights: DataFrame, table: str) -> int:
    """Store, for each airline code and year of cleaned ``flights``, a sketch of the routes flown."""
    route = F.concat(F.length("origin"), F.lit(":"), "origin", "dest")
    return catalog.replace_table(flights.where("airline_code IS NOT NULL").groupBy(
        "airline_code", F.year("fl_date").alias("year")).agg(F.theta_sketch_agg(route, 14).alias("routes")), table)


def route_overlap(sketches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Estimated shared and total routes of each two airlines over some years, from stored sketches alone.

    Each figure is within 5 % of the total with near certainty (the standard error is below 1 %).
    """
    merged = lineage.cut(sketches.where(F.col("year").between(first_year, last_year)).groupBy("airline_code").agg(
        F.theta_union_agg("routes", 14).alias("routes")))
    other = merged.toDF("other_airline_code", "other_routes")
    # The result has every pair of airlines, so all of these few rows meet.
    return merged.join(other, merged["airline_code"] < other["other_airline_code"]).select(
        "airline_code", "other_airline_code",
        F.theta_sketch_estimate(F.theta_intersection("routes", "other_routes")).cast("double").alias("approx_shared_routes"),
        F.theta_sketch_estimate(F.theta_union("routes", "other_routes", 14)).cast("double").alias("approx_total_routes"))


def airline_route_overlap(spark: SparkSession, base_dir: str, first_year: int = 2019, last_year: int = 2023) -> DataFrame:
    """How many routes each two airlines share, from yearly sketches stored beside the statistics."""
    table = f"{layer_tables(spark, CURATED).gold}_route_sketches"
    store_route_sketches(silver(tables.flights(spark, base_dir), CURATED), table)
    return route_overlap(spark.table(table), first_year, last_year)
