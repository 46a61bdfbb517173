"""Earliest arrivals with changes of plane, for all pairs of airports at once."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import cut


def earliest_arrivals(timetable: DataFrame, min_change: int = 30) -> DataFrame:
    """(origin, dest, arrival_min, legs): the earliest arrival and the fewest flights that achieve it.

    ``timetable`` has ``origin``, ``dest``, ``departs`` and ``arrives`` in minutes. Round k finds
    the earliest arrivals with at most k flights from those that round k - 1 improved; an
    airport's own later flights never help, as one may wait. A pair of airports is one row with
    its departures as a sorted list, so a busy route costs no more rows than a quiet one. The
    rounds end when nothing improves.
    """
    flights = timetable.where("origin <> dest").groupBy("origin", "dest", "departs").agg(F.min("arrives").alias("arrives"))
    routes = cut(flights.groupBy("origin", "dest").agg(F.collect_list(F.struct("departs", "arrives")).alias("flights")))
    best = cut(routes.select("origin", "dest", F.array_min("flights.arrives").alias("arrival_min"), F.lit(1).alias("legs")))
    improved = best
    onward = routes.select(F.col("origin").alias("change"), F.col("dest").alias("next"), "flights")
    for legs in itertools.count(2):
        caught = F.filter("flights", lambda f: f["departs"] >= F.col("arrival_min") + min_change)
        reached = (improved.join(onward, improved["dest"] == onward["change"]).where("next <> origin")
                   .select("origin", F.col("next").alias("dest"), F.array_min(F.transform(caught, lambda f: f["arrives"])).alias("arrival_min"))
                   .where("arrival_min IS NOT NULL").groupBy("origin", "dest").agg(F.min("arrival_min").alias("arrival_min")))
        rows = best.unionByName(reached.withColumn("legs", F.lit(legs)))
        # The earlier arrival wins, and of equal ones the one with fewer flights.
        best = cut(rows.groupBy("origin", "dest").agg(F.min(F.struct("arrival_min", "legs")).alias("b")).select("origin", "dest", "b.*"))
        improved = best.where(F.col("legs") == legs)
        if improved.isEmpty():
            return best
