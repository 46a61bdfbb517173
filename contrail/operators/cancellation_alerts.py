"""Runs of cancellations at an airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alerts(cancelled: DataFrame, min_flights: int = 2, hours: int = 24) -> DataFrame:
    """(origin, opened_at, closed_at, flights) for each run of at least ``min_flights`` cancelled flights.

    ``cancelled`` has ``origin``, ``flight`` and ``received_at`` of each message; repeated ones
    change nothing. Messages of an airport at most ``hours`` apart belong to one run. A run opens
    when its ``min_flights``-th different flight is reported and closes ``hours`` after its last
    message. Tasks merge their part of a run and count its flights before rows are exchanged,
    so a hub or a run that never ends has no task to itself.
    """
    runs = cancelled.groupBy("origin", F.session_window("received_at", f"{hours} hours").alias("run")).agg(
        F.max("received_at").alias("last")).select("origin", F.col("run.start").alias("start"), "last")
    days = F.explode(F.sequence(F.to_date("start"), F.to_date("last")))
    run = ["origin", "start", "last"]
    seen = (cancelled.withColumn("day", F.to_date("received_at")).join(runs.withColumn("day", days), ["origin", "day"])
            .where(F.col("received_at").between(F.col("start"), F.col("last")))
            .groupBy(*run, "flight").agg(F.min("received_at").alias("seen")))
    place = F.row_number().over(Window.partitionBy(*run).orderBy("seen", "flight"))
    opened = seen.withColumn("place", place).where(F.col("place") <= min_flights).where(F.col("place") == min_flights)
    counted = seen.groupBy(*run).agg(F.count(F.lit(1)).alias("flights"))
    return opened.join(counted, run).select(
        "origin", F.col("seen").alias("opened_at"), (F.col("last") + F.expr(f"INTERVAL {hours} HOURS")).alias("closed_at"), "flights")
