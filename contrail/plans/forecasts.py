"""Forecasts over the cleaned flights."""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import late_arrivals
from contrail.operators.cleaning import silver
from contrail.operators.lineage import cut, ensure_checkpoint_dir
from contrail.schema import CURATED
from contrail.sources import tables


def late_arrival_forecast(spark: SparkSession, base_dir: str, start: datetime.date = datetime.date(2023, 1, 1),
                          model_path: str | None = None) -> DataFrame:
    """Each flight's chance, from ``start`` on, of arriving 15 or more minutes late.

    Learns from the flights before ``start`` and saves the model to ``model_path`` (by default a
    new folder in the checkpoint folder), from where ``score_flights`` scores later flights
    without learning again. ``late`` tells what happened, NULL where no arrival delay is known.
    """
    cleaned = silver(tables.flights(spark, base_dir), CURATED)
    flights = cut(cleaned.select(*late_arrivals.KNOWN_BEFORE, "arr_delay"))
    model_path = model_path or f"{ensure_checkpoint_dir(spark)}/late-arrivals-{uuid.uuid4().hex}"
    late_arrivals.learn(flights.where(F.col("fl_date") < start)).save(model_path)
    return score_flights(flights.where(F.col("fl_date") >= start), model_path)


def score_flights(flights: DataFrame, model_path: str) -> DataFrame:
    """``flights`` (cleaned rows) scored by the model saved at ``model_path``."""
    known = flights.select(*late_arrivals.KNOWN_BEFORE, late_arrivals.is_late(flights).alias("late"))
    return late_arrivals.score(PipelineModel.load(model_path), known)
