"""A model of how likely a flight is to arrive late, from what is known before it departs."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import ensure_checkpoint_dir

LATE_MINUTES = 15
# The columns that a forecast may depend on.
KNOWN_BEFORE = ("fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time", "crs_arr_time", "distance")
FEATURES = ("airline_code", "origin", "dest", "route", "hour", "month", "weekday")
HASHED_FEATURES = 1 << 16
# Keeps probabilities off 0 and 1 however certain the model is.
LEAST_PROBABILITY = 1e-6


def _features(flights: DataFrame) -> DataFrame:
    """``flights`` with the model's categories; one that is NULL tells the model nothing."""
    return flights.withColumns({
        "route": F.concat("airline_code", F.lit(" "), "origin", F.lit(" "), "dest"),
        "hour": F.expr("CAST(crs_dep_time div 100 AS string)"),
        "month": F.month("fl_date").cast("string"),
        "weekday": F.dayofweek("fl_date").cast("string"),
    })


def is_late(flights: DataFrame):
    """Whether a flight arrived late; NULL without an arrival delay."""
    return flights["arr_delay"] >= LATE_MINUTES


def learn(flights: DataFrame, prior_flights: float = 10.0) -> PipelineModel:
    """A logistic regression on airline, airports, route and time, learnt from flights that arrived.

    Categories are hashed, so no list of airports or routes is kept and new ones can be scored.
    ``prior_flights``: how many flights it takes for a category to count as much as the
    assumption that it makes no difference. Two flights about which nothing is known, one of
    them late, are added, so that there is a model even for no or only punctual flights.
    """
    spark = flights.sparkSession
    known = flights.select(*KNOWN_BEFORE, is_late(flights).cast("double").alias("label")).where("label IS NOT NULL")
    unknown = spark.createDataFrame([(0.0,), (1.0,)], "label double")
    rows = _features(known.unionByName(unknown, allowMissingColumns=True)).select(*FEATURES, "label").persist()
    try:
        model = Pipeline(stages=[
            FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES),
            LogisticRegression(regParam=prior_flights / rows.count(), maxIter=50, standardization=False),
        ]).fit(rows)
    finally:
        rows.unpersist()
    # A model just learnt holds on to its session, which may not be sent to tasks; one read back does not.
    path = f"{ensure_checkpoint_dir(spark)}/learnt-{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """``flights`` with ``late_probability``, above 0 and below 1, which depends on ``KNOWN_BEFORE`` alone."""
    probability = vector_to_array("probability")[1]
    bounded = F.greatest(F.lit(LEAST_PROBABILITY), F.least(F.lit(1 - LEAST_PROBABILITY), probability))
    return model.transform(_features(flights)).select(*flights.columns, bounded.alias("late_probability"))
