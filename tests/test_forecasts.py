"""The late-arrival forecast keeps its promises on the given tables and on odd rows."""

import datetime
import math
import uuid
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from contrail.operators import late_arrivals
from contrail.operators.cleaning import silver
from contrail.plans import forecasts
from contrail.schema import CURATED
from contrail.sources import tables

START = datetime.date(2023, 1, 1)


def test_forecast_beats_the_constant_share(spark, data_root):
    base = f"{data_root}/sf0.001"
    cleaned = silver(tables.flights(spark, base), CURATED)
    share = cleaned.where(F.col("fl_date") < START).agg(F.avg((F.col("arr_delay") >= 15).cast("double"))).first()[0]
    found = forecasts.late_arrival_forecast(spark, base).toPandas()
    assert len(found) == cleaned.where(F.col("fl_date") >= START).count()
    assert found["late_probability"].between(0, 1, inclusive="neither").all()
    known = found[found["late"].notna()]
    late, p = known["late"].astype(float), known["late_probability"]
    loss = -(late * p.map(math.log) + (1 - late) * (1 - p).map(math.log)).mean()
    constant = -(late * math.log(share) + (1 - late) * math.log(1 - share)).mean()
    assert loss < 0.99 * constant


def test_saved_model_scores_unseen_and_missing_values_alike(spark):
    schema = ("fl_date date, airline_code string, fl_number int, origin string, dest string, crs_dep_time int, "
              "crs_arr_time int, distance decimal(18,6), arr_delay decimal(18,6)")
    day = datetime.date(2022, 5, 1)
    miles, no_delay, delay = Decimal(100), Decimal(0), Decimal(30)
    flights = [(day, "A1", n, "NW1", "SE2", 600 if n % 2 else 1800, 900, miles, no_delay if n % 2 else delay) for n in range(200)]
    learnt = spark.createDataFrame(flights, schema)
    path = f"{spark.sparkContext.getCheckpointDir()}/model-{uuid.uuid4().hex}"
    late_arrivals.learn(learnt).save(path)
    new = [(day, "A1", 1, "NW1", "SE2", 600, 900, miles, None), (day, "A1", 1, "NW1", "SE2", 600, 900, miles, delay),
           (day, "A1", 1, "NW1", "SE2", 1800, 900, miles, no_delay), (day, "Z9", 7, "XX1", "YY2", 2400, None, None, None), (None,) * 9]
    found = [r["late_probability"] for r in forecasts.score_flights(spark.createDataFrame(new, schema), path).collect()]
    assert found[0] == found[1] < found[2] and all(0 < p < 1 for p in found)


def test_without_flights_to_learn_from_chances_are_even(spark, small_dir):
    cleaned = silver(tables.flights(spark, small_dir), CURATED)
    model = late_arrivals.learn(cleaned.limit(0))
    chances = late_arrivals.score(model, cleaned.limit(5)).select("late_probability").collect()
    assert all(abs(r[0] - 0.5) < 1e-6 for r in chances)


def test_a_model_scores_in_the_session_that_learnt_it_after_rows_were_observed(spark, small_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    cleaned = silver(tables.flights(spark, small_dir), CURATED)
    model = late_arrivals.learn(cleaned.limit(100))
    assert late_arrivals.score(model, cleaned.limit(5)).where("late_probability IS NOT NULL").count() == 5
    assert len(late_arrivals.score(model, cleaned.limit(5)).collect()) == 5
