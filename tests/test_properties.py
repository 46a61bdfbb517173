"""Properties: order, partitioning and exact repeats do not change the cleaned layers or gold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators.cleaning import silver
from contrail.operators.route_stats import curated_gold, route_counts
from contrail.schema import CURATED, DIRECT, RAW_COLUMNS
from contrail.sources import tables
from tests.helpers import assert_same_rows

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9), dup_share=st.floats(0.0, 0.3))
def test_repeats_and_partitioning_do_not_change_curated_layers(spark, small_dir, seed, parts, dup_share):
    raw = tables.flights(spark, small_dir)
    share = int(dup_share * 100)
    extra = raw.where(F.abs(F.xxhash64(F.lit(seed), *raw.columns)) % 100 < share)
    shuffled = raw.unionByName(extra).orderBy(F.rand(seed)).repartition(parts)
    base_silver = silver(raw, CURATED)
    assert_same_rows(silver(shuffled, CURATED), base_silver.toPandas())
    assert_same_rows(curated_gold(silver(shuffled, CURATED)), curated_gold(base_silver).toPandas())
    assert_same_rows(silver(shuffled, DIRECT), silver(raw, DIRECT).toPandas())


@SETTINGS
@given(seed=st.integers(0, 10_000))
def test_route_counts_add_up_to_kept_rows(spark, odd_dir, seed):
    flights = tables.flights(spark, odd_dir)
    raw = flights.where(F.xxhash64(F.lit(seed), *flights.columns) % 2 == 0)
    kept = raw.where(F.col("FL_DATE").isNotNull() & F.col("AIRLINE").isNotNull() & F.col("ORIGIN").isNotNull()
                     & F.col("DEST").isNotNull()).count()
    assert route_counts(raw).agg(F.sum("total_flights")).first()[0] == (kept or None)
    assert set(raw.columns) == set(RAW_COLUMNS)
