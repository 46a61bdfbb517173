"""Physical plans: no Python evaluation, pushed filters, pruned scans, one exchange per layer."""

import math

import pytest
from pyspark.sql import functions as F

from contrail.functions import convert
from contrail.operators import cleaning, joins, repair, revisions
from contrail.operators.cleaning import silver
from contrail.operators.route_stats import curated_gold, direct_gold
from contrail.plans import jobs, raw_reports, silver_reports
from contrail.schema import CURATED, DIRECT
from contrail.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_reports(spark, small_dir):
    for q in (silver_reports.origin_departure_delays, silver_reports.route_delay_percentiles,
              raw_reports.na_token_census, raw_reports.airline_name_conformance):
        p = plan(q(spark, small_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_direct_gold_pushes_filters_and_prunes_columns(spark, small_dir):
    p = plan(direct_gold(tables.flights(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(FL_DATE), IsNotNull(AIRLINE), IsNotNull(ORIGIN), IsNotNull(DEST)]" in p
    assert "TAXI_OUT" not in p and "WHEELS_ON" not in p
    assert p.count("Exchange hashpartitioning") == 1


def test_curated_layers_shuffle_once_each(spark, small_dir):
    s = silver(tables.flights(spark, small_dir), CURATED)
    assert plan(s).count("Exchange hashpartitioning") == 1
    stored = spark.createDataFrame(s.limit(5).collect(), s.schema)
    assert plan(curated_gold(stored)).count("Exchange hashpartitioning") == 1
    d = silver(tables.flights(spark, small_dir), DIRECT)
    assert plan(d).count("Exchange hashpartitioning") == 1


def test_direct_silver_filters_below_the_deduplication(spark, small_dir):
    p = plan(silver(tables.flights(spark, small_dir), DIRECT))
    assert "PushedFilters: [IsNotNull(FL_DATE), IsNotNull(AIRLINE), IsNotNull(ORIGIN), IsNotNull(DEST)]" in p
    # the filters run in the scan's stage, before the exchange of the de-duplication
    scan_side = p.split("Exchange hashpartitioning")[-1]
    assert "isnotnull(FL_DATE" in scan_side and "RLIKE" in scan_side.upper()


def test_equal_rows_meet_before_they_are_compared(spark, small_dir):
    raw = tables.flights(spark, small_dir)
    for df in (jobs.dedup_raw_rows(spark, small_dir), silver(raw, CURATED), silver(raw, DIRECT)):
        scan_side = plan(df).split("Exchange hashpartitioning")[-1]
        assert "Scan parquet" in scan_side and "Aggregate" not in scan_side


@pytest.mark.parametrize("report", [
    silver_reports.carrier_network_size,
    silver_reports.flight_key_conflicts,
    silver_reports.cancellation_code_audit,
    silver_reports.audit_missing_causes,
    silver_reports.route_delay_percentiles,
    silver_reports.route_delay_quantiles_approx,
])
def test_reports_compare_rows_after_their_exchange(spark, small_dir, report):
    scan_side = plan(report(spark, small_dir)).split("Exchange hashpartitioning")[-1]
    assert "Scan parquet" in scan_side and "Aggregate" not in scan_side


def test_flight_keys_are_grouped_where_equal_rows_are_removed(spark, small_dir):
    assert plan(silver_reports.flight_key_conflicts(spark, small_dir)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("report", [
    jobs.dedup_raw_rows,
    silver_reports.carrier_network_size,
    silver_reports.flight_key_conflicts,
    silver_reports.cancellation_code_audit,
    silver_reports.audit_missing_causes,
    silver_reports.route_delay_percentiles,
    silver_reports.route_delay_quantiles_approx,
])
def test_more_rows_are_compared_by_more_tasks(spark, small_dir, monkeypatch, report):
    monkeypatch.setattr(cleaning, "ROWS_COMPARED_AT_ONCE", 100)
    tasks = math.ceil(tables.flights(spark, small_dir).count() / 100)
    spark.conf.set("spark.sql.debug.maxToStringFields", 100)
    try:
        assert f", {tasks}), REPARTITION_BY_NUM" in plan(report(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_merging_corrections_never_sorts_the_flights(spark, small_dir, monkeypatch):
    flights = silver(tables.flights(spark, small_dir), CURATED)
    latest = revisions.latest_per_flight(tables.flight_revisions(spark, small_dir), with_causes=True)
    monkeypatch.setattr(revisions, "held_in_memory", lambda lookup: joins.held_in_memory(lookup, max_rows=0))
    for df in (revisions.upsert_silver(flights, latest), revisions.touched_groups(flights, latest)):
        assert "ShuffledHashJoin" in plan(df) and "SortMergeJoin" not in plan(df)


def test_recovered_flights_are_compared_without_sorting_the_known_ones(spark, monkeypatch):
    schema = "code string, number int"
    known = spark.createDataFrame([("A1", 1), ("A1", 1), (None, 2), ("B2", None), ("C3", 3)], schema)
    rows = spark.createDataFrame([("A1", 1), (None, 2), ("B2", None), (None, None), ("", 2), ("C3", 4)], schema)
    plans = []
    monkeypatch.setattr(repair, "held_in_memory", lambda lookup: joins.held_in_memory(lookup, max_rows=0))
    monkeypatch.setattr(repair, "cut", lambda df: plans.append(plan(df)) or df.checkpoint())
    found = repair.not_among(rows, known)
    assert {tuple(r) for r in found.collect()} == {(None, None), ("", 2), ("C3", 4)}
    for p in (*plans, plan(found)):
        assert "ShuffledHashJoin" in p and "SortMergeJoin" not in p


def test_each_value_is_converted_once(spark, small_dir):
    raw = tables.flights(spark, small_dir)
    measure = convert.to_measure(F.col("ARR_DELAY"), CURATED.measure_type)
    for value, conversion in ((measure, "cast(ARR_DELAY"), (convert.to_int(F.col("FL_NUMBER")), "cast(FL_NUMBER"),
                              (convert.to_date_strict(F.col("FL_DATE")), "gettimestamp(FL_DATE")):
        assert plan(raw.select(value.alias("value"))).count(conversion) == 1


def test_gold_runs_in_generated_code(spark, small_dir):
    df = direct_gold(tables.flights(spark, small_dir))
    df.collect()  # runs the adaptive plan to its final form
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "*(" in final  # operators fused by whole-stage code generation are marked *(n)
