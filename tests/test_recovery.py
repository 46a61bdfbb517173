"""Stored results after failures between the steps of a job, on rows made up here."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import graph
from contrail.operators.revisions import FLIGHT_KEY
from contrail.operators.route_stats import GOLD_COLUMNS, curated_gold
from contrail.plans import gold_store, ingest, layers
from contrail.operators.cleaning import silver
from contrail.schema import CURATED, RAW_COLUMNS
from contrail.sources import catalog, tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def namespace(spark):
    catalog.ensure_namespace(spark, "recovery")
    return "recovery"


def test_failed_raw_load_keeps_the_old_rows(spark, namespace):
    table = f"{namespace}.bronze"
    good = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS])
    layers.load_bronze(good, CURATED, table)
    broken = good.withColumn(RAW_COLUMNS[0], F.when(F.lit(True), F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        layers.load_bronze(broken, CURATED, table)
    assert spark.table(table).count() == 3


def test_interrupted_replacement_is_undone(spark, namespace):
    table = f"{namespace}.swapped"
    catalog.replace_table(spark.range(5), table)
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}__previous")  # as a crash inside the swap leaves it
    assert catalog.table_exists(spark, table) and spark.table(table).count() == 5
    assert catalog.replace_table(spark.range(7), table) == 7 and spark.table(table).count() == 7


def test_daily_chain_resumes_after_a_stop_before_silver(spark, namespace, small_dir, monkeypatch):
    drops = tables.flight_drops(spark, small_dir)
    chains = [{k: f"{namespace}.{name}_{k}" for k in ("raw", "log", "done", "silver", "months", "gold")} for name in ("stopped", "whole")]
    with monkeypatch.context() as m:
        m.setattr(ingest, "silver", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.daily_chain_run(spark, drops, chains[0])
    for chain in chains:
        ingest.daily_chain_run(spark, drops, chain)
    assert_same_rows(spark.table(chains[0]["gold"]), spark.table(chains[1]["gold"]).toPandas())


def test_refreshed_gold_keeps_empty_codes_and_untouched_files(spark, namespace, small_dir):
    rows = silver(tables.flights(spark, small_dir), CURATED)
    code = F.when(F.col("airline_code") == F.lit("B7"), "").otherwise(F.col("airline_code"))
    catalog.replace_table(rows.withColumn("airline_code", code), f"{namespace}.cleaned")
    stored, gold = spark.table(f"{namespace}.cleaned"), f"{namespace}.gold"
    gold_store.store(curated_gold(stored), gold)
    assert_same_rows(spark.table(gold).select(*GOLD_COLUMNS), curated_gold(stored).select(*GOLD_COLUMNS).toPandas())
    before = set(spark.table(gold).inputFiles())
    latest = stored.where("airline_code <> ''").orderBy(*FLIGHT_KEY).limit(1).selectExpr(
        *FLIGHT_KEY, "1L revision_id", "timestamp'2024-01-01' received_at", "'cancelled' status", "double(null) dep_delay",
        "double(null) arr_delay", "'A' cancellation_code",
        "named_struct('carrier', 1, 'weather', 1, 'nas', 1, 'security', 1, 'late_aircraft', 1) delay_causes")
    gold_store.refresh_touched(spark, gold, stored, latest)
    spark.catalog.refreshTable(gold)
    assert len(before - set(spark.table(gold).inputFiles())) <= 1


def test_a_long_chain_is_one_component(spark):
    links = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.smallest_reachable(links)
    assert found.count() == 3001 and found.where("component <> 0").count() == 0
