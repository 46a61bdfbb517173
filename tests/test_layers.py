"""Layer writes: staged replace, truncate-and-insert, failure safety, refresh order and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.plans import layers
from contrail.plans.raw_reports import merge_carrier_dimension
from contrail.schema import CURATED, DIRECT, RAW_COLUMNS
from contrail.sources import catalog
from tests.test_cleaning import frame, raw_row


@pytest.fixture()
def ns(spark):
    catalog.ensure_namespace(spark, "sinktest")
    catalog.ensure_namespace(spark, "sinktest")  # safe to repeat
    return "sinktest"


def test_replace_table_recreates_definition(spark, ns):
    t = f"{ns}.replace_me"
    catalog.replace_table(spark.range(3).withColumnRenamed("id", "a"), t)
    spark.sql(f"ALTER TABLE {t} SET TBLPROPERTIES ('owner_note' = 'kept?')")
    assert catalog.replace_table(spark.range(5).withColumnRenamed("id", "a"), t) == 5
    assert spark.table(t).count() == 5
    props = {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {t}").collect()}
    assert "owner_note" not in props


def test_overwrite_rows_keeps_definition_and_survives_failure(spark, ns):
    t = f"{ns}.keep_me"
    catalog.overwrite_rows(spark.range(3).withColumnRenamed("id", "a"), t)
    spark.sql(f"ALTER TABLE {t} SET TBLPROPERTIES ('owner_note' = 'kept')")
    assert catalog.overwrite_rows(spark.range(4).withColumnRenamed("id", "a"), t) == 4
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {t}").collect()}
    assert props.get("owner_note") == "kept"
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(
        F.col("id")).cast("long").alias("a"))
    with pytest.raises(Exception):
        catalog.overwrite_rows(failing, t)
    assert sorted(r.a for r in spark.table(t).collect()) == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        catalog.overwrite_rows(spark.range(1).withColumnRenamed("id", "b"), t)


def test_refresh_rejects_unknown_layers_before_running(spark):
    with pytest.raises(ValueError):
        layers.refresh(spark, None, CURATED, ["bronze", "platinum"])


def _raw(spark, bad=False):
    rows = [raw_row(FL_NUMBER=str(i), ARR_DELAY=f"{i}.0") for i in range(12)]
    if bad:
        rows.append(raw_row(FL_DATE="2023-02-30"))
    return frame(spark, rows)


@pytest.mark.parametrize("profile", [CURATED, DIRECT], ids=["curated", "direct"])
def test_refresh_is_repeatable_and_stops_at_first_failure(spark, profile):
    t = layers.prepare_namespaces(spark, profile)
    first = layers.refresh(spark, _raw(spark), profile, tables=t)
    assert [name for name, _ in first.finished] == ["bronze", "silver", "gold"]
    snap = {layer: sorted(map(str, spark.table(t[layer]).collect())) for layer in layers.LAYERS}
    layers.refresh(spark, _raw(spark), profile, tables=t)
    assert snap == {layer: sorted(map(str, spark.table(t[layer]).collect())) for layer in layers.LAYERS}
    gold_before = snap["gold"]
    with pytest.raises(Exception):
        layers.refresh(spark, _raw(spark, bad=True), profile, tables=t)
    # bronze took the new rows; silver failed and kept its rows; gold never ran
    assert spark.table(t.bronze).count() == 13
    assert sorted(map(str, spark.table(t.silver).collect())) == snap["silver"]
    assert sorted(map(str, spark.table(t.gold).collect())) == gold_before


def test_refresh_of_chosen_layers_leaves_others(spark):
    t = layers.prepare_namespaces(spark, DIRECT)
    layers.refresh(spark, _raw(spark), DIRECT, tables=t)
    before = spark.table(t.bronze).count()
    report = layers.refresh(spark, _raw(spark).limit(11), DIRECT, ["gold"], tables=t)
    assert [name for name, _ in report.finished] == ["gold"]
    assert spark.table(t.bronze).count() == before
    assert spark.table(t.gold).first().total_flights == 11


def test_curated_bronze_nulls_tokens(spark):
    t = layers.prepare_namespaces(spark, CURATED)
    layers.load_bronze(frame(spark, [raw_row(DEP_TIME="NA", TAXI_IN="")]), CURATED, t.bronze)
    r = spark.table(t.bronze).first()
    assert r.DEP_TIME is None and r.TAXI_IN is None and spark.table(t.bronze).columns == list(RAW_COLUMNS)


def test_carrier_dimension_merge_closes_superseded_versions(spark):
    catalog.ensure_namespace(spark, "dimtest")
    schema = "airline_code string, airline_name string, first_seen date"
    h1 = spark.createDataFrame([("L3", "Lake Air", dt.date(2019, 1, 1)), ("B7", "Blue", dt.date(2019, 1, 1))], schema)
    merge_carrier_dimension(h1, "dimtest.carriers")
    h2 = spark.createDataFrame([("L3", "Lake Air", dt.date(2019, 1, 1)), ("L3", "Lakeshore", dt.date(2022, 1, 1)),
                                ("B7", "Blue", dt.date(2019, 1, 1))], schema)
    merge_carrier_dimension(h2, "dimtest.carriers")
    merge_carrier_dimension(h2, "dimtest.carriers")
    rows = {(r.airline_code, r.airline_name): (r.valid_to, r.is_current) for r in spark.table("dimtest.carriers").collect()}
    assert rows == {("L3", "Lake Air"): (dt.date(2021, 12, 31), False), ("L3", "Lakeshore"): (None, True),
                    ("B7", "Blue"): (None, True)}
