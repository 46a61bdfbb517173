"""Corrections feed: latest revision, merge into silver, touched-group gold, flips and lags."""

import datetime as dt
from decimal import Decimal

from contrail.operators import revisions as R
from contrail.operators.cleaning import silver
from contrail.operators.route_stats import curated_gold
from contrail.plans import revision_reports
from contrail.schema import CURATED
from tests.helpers import assert_same_rows
from tests.test_cleaning import frame, raw_row

SCHEMA = ("revision_id bigint, received_at timestamp, fl_date date, airline_code string, fl_number int, "
          "origin string, dest string, status string, dep_delay double, arr_delay double, "
          "cancellation_code string, delay_causes struct<carrier:int,weather:int,nas:int,security:int,"
          "late_aircraft:int>, source string, notes array<string>")
D0 = dt.date(2023, 1, 5)


def ts(h):
    return dt.datetime(2023, 1, 5, 0, 0) + dt.timedelta(hours=h)


def rev(rid, h, status="delay_update", code="C1", dep=1.0, arr=2.0, causes=None, number=100):
    return (rid, ts(h), D0, code, number, "AA1", "BB2", status, dep, arr,
            "B" if status == "cancelled" else None, causes, "ops_feed", [])


def test_latest_takes_greatest_time_then_id_and_ignores_resends(spark):
    rows = [rev(1, 1, arr=10.0), rev(3, 5, arr=30.0, code=" c1"), rev(2, 5, arr=20.0, code="C1 "),
            rev(3, 5, arr=30.0, code=" c1")]
    got = R.latest_per_flight(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1
    assert (got[0].airline_code, got[0].revision_id, got[0].arr_delay, got[0].revisions) == ("C1", 3, 30.0, 3)
    shuffled = R.latest_per_flight(spark.createDataFrame(list(reversed(rows)), SCHEMA))
    assert shuffled.collect() == got


def test_upsert_updates_matched_rows_only(spark):
    s = silver(frame(spark, [raw_row(), raw_row(FL_NUMBER="200"), raw_row(AIRLINE_CODE="c1 ", DEP_DELAY="9.0")]),
               CURATED)
    causes = {"carrier": 5, "weather": None, "nas": 1, "security": 0, "late_aircraft": 3}
    latest = R.latest_per_flight(spark.createDataFrame([rev(1, 1, status="cancelled", dep=None, arr=None,
                                                            causes=causes)], SCHEMA), with_causes=True)
    out = R.upsert_silver(s, latest).collect()
    assert len(out) == 3
    hit = [r for r in out if r.fl_number == 100]
    assert len(hit) == 2 and all(r.cancelled == Decimal("1") and r.arr_delay is None for r in hit)
    assert all(r.delay_due_carrier == Decimal("5") and r.delay_due_weather is None for r in hit)
    miss = [r for r in out if r.fl_number == 200][0]
    assert miss.cancelled == Decimal("0") and miss.arr_delay == Decimal("20")


def test_touched_group_refresh_equals_full_recompute(spark, small_dir):
    s, latest = revision_reports._silver_and_latest(spark, small_dir)
    partial = R.refresh_touched_gold(curated_gold(s), s, latest)
    full = curated_gold(R.upsert_silver(s, latest))
    assert_same_rows(partial, full.toPandas())


def test_status_flips_and_lag_buckets(spark):
    rows = [rev(1, 1, "cancelled"), rev(2, 2, "delay_update"), rev(3, 3, "reinstated"), rev(4, 4, "cancelled"),
            rev(5, 500, "reinstated"), rev(5, 500, "reinstated")]
    df = spark.createDataFrame(rows, SCHEMA)
    flips = R.status_flips(df).collect()
    assert len(flips) == 1 and flips[0].flips == 2 and flips[0].cancelled_at == ts(1)
    assert flips[0].reinstated_at == ts(3)
    lag = {r.bucket: (r.revisions, r.max_lag_hours) for r in R.arrival_lag(df).collect()}
    assert lag == {"under_1d": (4, 4.0), "1d_to_30d": (1, 500.0)}


def test_stored_gold_after_revisions_equals_full_recompute(spark, small_dir):
    s, latest = revision_reports._silver_and_latest(spark, small_dir)
    got = revision_reports.gold_after_revisions(spark, small_dir)
    assert_same_rows(got, curated_gold(R.upsert_silver(s, latest)).toPandas())


def test_merging_the_same_feed_twice_changes_nothing(spark, small_dir):
    from contrail.sources import catalog
    catalog.ensure_namespace(spark, "mergetest")
    s, latest = revision_reports._silver_and_latest(spark, small_dir)
    catalog.replace_table(s, "mergetest.silver")
    first = revision_reports.merge_revisions(spark, "mergetest.silver", latest, "mergetest.unmatched")
    snap = spark.table("mergetest.silver").toPandas()
    second = revision_reports.merge_revisions(spark, "mergetest.silver", latest, "mergetest.unmatched")
    assert first == second
    assert_same_rows(spark.table("mergetest.silver"), snap)
    assert_same_rows(spark.table("mergetest.silver"), R.upsert_silver(s, latest).toPandas())


def test_state_history_places_late_messages_and_ignores_repeats(spark):
    first = [rev(1, 1, arr=10.0), rev(2, 3, arr=10.0), rev(3, 5, "cancelled"), rev(4, 5, "reinstated")]
    late = [rev(5, 2, "cancelled", code=" c1")]
    messages, history = "default.state_messages", "default.state_history"
    for table in (messages, history):
        spark.sql(f"DROP TABLE IF EXISTS {table}")

    def merged(rows):
        revision_reports.merge_state_history(spark, spark.createDataFrame(rows, SCHEMA), messages, history)
        return [(r.status, r.valid_from, r.valid_to, r.is_current) for r in spark.table(history).orderBy("valid_from").collect()]

    assert merged(first) == [("delay_update", ts(1), ts(5), False), ("reinstated", ts(5), None, True)]
    split = [("delay_update", ts(1), ts(2), False), ("cancelled", ts(2), ts(3), False),
             ("delay_update", ts(3), ts(5), False), ("reinstated", ts(5), None, True)]
    assert merged(late) == split
    assert merged(first + late) == split
