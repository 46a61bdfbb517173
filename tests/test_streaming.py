"""Streams consume files in several batches, stop, resume, and end equal to the batch answers."""

import shutil
import tempfile
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from contrail.operators import drops as D
from contrail.operators import revisions as R
from contrail.operators.cleaning import silver
from contrail.operators.route_stats import curated_gold
from contrail.schema import CURATED
from contrail.sources import catalog, tables
from contrail.streaming import drops as SD
from contrail.streaming import revisions as SR
from contrail.streaming import unmatched as SU
from contrail.streaming.alerts import start_cancellation_alerts
from tests.helpers import assert_same_rows


def split_into_files(df, key, parts, folder):
    """Writes ``df`` as ``parts`` Parquet files, each holding whole ``key`` groups; returns their paths."""
    df.repartition(parts, key).write.parquet(f"{folder}/all")
    import glob
    return sorted(glob.glob(f"{folder}/all/*.parquet"))


def deliver(files, landing, upto):
    for f in files[:upto]:
        shutil.copy(f, landing)


def test_drop_stream_resumes_without_loss_or_repeats(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="drops-stream-")
    landing = f"{scratch}/landing"
    import os
    os.makedirs(landing)
    drops = tables.flight_drops(spark, small_dir)
    files = split_into_files(drops, "path", 3, scratch)
    catalog.ensure_namespace(spark, "streamtest")
    ck = f"{scratch}/ck"
    deliver(files, landing, 2)
    q = SD.start_drop_ingest(spark, landing, "streamtest.raw", ck, max_files_per_trigger=1)
    q.awaitTermination()
    deliver(files[2:], landing, 1)
    q = SD.start_drop_ingest(spark, landing, "streamtest.raw", ck, max_files_per_trigger=1)
    q.awaitTermination()
    catalog.refresh(spark, "streamtest.raw")
    got = spark.table("streamtest.raw").drop("ingest_batch")
    expected = D.records_by_name(drops, keep_source=True)
    assert got.select("source_path", "source_line_no").distinct().count() == got.count()
    assert_same_rows(got, expected.toPandas())


def test_hourly_counts_ignore_resends_and_order(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="rev-stream-")
    revs = tables.flight_revisions(spark, small_dir)
    files = split_into_files(revs.orderBy(F.rand(5)), "revision_id", 3, scratch)
    landing = f"{scratch}/landing"
    import os
    os.makedirs(landing)
    deliver(files, landing, 3)
    shutil.copy(files[0], f"{landing}/again.parquet")  # the same messages delivered twice
    catalog.ensure_namespace(spark, "streamtest")
    q = SR.start_hourly_counts(spark, landing, revs.schema, "streamtest.hourly", f"{scratch}/ck")
    q.awaitTermination()
    catalog.refresh(spark, "streamtest.hourly")
    expected = (revs.dropDuplicates(["revision_id"])
                .groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "status")
                .agg(F.count(F.lit(1)).alias("revisions"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "status", "revisions"))
    assert_same_rows(spark.table("streamtest.hourly"), expected.toPandas())


def test_streamed_gold_equals_batch_gold_after_revisions(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="gold-stream-")
    revs = tables.flight_revisions(spark, small_dir)
    files = split_into_files(revs, "revision_id", 3, scratch)
    landing = f"{scratch}/landing"
    import os
    os.makedirs(landing)
    catalog.ensure_namespace(spark, "streamtest")
    s = silver(tables.flights(spark, small_dir), CURATED)
    catalog.replace_table(s, "streamtest.silver")
    for t in ("streamtest.latest", "streamtest.gold"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    for upto in (1, 3):
        deliver(files, landing, upto)
        q = SR.start_gold_maintenance(spark, landing, revs.schema, "streamtest.silver", "streamtest.latest",
                                      "streamtest.gold", f"{scratch}/ck")
        q.awaitTermination()
    catalog.refresh(spark, "streamtest.latest", "streamtest.gold")
    latest = R.latest_per_flight(revs, with_causes=True)
    expected = curated_gold(R.upsert_silver(spark.table("streamtest.silver"), latest))
    assert_same_rows(spark.table("streamtest.gold").select(*expected.columns), expected.toPandas())


def test_streamed_latest_state_equals_batch_latest(spark, small_dir):
    import os
    scratch = tempfile.mkdtemp(prefix="latest-stream-")
    revs = tables.flight_revisions(spark, small_dir)
    files = split_into_files(revs.orderBy(F.rand(11)), "revision_id", 3, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    catalog.ensure_namespace(spark, "streamtest")
    spark.sql("DROP TABLE IF EXISTS streamtest.latest_state")
    for upto in (2, 3):
        deliver(files, landing, upto)
        q = SR.start_latest_revisions(spark, landing, revs.schema, "streamtest.latest_state", f"{scratch}/ck")
        q.awaitTermination()
    shutil.copy(files[0], f"{landing}/resent.parquet")  # the same messages delivered again
    q = SR.start_latest_revisions(spark, landing, revs.schema, "streamtest.latest_state", f"{scratch}/ck")
    q.awaitTermination()
    catalog.refresh(spark, "streamtest.latest_state")
    expected = R.latest_per_flight(revs, with_causes=True)
    got = spark.table("streamtest.latest_state").select(*expected.columns)
    assert_same_rows(got.drop("delay_causes"), expected.drop("delay_causes").toPandas())


def feed(spark, folder, name, rows, schema):
    """Adds a file of rows to a folder that is read as a stream."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


REVISION_DDL = "revision_id long, received_at timestamp, fl_date date, airline_code string, fl_number int, origin string, dest string, status string"


def message(number, hour, flight, origin="NW1", status="cancelled"):
    return (number, datetime(2022, 3, 1) + timedelta(hours=hour), date(2022, 3, 2), " b7", flight, origin, "SE2", status)


def test_late_messages_join_and_extend_alerts(spark, tmp_path):
    catalog.ensure_namespace(spark, "streamtest")
    batches = [[message(1, 0, 10), message(2, 48, 11), message(3, 200, 12), message(4, 300, 10, "SE2"), message(5, 301, 9, "SE2", "diverted")],
               [message(6, 24, 10), message(2, 48, 11), message(7, 210, 12)],  # joins the first two; the same flight again
               [message(8, 224, 13)], [message(8, 224, 13)]]
    counts = []
    for rows in batches:
        feed(spark, tmp_path, "feed", rows, REVISION_DDL)
        schema = spark.read.parquet(f"{tmp_path}/feed").schema
        start_cancellation_alerts(spark, f"{tmp_path}/feed", schema, "streamtest.cancellations", "streamtest.alerts", f"{tmp_path}/ck").awaitTermination()
        catalog.refresh(spark, "streamtest.alerts")
        counts.append(spark.table("streamtest.alerts").count())
    hours = lambda t: (t - datetime(2022, 3, 1)).total_seconds() / 3600
    found = sorted((r["origin"], hours(r["opened_at"]), hours(r["closed_at"]), r["flights"]) for r in spark.table("streamtest.alerts").collect())
    assert counts == [0, 1, 2, 2] and found == [("NW1", 48, 72, 2), ("NW1", 224, 248, 2)]


def test_corrections_wait_for_flights_in_any_order(spark, tmp_path):
    catalog.ensure_namespace(spark, "streamtest")
    day = datetime(2022, 3, 1)
    key = lambda n: (date(2022, 3, 2), "B7", n, "NW1", "SE2")
    corrections = [[message(1, 0, 1), message(2, 0, 2), message(3, 0, 3)], [message(3, 0, 3), message(4, 0, 4)]]
    delivered = [[(day + timedelta(hours=721), *key(1)), (day + timedelta(hours=720), *key(2))],
                 [(day + timedelta(hours=5), *key(1)), (day + timedelta(hours=721), *key(3)), (None, *key(9))]]
    reports = []
    for flights, revisions in zip(delivered, corrections):
        feed(spark, tmp_path, "flights", flights, "delivered_at timestamp, " + SU.KEY_DDL)
        feed(spark, tmp_path, "revisions", revisions, REVISION_DDL)
        for _ in range(2):  # a restart changes nothing
            streams = [spark.readStream.schema(spark.read.parquet(f"{tmp_path}/{x}").schema).parquet(f"{tmp_path}/{x}") for x in ("flights", "revisions")]
            SU.start_deliveries(streams[0], "streamtest.delivered", f"{tmp_path}/d").awaitTermination()
            SU.start_corrections(streams[1], "streamtest.corrections", f"{tmp_path}/c").awaitTermination()
        catalog.refresh(spark, "streamtest.delivered", "streamtest.corrections")
        reports.append(sorted(r["revision_id"] for r in SU.unmatched(spark, "streamtest.delivered", "streamtest.corrections").collect()))
    assert reports == [[1, 3], [3, 4]]
    early = SU.unmatched(spark, "streamtest.delivered", "streamtest.corrections", as_of=day + timedelta(hours=720))
    assert early.count() == 0
