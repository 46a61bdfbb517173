"""Load-once ingest: an interrupted run stays invisible and its files load exactly once later."""

from pyspark.sql import functions as F

from contrail.operators import drops as D
from contrail.plans import ingest
from contrail.sources import catalog, tables
from tests.helpers import assert_same_rows


def test_interrupted_run_is_invisible_and_reloaded_once(spark, small_dir):
    catalog.ensure_namespace(spark, "ingesttest")
    raw_t, log_t = "ingesttest.raw", "ingesttest.log"
    drops = tables.flight_drops(spark, small_dir)
    paths = sorted(r.path for r in drops.select("path").distinct().collect())
    first = drops.where(F.col("path").isin(paths[:3]))
    assert ingest.ingest_new_files(spark, first, raw_t, log_t)[0] == 3
    # a run that wrote its rows and died before its log entry
    crashed = D.records_by_name(drops.where(F.col("path").isin(paths[3:5])), keep_source=True)
    crashed.withColumns({"ingest_run": F.lit("crashed-run"), "fl_month": F.lit(None).cast("date")}).write.insertInto(raw_t, overwrite=True)
    assert ingest.loaded_records(spark, raw_t, log_t).select("source_path").distinct().count() == 3
    assert ingest.ingest_new_files(spark, drops, raw_t, log_t)[0] == len(paths) - 3
    assert ingest.ingest_new_files(spark, drops, raw_t, log_t)[0] == 0
    got = ingest.loaded_records(spark, raw_t, log_t)
    assert_same_rows(got, D.records_by_name(drops, keep_source=True).toPandas())


def test_withdrawn_files_leave_what_the_others_delivered(spark, small_dir):
    drops = tables.flight_drops(spark, small_dir)
    folder = "landing/flights/2021/06/"
    # Some of the withdrawn flights were delivered in another folder as well.
    again = drops.where(F.col("path").startswith(folder) & (F.col("line_no") < 9)).withColumn(
        "path", F.concat(F.lit("landing/flights/2021/08/again-"), F.element_at(F.split("path", "/"), -1)))
    drops = drops.unionByName(again).persist()
    assert again.count() > 1
    catalog.ensure_namespace(spark, "ingesttest")
    stored, expected = ({k: f"ingesttest.{name}_{k}" for k in ("raw", "quarantine", "silver", "gold")} for name in ("all", "rest"))
    ingest.refresh_from_drops(drops, stored)
    ingest.refresh_from_drops(drops.where(~F.col("path").startswith(folder)), expected)
    before = spark.table(stored["silver"]).count()
    for withdrawn in (folder, folder, "landing/none/"):  # the second and third change nothing
        ingest.withdraw_files(spark, withdrawn, stored)
    assert spark.table(stored["silver"]).count() < before
    for layer in stored:
        assert_same_rows(spark.table(stored[layer]), spark.table(expected[layer]).toPandas())
