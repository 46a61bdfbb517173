"""Incremental loads of delivered files: load-once ingest, validated refresh, backfill.

``ingest_new_files`` appends the records of files not loaded before. Each run writes
its rows into its own ``ingest_run`` partition and then records its paths in the load
log as one file, so a run is committed exactly when its log file exists. Readers see
only partitions of committed runs (a partition filter, not a join on paths). A run that
dies before logging leaves an invisible partition, and the next run loads those files
again, so each file is visible exactly once whatever the interruptions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.convert import real_date
from contrail.operators import drops as D
from contrail.operators import lineage
from contrail.operators.cleaning import silver
from contrail.operators.joins import broadcast_if_small
from contrail.operators.route_stats import curated_gold, gold_from_months, monthly_figures
from contrail.plans import monthly
from contrail.plans.jobs import layer_tables
from contrail.schema import CURATED, RAW_COLUMNS
from contrail.sources import catalog, tables
from contrail.sources.catalog import quote

LOG_DDL = "path STRING, delivered_at TIMESTAMP, ingest_run STRING"
RAW_RUN_DDL = ", ".join([f"`{c}` STRING" for c in RAW_COLUMNS]
                        + ["source_path STRING", "source_line_no INT", "ingest_run STRING", "fl_month DATE"])


def ensure_ingest_tables(spark: SparkSession, raw_table: str, log_table: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(raw_table)} ({RAW_RUN_DDL}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (ingest_run, fl_month)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(log_table)} ({LOG_DDL}) USING parquet")


def ingest_new_files(spark: SparkSession, drops: DataFrame, raw_table: str, log_table: str,
                     valid_only: bool = False) -> tuple[int, str]:
    """Append the records of every file in ``drops`` not yet in the load log.

    Rows are stored by flight month (NULL where the date has none), so later steps read only
    the months they need. ``valid_only`` leaves out records that fail validation. Returns the
    number of new files and the run id their rows and log entries carry.
    """
    ensure_ingest_tables(spark, raw_table, log_table)
    run = uuid.uuid4().hex
    logged = spark.table(log_table).select("path")
    new_files = (drops.groupBy("path").agg(F.max("delivered_at").alias("delivered_at"))
                 .join(logged, "path", "left_anti")).cache()
    count = new_files.count()
    if count:
        # Stored, so that only the new files' lines are split and checked.
        lines = lineage.cut(drops.join(broadcast_if_small(new_files.select("path")), "path", "left_semi"))
        chosen = D.classify_lines(lines).where("reason IS NULL") if valid_only else D.data_lines(lines)
        month = F.trunc(real_date(F.substring("FL_DATE", 1, 10)), "month")
        D.bind_by_name(chosen, D.header_places(lines)).select(
            *RAW_COLUMNS, "path", F.col("line_no").cast("int"), F.lit(run), month).write.insertInto(raw_table, overwrite=True)
        # One file per run: the run's log entries appear together or not at all.
        (new_files.select("path", "delivered_at", F.lit(run).alias("ingest_run")).coalesce(1)
         .write.insertInto(log_table))
    new_files.unpersist()
    return count, run


def loaded_rows(spark: SparkSession, raw_table: str, log_table: str) -> DataFrame:
    """The committed rows of the raw table: those in the partitions of runs the load log records.

    The committed run ids (one per run) prune the raw table's partitions.
    """
    runs = spark.table(log_table).select("ingest_run").distinct()
    return spark.table(raw_table).join(broadcast_if_small(runs), "ingest_run", "left_semi")


def loaded_records(spark: SparkSession, raw_table: str, log_table: str) -> DataFrame:
    """The committed records with the file and line they came from."""
    return loaded_rows(spark, raw_table, log_table).select(*RAW_COLUMNS, "source_path", "source_line_no")


def ingest_tables(spark: SparkSession, name: str = "flights_incremental") -> tuple[str, str]:
    """(raw table, load log table) names in the curated raw namespace for an incremental load."""
    ns = layer_tables(spark, CURATED).bronze.split(".")[0]
    return f"{ns}.{name}", f"{ns}.{name}_load_log"


def validated_tables(spark: SparkSession, name: str = "validated") -> dict[str, str]:
    """Table names of a refresh from delivered files: raw, quarantine, silver and gold."""
    t = layer_tables(spark, CURATED)
    ns_b, ns_s = t.bronze.split(".")[0], t.silver.split(".")[0]
    return {"raw": f"{ns_b}.flights_delivered_{name}", "quarantine": f"{ns_b}.flights_quarantine_{name}",
            "silver": f"{ns_s}.flights_{name}", "gold": f"{t.gold}_{name}"}


def refresh_from_drops(drops: DataFrame, stored: dict[str, str]) -> None:
    """Rebuild the ``validated_tables`` from delivered files; a rerun leaves them unchanged.

    Every record goes to the raw table as text, with the reason if it fails validation; lines
    that do go to the quarantine table instead of failing the run; silver is cleaned from the
    valid records and gold aggregated from silver. The lines are read and checked once.
    """
    spark = drops.sparkSession
    records = D.bind_by_name(D.classify_lines(drops), D.header_places(drops)).select(
        *RAW_COLUMNS, F.col("path").alias("source_path"), F.col("line_no").cast("int").alias("source_line_no"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("rejected_line"))
    catalog.replace_table(records, stored["raw"])
    raw = spark.table(stored["raw"])
    catalog.replace_table(raw.where("reason IS NOT NULL").select(
        F.col("source_path").alias("path"), F.col("source_line_no").alias("line_no"), "reason",
        F.col("rejected_line").alias("line")), stored["quarantine"])
    catalog.replace_table(silver(raw.where("reason IS NULL"), CURATED), stored["silver"])
    catalog.replace_table(curated_gold(spark.table(stored["silver"])), stored["gold"])


def withdraw_files(spark: SparkSession, folder: str, stored: dict[str, str]) -> None:
    """Take the files whose path begins with ``folder`` back out of the ``validated_tables``.

    Only the months in which the withdrawn records lie are cleaned again, from the records that
    remain, so a flight that another file delivered too stays. The raw table changes last: a
    rerun after a crash finds the files still there and starts over.
    """
    raw = spark.table(stored["raw"])
    withdrawn = F.col("source_path").startswith(folder)
    month = F.trunc(real_date(F.col("FL_DATE")), "month")
    # At most one value per calendar month, and NULL where only rejected lines are withdrawn.
    months = [r[0] for r in raw.where(withdrawn).select(F.when(F.col("reason").isNull(), month)).distinct().collect()]
    if not months:
        return
    touched = [m for m in months if m is not None]
    cleaned = spark.table(stored["silver"])
    again = silver(raw.where(~withdrawn & F.col("reason").isNull() & month.isin(touched)), CURATED)
    kept = cleaned.where(~F.trunc("fl_date", "month").isin(touched))
    catalog.replace_table(kept.unionByName(again), stored["silver"])
    catalog.replace_table(curated_gold(spark.table(stored["silver"])), stored["gold"])
    catalog.replace_table(spark.table(stored["quarantine"]).where(~F.col("path").startswith(folder)), stored["quarantine"])
    catalog.replace_table(raw.where(~withdrawn), stored["raw"])


def validated_drop_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw -> silver -> gold of the curated profile straight from the delivered files; returns the gold table."""
    stored = validated_tables(spark)
    refresh_from_drops(tables.flight_drops(spark, base_dir), stored)
    return spark.table(stored["gold"])


def drop_file_withdrawal(spark: SparkSession, base_dir: str, folder: str = "landing/flights/2021/06/") -> DataFrame:
    """The gold table after all delivered files were loaded and those in ``folder`` withdrawn again."""
    stored = validated_tables(spark, "after_withdrawal")
    refresh_from_drops(tables.flight_drops(spark, base_dir), stored)
    withdraw_files(spark, folder, stored)
    return spark.table(stored["gold"])


def daily_chain_tables(spark: SparkSession, name: str = "daily") -> dict[str, str]:
    """Table names of the daily chain: raw, load log, silver and route figures (by flight month), gold."""
    t = layer_tables(spark, CURATED)
    ns_b, ns_s = t.bronze.split(".")[0], t.silver.split(".")[0]
    return {"raw": f"{ns_b}.flights_{name}", "log": f"{ns_b}.flights_{name}_log", "done": f"{ns_b}.flights_{name}_done",
            "silver": f"{ns_s}.flights_{name}", "months": f"{t.gold}_{name}_months", "gold": f"{t.gold}_{name}"}


def daily_chain_run(spark: SparkSession, drops: DataFrame, chain: dict[str, str]) -> int:
    """One daily run of the chain over the files delivered so far; returns the new file count.

    Valid lines of files not loaded before are appended to the raw table. Silver and the route
    figures are stored by flight month, and only the months that the new files hold rows for
    are read and rebuilt (a late file reopens old months); gold adds the figures up. After any
    sequence of runs, interrupted ones included, the stored layers equal a full rebuild from
    the same files.
    """
    ensure_ingest_tables(spark, chain["raw"], chain["log"])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(chain['done'])} (ingest_run STRING) USING parquet")
    new_count, _ = ingest_new_files(spark, drops, chain["raw"], chain["log"], valid_only=True)
    # Loaded runs, of this or an interrupted call, that have not reached silver and gold.
    runs = lineage.cut(spark.table(chain["log"]).select("ingest_run").distinct()
                       .join(spark.table(chain["done"]), "ingest_run", "left_anti"))
    if runs.isEmpty():
        return 0
    # At most one value per calendar month; as literals they select the partitions to read.
    months = [r["fl_month"] for r in spark.table(chain["raw"]).join(broadcast_if_small(runs), "ingest_run", "left_semi")
              .select("fl_month").distinct().collect()]
    touched = loaded_rows(spark, chain["raw"], chain["log"]).where(F.col("fl_month").isin(months))
    cleaned = silver(touched.select(*RAW_COLUMNS), CURATED).withColumn("fl_month", F.trunc("fl_date", "month"))
    monthly.replace_months(cleaned, chain["silver"], months)
    changed = spark.table(chain["silver"]).where(F.col("fl_month").isin(months))
    monthly.replace_months(monthly_figures(changed), chain["months"], months)
    catalog.replace_table(gold_from_months(spark.table(chain["months"])), chain["gold"])
    runs.coalesce(1).write.insertInto(chain["done"])
    return new_count
