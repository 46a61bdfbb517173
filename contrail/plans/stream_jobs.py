"""Streaming jobs as queries over an input folder: run to the end of the input, return the result.

Each job starts its stream with an available-now trigger, lets it consume everything,
then starts it again from its saved progress (which finds nothing new) to show a
restart neither loses nor repeats data. Progress lives under the session's reliable
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import lineage
from contrail.operators.cleaning import silver
from contrail.operators.route_stats import GOLD_COLUMNS
from contrail.plans.jobs import layer_tables
from contrail.schema import CURATED
from contrail.sources import catalog, tables
from contrail.sources.catalog import quote
from contrail.streaming import drops as SD
from contrail.streaming import revisions as SR
from contrail.streaming.alerts import start_cancellation_alerts


def _checkpoint(spark: SparkSession, name: str) -> str:
    return f"{lineage.ensure_checkpoint_dir(spark).rstrip('/')}/streams/{name}"


def _tag(base_dir: str) -> str:
    """Short stable tag of an input folder: each input gets its own tables and progress."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def _run_twice(spark: SparkSession, start, *written: str) -> None:
    """Run a stream to the end of its input twice (the second run resumes and finds nothing new)."""
    for _ in range(2):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    catalog.refresh(spark, *written)


def stream_drop_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered files into a raw table exactly once; returns its rows."""
    ns = layer_tables(spark, CURATED).bronze.split(".")[0]
    table = f"{ns}.flights_stream_{_tag(base_dir)}"
    source = tables.stream_path(base_dir, "flight_drops")
    ck = _checkpoint(spark, f"drop_ingest_{_tag(base_dir)}")
    _run_twice(spark, lambda: SD.start_drop_ingest(spark, source, table, ck), table)
    return spark.table(table).drop("ingest_batch")


def stream_route_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-route flights, cancellations, arrivals and mean arrival delay from the delivered-file stream."""
    ns = layer_tables(spark, CURATED).gold.split(".")[0]
    table = f"{ns}.route_stream_partials_{_tag(base_dir)}"
    source = tables.stream_path(base_dir, "flight_drops")
    ck = _checkpoint(spark, f"route_stats_{_tag(base_dir)}")
    _run_twice(spark, lambda: SD.start_route_stats(spark, source, table, ck), table)
    return SD.route_totals(spark.table(table))


def _revision_schema(spark: SparkSession, base_dir: str):
    return tables.flight_revisions(spark, base_dir).schema


def stream_revision_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct corrections per hour and status from the feed read as a stream."""
    ns = layer_tables(spark, CURATED).silver.split(".")[0]
    table = f"{ns}.revision_counts_hourly_{_tag(base_dir)}"
    source = tables.stream_path(base_dir, "flight_revisions")
    ck = _checkpoint(spark, f"revision_counts_{_tag(base_dir)}")
    schema = _revision_schema(spark, base_dir)
    _run_twice(spark, lambda: SR.start_hourly_counts(spark, source, schema, table, ck), table)
    return spark.table(table)


def stream_revisions_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight's latest correction, kept current from the feed read as a stream."""
    ns = layer_tables(spark, CURATED).silver.split(".")[0]
    table = f"{ns}.revisions_latest_{_tag(base_dir)}"
    source = tables.stream_path(base_dir, "flight_revisions")
    ck = _checkpoint(spark, f"revisions_latest_{_tag(base_dir)}")
    schema = _revision_schema(spark, base_dir)
    _run_twice(spark, lambda: SR.start_latest_revisions(spark, source, schema, table, ck), table)
    return spark.table(table).drop("delay_causes")


def stream_gold_after_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated route statistics kept current while corrections stream in."""
    t = layer_tables(spark, CURATED)
    ns_s = t.silver.split(".")[0]
    silver_table, latest_table, gold_table = (f"{ns_s}.flights_for_revisions", f"{ns_s}.revisions_latest_state",
                                              f"{t.gold}_revised")
    catalog.replace_table(silver(tables.flights(spark, base_dir), CURATED), silver_table)
    for table in (latest_table, gold_table):
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    source = tables.stream_path(base_dir, "flight_revisions")
    # The state tables are rebuilt above, so the stream starts from fresh progress too.
    ck = _checkpoint(spark, f"gold_revisions_{_tag(base_dir)}_{uuid.uuid4().hex[:8]}")
    schema = _revision_schema(spark, base_dir)
    _run_twice(spark, lambda: SR.start_gold_maintenance(spark, source, schema, silver_table, latest_table,
                                                       gold_table, ck), latest_table, gold_table)
    return spark.table(gold_table).select(*GOLD_COLUMNS)


def stream_cancellation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for airports where cancellations pile up, kept current from the corrections feed."""
    ns = layer_tables(spark, CURATED).gold.split(".")[0]
    messages, alerts = (f"{ns}.cancellation_{kind}_{_tag(base_dir)}" for kind in ("messages", "alerts"))
    source = tables.stream_path(base_dir, "flight_revisions")
    ck = _checkpoint(spark, f"cancellation_alerts_{_tag(base_dir)}")
    schema = _revision_schema(spark, base_dir)
    _run_twice(spark, lambda: start_cancellation_alerts(spark, source, schema, messages, alerts, ck), messages, alerts)
    return spark.table(alerts).select("origin", "opened_at", "closed_at", "flights")


CANCELLATION_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT origin, received_at, concat_ws('|', fl_date, upper(trim(airline_code)), fl_number, dest) AS flight
           FROM flight_revisions WHERE status = 'cancelled'),
g AS (SELECT *, received_at - lag(received_at) OVER (PARTITION BY origin ORDER BY received_at, flight) > INTERVAL 24 HOURS AS gap FROM m),
r AS (SELECT *, COUNT(*) FILTER (WHERE gap) OVER (PARTITION BY origin ORDER BY received_at, flight) AS run FROM g),
f AS (SELECT origin, run, flight, MIN(received_at) AS seen, MAX(received_at) AS last FROM r GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY origin, run ORDER BY seen, flight) AS place FROM f)
SELECT origin, MAX(seen) FILTER (WHERE place = 2) AS opened_at, MAX(last) + INTERVAL 24 HOURS AS closed_at, COUNT(*) AS flights
FROM n GROUP BY origin, run HAVING COUNT(*) >= 2"""
