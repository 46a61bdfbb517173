"""Jobs and reports over the corrections feed (``flight_revisions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import lineage
from contrail.operators import revisions as R
from contrail.operators.cleaning import silver
from contrail.operators.route_stats import GOLD_COLUMNS, curated_gold
from contrail.plans import gold_store, plain_sql
from contrail.plans.jobs import layer_tables
from contrail.schema import CURATED, FLIGHT_KEY
from contrail.sources import catalog, tables


def revisions_latest_per_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight's latest revision and how many distinct messages it has."""
    return R.latest_per_flight(tables.flight_revisions(spark, base_dir))


REVISIONS_LATEST_PER_FLIGHT_SQL = """
WITH m AS (SELECT DISTINCT ON (revision_id) * REPLACE (upper(trim(airline_code)) AS airline_code)
           FROM flight_revisions ORDER BY revision_id),
r AS (SELECT *, row_number() OVER (PARTITION BY fl_date, airline_code, fl_number, origin, dest
                                   ORDER BY received_at DESC, revision_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY fl_date, airline_code, fl_number, origin, dest) AS revisions
      FROM m)
SELECT fl_date, airline_code, fl_number, origin, dest, revision_id, received_at, status, dep_delay, arr_delay,
  cancellation_code, revisions FROM r WHERE rn = 1"""


def _silver_and_latest(spark: SparkSession, base_dir: str):
    s = silver(tables.flights(spark, base_dir), CURATED)
    latest = R.latest_per_flight(tables.flight_revisions(spark, base_dir), with_causes=True)
    return s, latest


def revisions_upsert_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned flights with the latest corrections merged in by flight key.

    The merge runs on a stored copy of the cleaned layer, ``<silver>_revised``; corrections
    that match no flight are written to ``<silver>_unmatched``.
    """
    s, latest = _silver_and_latest(spark, base_dir)
    table = layer_tables(spark, CURATED).silver
    catalog.replace_table(s, f"{table}_revised")
    merge_revisions(spark, f"{table}_revised", lineage.cut(latest), f"{table}_unmatched")
    return spark.table(f"{table}_revised")


def merge_revisions(spark: SparkSession, silver_table: str, latest: DataFrame,
                    unmatched_table: str) -> dict[str, int]:
    """Merge ``latest`` into the stored silver table and set unmatched revisions aside.

    The merged rows are staged before the silver table changes; applying the same
    feed again gives the same table, since each matched row takes the same values.
    """
    current = spark.table(silver_table)
    merged = R.upsert_silver(current, latest)
    rows = catalog.overwrite_rows(merged, silver_table)
    side = catalog.replace_table(R.unmatched(latest, spark.table(silver_table)), unmatched_table)
    return {"silver_rows": rows, "unmatched": side}


def gold_after_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route statistics after the corrections are merged; only buckets with touched groups are rewritten."""
    s, latest = _silver_and_latest(spark, base_dir)
    t = layer_tables(spark, CURATED)
    table, silver_table = f"{t.gold}_after_revisions", f"{t.silver}_for_revisions"
    # The cleaned rows are stored once and read by the initial gold and by the refresh.
    catalog.replace_table(s, silver_table)
    stored = spark.table(silver_table)
    gold_store.store(curated_gold(stored), table)
    gold_store.refresh_touched(spark, table, stored, lineage.cut(latest))
    return spark.table(table).select(*GOLD_COLUMNS)


def revision_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections naming a flight found nowhere in the raw flight rows."""
    keys = R.keyed_flights(tables.flights(spark, base_dir)).select(*FLIGHT_KEY)
    return R.orphans(tables.flight_revisions(spark, base_dir), keys.distinct())


def revision_status_flips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights reported cancelled and then reinstated."""
    return R.status_flips(tables.flight_revisions(spark, base_dir))


def revision_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late corrections arrive after the flight date, per source."""
    return R.arrival_lag(tables.flight_revisions(spark, base_dir))


REVISION_ARRIVAL_LAG_SQL = """
WITH m AS (SELECT DISTINCT ON (revision_id) revision_id, source,
             epoch(received_at) - epoch(CAST(fl_date AS TIMESTAMP)) AS lag_s
           FROM flight_revisions ORDER BY revision_id)
SELECT source, CASE WHEN lag_s < 86400 THEN 'under_1d' WHEN lag_s < 30 * 86400 THEN '1d_to_30d'
  ELSE 'over_30d' END AS bucket, COUNT(DISTINCT revision_id) AS revisions, MAX(lag_s / 3600.0) AS max_lag_hours
FROM m GROUP BY 1, 2"""


_LATEST_CTE = """
m AS (SELECT DISTINCT ON (revision_id) * REPLACE (upper(trim(airline_code)) AS airline_code)
      FROM flight_revisions ORDER BY revision_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fl_date, airline_code, fl_number, origin, dest
                                                       ORDER BY received_at DESC, revision_id DESC) AS rn FROM m)
           WHERE rn = 1)"""

_UPSERT_BODY = """
SELECT s.fl_date, s.airline, s.airline_code, s.fl_number, s.origin, s.origin_city, s.dest, s.dest_city,
  s.crs_dep_time, s.dep_time,
  CASE WHEN l.revision_id IS NULL THEN s.dep_delay ELSE CAST(l.dep_delay AS DECIMAL(18,6)) END AS dep_delay,
  s.crs_arr_time, s.arr_time,
  CASE WHEN l.revision_id IS NULL THEN s.arr_delay ELSE CAST(l.arr_delay AS DECIMAL(18,6)) END AS arr_delay,
  s.distance, s.crs_elapsed_time, s.elapsed_time, s.air_time,
  CASE WHEN l.revision_id IS NULL THEN s.delay_due_carrier ELSE CAST(l.delay_causes.carrier AS DECIMAL(18,6)) END
    AS delay_due_carrier,
  CASE WHEN l.revision_id IS NULL THEN s.delay_due_weather ELSE CAST(l.delay_causes.weather AS DECIMAL(18,6)) END
    AS delay_due_weather,
  CASE WHEN l.revision_id IS NULL THEN s.delay_due_nas ELSE CAST(l.delay_causes.nas AS DECIMAL(18,6)) END
    AS delay_due_nas,
  CASE WHEN l.revision_id IS NULL THEN s.delay_due_security ELSE CAST(l.delay_causes.security AS DECIMAL(18,6)) END
    AS delay_due_security,
  CASE WHEN l.revision_id IS NULL THEN s.delay_due_late_aircraft
       ELSE CAST(l.delay_causes.late_aircraft AS DECIMAL(18,6)) END AS delay_due_late_aircraft,
  CASE WHEN l.revision_id IS NULL THEN s.cancelled WHEN l.status = 'cancelled' THEN 1 ELSE 0 END AS cancelled,
  CASE WHEN l.revision_id IS NULL THEN s.cancellation_code ELSE l.cancellation_code END AS cancellation_code,
  CASE WHEN l.revision_id IS NULL THEN s.diverted WHEN l.status = 'diverted' THEN 1 ELSE 0 END AS diverted
FROM silver s LEFT JOIN latest l ON s.fl_date = l.fl_date AND upper(trim(s.airline_code)) = l.airline_code
  AND s.fl_number = l.fl_number AND s.origin = l.origin AND s.dest = l.dest"""

REVISIONS_UPSERT_SILVER_SQL = plain_sql.with_silver(f"WITH {_LATEST_CTE} {_UPSERT_BODY}")

GOLD_AFTER_REVISIONS_SQL = (
    f"WITH {plain_sql.SILVER_CURATED_CTE.replace('silver AS (', 'silver_raw AS (', 1)}, {_LATEST_CTE}, "
    f"silver AS ({_UPSERT_BODY.replace('FROM silver s', 'FROM silver_raw s')}), "
    f"{plain_sql.GOLD_CURATED_CTE.format(min_rows=10)} SELECT * FROM gold")

REVISION_ORPHANS_SQL = """
WITH m AS (SELECT DISTINCT ON (revision_id) * REPLACE (upper(trim(airline_code)) AS airline_code)
           FROM flight_revisions ORDER BY revision_id),
k AS (SELECT DISTINCT CAST(FL_DATE AS DATE) AS fl_date, upper(trim(AIRLINE_CODE)) AS airline_code,
        TRY_CAST(FL_NUMBER AS INTEGER) AS fl_number, ORIGIN AS origin, DEST AS dest
      FROM flights WHERE regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(FL_DATE AS DATE) IS NOT NULL AND AIRLINE_CODE IS NOT NULL
        AND TRY_CAST(FL_NUMBER AS INTEGER) IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL)
SELECT revision_id, received_at, fl_date, airline_code, fl_number, origin, dest FROM m
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.fl_date = m.fl_date AND k.airline_code = m.airline_code
  AND k.fl_number = m.fl_number AND k.origin = m.origin AND k.dest = m.dest)"""

REVISION_STATUS_FLIPS_SQL = """
WITH m AS (SELECT DISTINCT ON (revision_id) * REPLACE (upper(trim(airline_code)) AS airline_code)
           FROM flight_revisions ORDER BY revision_id),
c AS (SELECT *, lead(status) OVER w AS next_status, lead(received_at) OVER w AS next_at
      FROM m WHERE status IN ('cancelled', 'reinstated')
      WINDOW w AS (PARTITION BY fl_date, airline_code, fl_number, origin, dest ORDER BY received_at, revision_id)),
f AS (SELECT * FROM c WHERE status = 'cancelled' AND next_status = 'reinstated')
SELECT fl_date, airline_code, fl_number, origin, dest, arg_min(received_at, (received_at, revision_id)) AS cancelled_at,
  arg_min(next_at, (received_at, revision_id)) AS reinstated_at, COUNT(*) AS flips
FROM f GROUP BY fl_date, airline_code, fl_number, origin, dest"""


def flight_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated history of each flight's reported state, merged into the stored history.

    Returns the history of this folder's corrections; the stored one, ``flight_state_history``
    beside the curated cleaned layer, also keeps what earlier feeds reported.
    """
    feed = tables.flight_revisions(spark, base_dir)
    namespace = layer_tables(spark, CURATED).silver.split(".")[0]
    merge_state_history(spark, feed, f"{namespace}.flight_state_messages", f"{namespace}.flight_state_history")
    return R.state_history(feed)


def merge_state_history(spark: SparkSession, feed: DataFrame, message_table: str, history_table: str) -> int:
    """Merge the messages of ``feed`` into the stored history; returns its number of periods.

    The messages themselves are kept, since a late one can split a period that several equal
    reports had formed. Only unseen messages are appended, so applying a feed again changes
    nothing, and a run cut short is completed by the next one.
    """
    new = feed.select("revision_id", "received_at", *FLIGHT_KEY, *R.STATE_FIELDS).dropDuplicates(["revision_id"])
    if catalog.table_exists(spark, message_table):
        known = spark.table(message_table).select(F.col("revision_id").alias("_known"))
        catalog.append_rows(lineage.cut(new.join(known, F.col("revision_id").eqNullSafe(F.col("_known")), "left_anti")), message_table)
    else:
        catalog.replace_table(new, message_table)
    return catalog.replace_table(R.state_history(spark.table(message_table)), history_table)


FLIGHT_STATE_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT ON (revision_id) * REPLACE (upper(trim(airline_code)) AS airline_code)
           FROM flight_revisions ORDER BY revision_id),
r AS (SELECT DISTINCT ON (fl_date, airline_code, fl_number, origin, dest, received_at) *,
        {'s': status, 'd': dep_delay, 'a': arr_delay, 'c': cancellation_code} AS state
      FROM m ORDER BY fl_date, airline_code, fl_number, origin, dest, received_at, revision_id DESC),
c AS (SELECT *, row_number() OVER w > 1 AND lag(state) OVER w IS NOT DISTINCT FROM state AS same
      FROM r WINDOW w AS (PARTITION BY fl_date, airline_code, fl_number, origin, dest ORDER BY received_at)),
p AS (SELECT *, lead(received_at) OVER (PARTITION BY fl_date, airline_code, fl_number, origin, dest
                                        ORDER BY received_at) AS valid_to FROM c WHERE NOT same)
SELECT fl_date, airline_code, fl_number, origin, dest, status, dep_delay, arr_delay, cancellation_code,
  received_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM p"""
