"""Layer jobs as queries over an input folder: each writes its layer table and returns it.

The layer tables live in the session catalog. Their namespaces are created under a
folder of the session's warehouse named after the Spark application, so separate
applications never collide on a stale table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.cleaning import dedup, nullify_tokens, silver
from contrail.operators.lineage import cut
from contrail.operators.register_names import with_register_names
from contrail.operators.repair import not_among, repaired_rows
from contrail.operators.route_stats import curated_gold, direct_gold, route_counts
from contrail.plans import layers, plain_sql
from contrail.schema import CURATED, DIRECT, RAW_COLUMNS, Profile
from contrail.sources import catalog, csv_files, jdbc, tables


def workspace_root(spark: SparkSession) -> str:
    """Folder for this application's layer namespaces, inside the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/contrail-{spark.sparkContext.applicationId}"


def layer_tables(spark: SparkSession, profile: Profile) -> layers.LayerTables:
    return layers.prepare_namespaces(spark, profile, workspace_root(spark))


def silver_curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated cleaned layer from the raw flight rows, stored by drop-and-recreate."""
    t = layer_tables(spark, CURATED)
    layers.load_silver(tables.flights(spark, base_dir), CURATED, t.silver)
    return spark.table(t.silver)


def silver_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct cleaned layer from the raw flight rows, stored by truncate-and-insert."""
    t = layer_tables(spark, DIRECT)
    layers.load_silver(tables.flights(spark, base_dir), DIRECT, t.silver)
    return spark.table(t.silver)


def gold_curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated route statistics, read from the stored curated silver table."""
    t = layer_tables(spark, CURATED)
    layers.load_silver(tables.flights(spark, base_dir), CURATED, t.silver)
    layers.load_gold(spark.table(t.silver), CURATED, t.gold)
    return spark.table(t.gold)


def gold_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct route statistics straight from the raw flight rows."""
    t = layer_tables(spark, DIRECT)
    layers.load_gold(tables.flights(spark, base_dir), DIRECT, t.gold)
    return spark.table(t.gold)


def refresh_layers_curated(spark: SparkSession, base_dir: str, layer_names=None) -> DataFrame:
    """Rebuild the curated layers (default all) from the raw rows; returns the gold table."""
    t = layer_tables(spark, CURATED)
    layers.refresh(spark, tables.flights(spark, base_dir), CURATED, layer_names, tables=t)
    return spark.table(t.gold)


def refresh_layers_direct(spark: SparkSession, base_dir: str, layer_names=None) -> DataFrame:
    """Rebuild the direct layers (default all), each from the raw rows; returns the gold table."""
    t = layer_tables(spark, DIRECT)
    layers.refresh(spark, tables.flights(spark, base_dir), DIRECT, layer_names, tables=t)
    return spark.table(t.gold)


def refresh_from_csv(spark: SparkSession, path: str, profile: Profile = DIRECT, layer_names=None,
                     min_rows: int = 10) -> layers.RefreshReport:
    """Rebuild ``profile``'s layers (default all) from one raw CSV file with a header.

    An unknown layer name or a missing file is rejected before any layer changes. Spark reads
    the file in splits, so its size does not matter; the report tells the records read.
    """
    chosen = layers.validate_layers(layer_names)
    raw = csv_files.read_csv_text(spark, path)
    return layers.refresh(spark, raw, profile, chosen, tables=layer_tables(spark, profile), min_rows=min_rows)


def conformed_route_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated route statistics with airline and city names taken from the registers.

    Renamed airlines and respelled cities then no longer split a route. Stores the conformed
    flights, the flights set aside because a code is missing or in no register, and the
    statistics, each beside the curated layer's table.
    """
    t = layer_tables(spark, CURATED)
    cleaned = silver(tables.flights(spark, base_dir), CURATED)
    named = cut(with_register_names(cleaned, tables.carriers(spark, base_dir), tables.airports(spark, base_dir)))
    catalog.replace_table(named.where("size(unknown) > 0"), f"{t.silver}_unknown_codes")
    catalog.replace_table(named.where("size(unknown) = 0").drop("unknown").distinct(), f"{t.silver}_conformed")
    catalog.replace_table(curated_gold(spark.table(f"{t.silver}_conformed")), f"{t.gold}_conformed")
    return spark.table(f"{t.gold}_conformed")


CONFORMED_ROUTE_STATS_SQL = f"""
WITH {plain_sql.SILVER_CURATED_CTE.replace("silver AS (", "cleaned AS (", 1)},
names AS (SELECT DISTINCT ON (airline_code) airline_code, airline_name FROM carriers
          ORDER BY airline_code, valid_to DESC NULLS FIRST, valid_from DESC NULLS LAST, airline_name DESC),
cities AS (SELECT airport_code, MAX(city_name) AS city_name FROM airports GROUP BY airport_code),
silver AS (SELECT DISTINCT c.* REPLACE (n.airline_name AS airline, o.city_name AS origin_city, d.city_name AS dest_city)
           FROM cleaned c JOIN names n ON n.airline_code = c.airline_code
           JOIN cities o ON o.airport_code = c.origin JOIN cities d ON d.airport_code = c.dest),
{plain_sql.GOLD_CURATED_CTE.format(min_rows=10)} SELECT * FROM gold"""


def flight_row_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights that the cleaned layer lacks only for a missing airline or airport that other fields tell.

    Stores the cleaned layer with them included beside the curated one and returns the recovered rows.
    """
    t = layer_tables(spark, CURATED)
    raw = tables.flights(spark, base_dir)
    catalog.replace_table(silver(raw, CURATED), f"{t.silver}_repaired")
    # A recovered copy of a known flight is none.
    recovered = cut(not_among(cut(silver(repaired_rows(raw), CURATED)), spark.table(f"{t.silver}_repaired")))
    catalog.append_rows(recovered, f"{t.silver}_repaired")
    return recovered


_CURATED_ROWS = plain_sql.SILVER_CURATED_CTE
FLIGHT_ROW_REPAIR_SQL = f"""
WITH ends AS (SELECT ORIGIN_CITY AS city, ORIGIN AS code FROM flights UNION ALL SELECT DEST_CITY, DEST FROM flights),
codes AS (SELECT city, MIN(code) AS code FROM ends WHERE city IS NOT NULL GROUP BY city HAVING COUNT(DISTINCT code) = 1),
filled AS (SELECT f.* REPLACE (
    COALESCE(AIRLINE, NULLIF(regexp_extract(AIRLINE_DOT, '^(.*): ', 1, 's'), '')) AS AIRLINE,
    COALESCE(ORIGIN, o.code) AS ORIGIN, COALESCE(DEST, d.code) AS DEST)
  FROM flights f LEFT JOIN codes o ON o.city = f.ORIGIN_CITY LEFT JOIN codes d ON d.city = f.DEST_CITY),
{_CURATED_ROWS.replace("silver AS (", "known AS (", 1)},
{_CURATED_ROWS.replace("silver AS (", "repaired AS (", 1).replace("FROM flights", "FROM filled")}
SELECT * FROM repaired EXCEPT SELECT * FROM known"""


def dedup_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw row once, compared exactly over all 32 text columns."""
    return dedup(tables.flights(spark, base_dir).select(*RAW_COLUMNS))


def nullify_na_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with every missing-value token cell turned into NULL."""
    return nullify_tokens(tables.flights(spark, base_dir).select(*RAW_COLUMNS))


def route_flight_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flights per airline and directed route, no minimum."""
    return route_counts(tables.flights(spark, base_dir))


def gold_database_export(spark: SparkSession, base_dir: str, url: str, table: str = "gold.airline_route_stats",
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Direct route statistics written to a database table, kept across reruns; returns its rows.

    Creates the target schema if absent, then truncates and inserts (the table is created
    on the first run), so indexes and column definitions added by others survive.
    """
    props = dict(properties or {})
    t = layer_tables(spark, DIRECT)
    if "." in table:
        jdbc.ensure_schema(spark, url, table.split(".")[0], props)
    gold = direct_gold(tables.flights(spark, base_dir))
    jdbc.write_keep_definition(gold, url, table, props, staging_table=f"{t.gold}_export")
    return jdbc.read(spark, url, table, props, split_by="first_flight_date")
