"""Reports over the raw flight rows: audits, conformance checks and route volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import convert
from contrail.operators import audits
from contrail.operators import aggregates as A
from contrail.operators.cleaning import all_present, dedup, silver
from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut
from contrail.operators.route_stats import RAW_ROUTE_KEYS
from contrail.operators.similar_text import similar_pairs
from contrail.plans.jobs import layer_tables
from contrail.schema import CURATED, MEASURE_COLUMNS, NA_TOKENS, RAW_COLUMNS, ROUTE_KEYS
from contrail.sources import catalog, tables




def audit_nan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure column, raw rows holding the text NaN and rows holding NULL."""
    return audits.token_and_null_counts(tables.flights(spark, base_dir), MEASURE_COLUMNS, "NaN")


AUDIT_NAN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} = 'NaN') AS nan_rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM flights" for c in MEASURE_COLUMNS)


def na_token_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column, how often each missing-value spelling and NULL occur."""
    return audits.token_census(tables.flights(spark, base_dir), RAW_COLUMNS, NA_TOKENS)


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
NA_TOKEN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, COUNT(*) AS cells FROM flights "
    f"WHERE {c} IS NULL OR {c} IN ({_TOKENS_SQL}) GROUP BY {c}" for c in RAW_COLUMNS)


def silver_reject_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows the cleaned layer drops, counted under the first rule each fails."""
    raw = tables.flights(spark, base_dir)
    reason = audits.first_failed_rule([
        ("missing_fl_date", F.col("FL_DATE").isNull()),
        ("missing_airline", F.col("AIRLINE").isNull()),
        ("missing_origin", F.col("ORIGIN").isNull()),
        ("missing_dest", F.col("DEST").isNull()),
        ("bad_date_shape", ~F.col("FL_DATE").rlike(convert.STRICT_DATE_SHAPE)),
    ])
    return (raw.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


SILVER_REJECT_REASONS_SQL = """
SELECT reason, COUNT(*) AS rows FROM (
  SELECT CASE WHEN FL_DATE IS NULL THEN 'missing_fl_date' WHEN AIRLINE IS NULL THEN 'missing_airline'
    WHEN ORIGIN IS NULL THEN 'missing_origin' WHEN DEST IS NULL THEN 'missing_dest'
    WHEN NOT regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date_shape' END AS reason
  FROM flights) WHERE reason IS NOT NULL GROUP BY reason"""


def date_shape_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flight dates by form: null, strict, lenient or invalid, with distinct texts."""
    raw = tables.flights(spark, base_dir)
    return raw.groupBy(audits.date_shape(F.col("FL_DATE")).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("FL_DATE").alias("distinct_values"))


def legacy_date_parse_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw date text with the date the lenient legacy reading gives it.

    The legacy reading takes the leading year-month-day (numbers of any length, anything
    after ignored) and rejects impossible dates; the strict reading needs
    exactly yyyy-mm-dd. ``agrees`` tells whether the two readings give the same date,
    which is where the two profiles can count a row differently.
    """
    raw = tables.flights(spark, base_dir)
    texts = raw.groupBy(F.col("FL_DATE").alias("fl_date_text")).agg(F.count(F.lit(1)).alias("rows"))
    lenient = convert.legacy_date(F.col("fl_date_text"))
    strict = convert.real_date(F.col("fl_date_text"))
    return texts.select("fl_date_text", "rows", lenient.alias("lenient_date"), strict.alias("strict_date"),
                        lenient.eqNullSafe(strict).alias("agrees"))


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts through each cleaning stage of both profiles, as one row.

    Three passes instead of one per count: the raw rows grouped by the six route keys
    give the raw, required and shaped counts and the direct gold groups; the distinct
    raw rows give their count and the direct silver rows; the curated silver rows grouped
    by route give the silver count, the route groups and the curated gold groups. Each
    pass is a scalar subquery placed into the one output row.
    """
    raw = tables.flights(spark, base_dir)
    required = all_present()
    shaped = required & F.col("FL_DATE").rlike(convert.STRICT_DATE_SHAPE)
    by_route = raw.groupBy(*RAW_ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), A.count_if(required).alias("n_req"), A.count_if(shaped).alias("n_shaped"))
    distinct_raw = dedup(raw.select(*RAW_COLUMNS))
    cur_groups = silver(raw, CURATED).groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count("arr_delay").alias("arrivals"))

    def one(df, expr):
        return df.select(expr).scalar()

    return spark.range(1).select(
        one(by_route, F.sum("n")).alias("raw_rows"),
        one(by_route, F.sum("n_req")).alias("required_rows"),
        one(by_route, F.sum("n_shaped")).alias("shaped_rows"),
        one(distinct_raw, F.count(F.lit(1))).alias("distinct_raw_rows"),
        one(distinct_raw, A.count_if(shaped)).alias("silver_direct_rows"),
        one(cur_groups, F.sum("n")).alias("silver_curated_rows"),
        one(cur_groups, F.count(F.lit(1))).alias("curated_groups"),
        one(by_route, A.count_if(F.col("n_req") >= 10)).alias("gold_direct_rows"),
        one(cur_groups, A.count_if((F.col("n") >= 10) & (F.col("arrivals") > 0))).alias("gold_curated_rows"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in LAYER_COUNT_COLUMNS])


LAYER_COUNT_COLUMNS = ("raw_rows", "required_rows", "shaped_rows", "distinct_raw_rows", "silver_direct_rows",
                       "silver_curated_rows", "curated_groups", "gold_direct_rows", "gold_curated_rows")


def carrier_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airline code's names as a dated dimension: first and last seen, version, current flag.

    The history is also merged into the stored carrier dimension, ``carrier_names``.
    """
    raw = tables.flights(spark, base_dir)
    d = convert.real_date(F.col("FL_DATE"))
    kept = raw.where(F.col("AIRLINE_CODE").isNotNull() & F.col("AIRLINE").isNotNull()).select(
        "AIRLINE_CODE", "AIRLINE", d.alias("d")).where(F.col("d").isNotNull())
    names = kept.groupBy(F.col("AIRLINE_CODE").alias("airline_code"), F.col("AIRLINE").alias("airline_name")).agg(
        F.min("d").alias("first_seen"), F.max("d").alias("last_seen"), F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("airline_code").orderBy("first_seen", "airline_name")
    versioned = names.withColumn("version", F.row_number().over(w).cast("int"))
    latest = F.max("version").over(Window.partitionBy("airline_code"))
    history = cut(versioned.withColumn("is_current", F.col("version") == latest))
    merge_carrier_dimension(history, f"{layer_tables(spark, CURATED).silver.split('.')[0]}.carrier_names")
    return history


def airline_name_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw (code, name) pairs with rows not matching the carrier register valid on the flight date.

    Raw rows are first reduced to distinct (code, name, date) with counts, so the
    register join moves one row per pair and day instead of one per flight. The register
    is broadcast while it is small.
    """
    raw = tables.flights(spark, base_dir)
    d = convert.real_date(F.col("FL_DATE"))
    daily = (raw.select("AIRLINE_CODE", "AIRLINE", d.alias("d")).where(F.col("d").isNotNull())
             .groupBy("AIRLINE_CODE", "AIRLINE", "d").agg(F.count(F.lit(1)).alias("n")))
    reg = tables.carriers(spark, base_dir).select("airline_code", "airline_name", "valid_from", "valid_to")
    match = ((daily.AIRLINE_CODE == reg.airline_code) & (daily.AIRLINE == reg.airline_name)
             & (reg.valid_from.isNull() | (reg.valid_from <= daily.d))
             & (reg.valid_to.isNull() | (daily.d <= reg.valid_to)))
    bad = daily.join(broadcast_if_small(reg), match, "left_anti")
    return bad.groupBy(F.col("AIRLINE_CODE").alias("airline_code"), F.col("AIRLINE").alias("airline")).agg(
        F.sum("n").alias("rows"), F.min("d").alias("first_date"), F.max("d").alias("last_date"))


AIRLINE_NAME_CONFORMANCE_SQL = """
WITH f AS (SELECT AIRLINE_CODE, AIRLINE, CAST(FL_DATE AS DATE) AS d FROM flights
           WHERE regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FL_DATE AS DATE) IS NOT NULL)
SELECT AIRLINE_CODE AS airline_code, AIRLINE AS airline, COUNT(*) AS rows, MIN(d) AS first_date, MAX(d) AS last_date
FROM f WHERE NOT EXISTS (SELECT 1 FROM carriers c WHERE c.airline_code = f.AIRLINE_CODE
  AND c.airline_name = f.AIRLINE AND (c.valid_from IS NULL OR c.valid_from <= f.d)
  AND (c.valid_to IS NULL OR f.d <= c.valid_to))
GROUP BY 1, 2"""


def airport_city_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport (code, city text) pairs in raw rows that differ from the airport register.

    A code that the register lacks never conforms, also where the row has no city.
    """
    raw = tables.flights(spark, base_dir)
    ends = raw.select(F.explode(F.array(
        F.struct(F.col("ORIGIN").alias("airport_code"), F.col("ORIGIN_CITY").alias("city_text")),
        F.struct(F.col("DEST").alias("airport_code"), F.col("DEST_CITY").alias("city_text")))).alias("p"))
    pairs = (ends.select("p.airport_code", "p.city_text").where(F.col("airport_code").isNotNull())
             .groupBy("airport_code", "city_text").agg(F.count(F.lit(1)).alias("rows")))
    reg = tables.airports(spark, base_dir).select("airport_code", F.col("city_name").alias("registered_city"))
    joined = pairs.join(reg, "airport_code", "left")
    conforms = F.coalesce(F.col("city_text") == F.col("registered_city"), F.lit(False))
    return joined.where(~conforms).select(
        "airport_code", "city_text", "rows", "registered_city")


AIRPORT_CITY_CONFORMANCE_SQL = """
WITH p AS (SELECT ORIGIN AS airport_code, ORIGIN_CITY AS city_text FROM flights WHERE ORIGIN IS NOT NULL
           UNION ALL SELECT DEST, DEST_CITY FROM flights WHERE DEST IS NOT NULL)
SELECT p.airport_code, p.city_text, COUNT(*) AS rows, a.city_name AS registered_city
FROM p LEFT JOIN airports a ON a.airport_code = p.airport_code
WHERE a.city_name IS DISTINCT FROM p.city_text OR a.airport_code IS NULL
GROUP BY p.airport_code, p.city_text, a.city_name"""


def route_volume_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Directed airport pairs carrying at least ``share`` of all raw flights (ORIGIN, DEST present).

    One pass over the rows: each task reduces its rows to one count per pair before the
    exchange, so a hot pair costs one row per task. The total is the sum of the stored pair
    counts. Counts are exact, within any sketch bound.
    """
    raw = tables.flights(spark, base_dir)
    kept = raw.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
    pairs = cut(kept.groupBy(F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest")).agg(
        F.count(F.lit(1)).alias("approx_flights")))
    total = pairs.select(F.coalesce(F.sum("approx_flights"), F.lit(0))).scalar()
    return pairs.where(F.col("approx_flights") >= F.lit(share) * total).select(
        "origin", "dest", "approx_flights", total.alias("total_rows"))


ROUTE_VOLUME_HEAVY_HITTERS_SQL = """
WITH k AS (SELECT ORIGIN, DEST FROM flights WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL),
     n AS (SELECT COUNT(*) AS total_rows FROM k)
SELECT ORIGIN AS origin, DEST AS dest, COUNT(*) AS approx_flights, (SELECT total_rows FROM n) AS total_rows
FROM k GROUP BY 1, 2 HAVING COUNT(*) >= 0.01 * (SELECT total_rows FROM n)"""


def merge_carrier_dimension(history: DataFrame, table: str) -> int:
    """Merge a name history (``carrier_name_history`` rows) into a stored carrier dimension.

    The dimension has one row per (airline_code, airline_name) with valid_from, valid_to
    and is_current. A version is closed (valid_to set to the day before the next
    version's first day) once a later name appears for its code; stored versions that the
    history no longer shows are kept as they were. Rerunning with the same history
    changes nothing. Returns the dimension's row count.
    """
    spark = history.sparkSession
    w = Window.partitionBy("airline_code").orderBy("valid_from", "airline_name")
    incoming = history.select("airline_code", "airline_name", F.col("first_seen").alias("valid_from"))
    if catalog.table_exists(spark, table):
        stored = spark.table(table).select("airline_code", "airline_name", "valid_from")
        kept = stored.join(incoming, ["airline_code", "airline_name"], "left_anti")
        incoming = incoming.unionByName(kept)
    nxt = F.lead("valid_from").over(w)
    dim = incoming.select("airline_code", "airline_name", "valid_from",
                          F.date_sub(nxt, 1).alias("valid_to"), nxt.isNull().alias("is_current"))
    return catalog.replace_table(dim, table)


CARRIER_NAME_HISTORY_SQL = """
WITH f AS (SELECT AIRLINE_CODE AS airline_code, AIRLINE AS airline_name, CAST(FL_DATE AS DATE) AS d FROM flights
           WHERE AIRLINE_CODE IS NOT NULL AND AIRLINE IS NOT NULL
             AND regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FL_DATE AS DATE) IS NOT NULL),
n AS (SELECT airline_code, airline_name, MIN(d) AS first_seen, MAX(d) AS last_seen, COUNT(*) AS rows
      FROM f GROUP BY 1, 2),
v AS (SELECT *, CAST(row_number() OVER (PARTITION BY airline_code ORDER BY first_seen, airline_name) AS INTEGER)
        AS version FROM n)
SELECT *, version = MAX(version) OVER (PARTITION BY airline_code) AS is_current FROM v"""


def city_name_suggestions(spark: SparkSession, base_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Registered city names that resemble the unregistered spellings in the raw rows."""
    cities = tables.flights(spark, base_dir).select(F.explode(F.array("ORIGIN_CITY", "DEST_CITY")).alias("city")).where("city IS NOT NULL").distinct()
    names = tables.airports(spark, base_dir).select("city_name").where("city_name IS NOT NULL").distinct()
    unknown = cities.join(names, cities["city"] == names["city_name"], "left_anti")
    return similar_pairs(unknown, names, min_similarity).toDF("city_text", "suggested_name", "similarity")


CITY_NAME_SUGGESTIONS_SQL = """
WITH t AS (SELECT DISTINCT unnest([ORIGIN_CITY, DEST_CITY]) AS x FROM flights),
u AS (SELECT x FROM t WHERE x IS NOT NULL AND x NOT IN (SELECT city_name FROM airports WHERE city_name IS NOT NULL)),
n AS (SELECT DISTINCT city_name AS x FROM airports WHERE city_name IS NOT NULL),
p AS (SELECT 'u' AS side, x FROM u UNION ALL SELECT 'n', x FROM n),
q AS (SELECT side, x, list_distinct(list_transform(range(1, greatest(2, length(x) - 1)), lambda k: substring(lower(x), k, 3))) AS parts FROM p),
s AS (SELECT a.x AS city_text, b.x AS suggested_name, len(list_intersect(a.parts, b.parts)) AS shared, len(a.parts) + len(b.parts) AS total
      FROM q a, q b WHERE a.side = 'u' AND b.side = 'n')
SELECT city_text, suggested_name, shared / (total - shared) AS similarity FROM s WHERE shared / (total - shared) >= 0.5"""
