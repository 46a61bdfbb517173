"""Plain SQL (DuckDB dialect) for the cleaned layer, shared by the reports' own statements.

Each report module keeps a plain SQL statement of its result beside its code; those start
from ``SILVER_CURATED_CTE``, the curated cleaning rules written as plain SQL over a
``flights`` view. Tests run them on DuckDB and compare with the Spark results.
"""

from contrail.schema import NA_TOKENS, RAW_COLUMNS


def _m(c: str) -> str:
    return f"CAST(NULLIF({c}, 'NaN') AS DECIMAL(18,6)) AS {c.lower()}"


SILVER_CURATED_CTE_TEMPLATE = f"""
silver AS (
  SELECT DISTINCT
    CAST(FL_DATE AS DATE) AS fl_date, AIRLINE AS airline, AIRLINE_CODE AS airline_code,
    CAST(FL_NUMBER AS INTEGER) AS fl_number, ORIGIN AS origin, ORIGIN_CITY AS origin_city,
    DEST AS dest, DEST_CITY AS dest_city, CAST(CRS_DEP_TIME AS INTEGER) AS crs_dep_time,
    {_m('DEP_TIME')}, {_m('DEP_DELAY')}, CAST(CRS_ARR_TIME AS INTEGER) AS crs_arr_time,
    {_m('ARR_TIME')}, {_m('ARR_DELAY')}, {_m('DISTANCE')}, {_m('CRS_ELAPSED_TIME')},
    {_m('ELAPSED_TIME')}, {_m('AIR_TIME')}, {_m('DELAY_DUE_CARRIER')}, {_m('DELAY_DUE_WEATHER')},
    {_m('DELAY_DUE_NAS')}, {_m('DELAY_DUE_SECURITY')}, {_m('DELAY_DUE_LATE_AIRCRAFT')},
    CAST(NULLIF(CANCELLED, 'NaN') AS DECIMAL(18,6)) AS cancelled,
    CANCELLATION_CODE AS cancellation_code,
    CAST(NULLIF(DIVERTED, 'NaN') AS DECIMAL(18,6)) AS diverted
  FROM {{source}}
  WHERE FL_DATE IS NOT NULL AND AIRLINE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
    AND regexp_full_match(FL_DATE, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}')
)"""
SILVER_CURATED_CTE = SILVER_CURATED_CTE_TEMPLATE.format(source="flights")


def round2(sum_expr: str, count_expr: str) -> str:
    """Mean rounded half away from zero to 2 places, exact for whole-number inputs."""
    s, n = sum_expr, f"NULLIF({count_expr}, 0)"
    return f"(sign({s}) * floor((200 * abs({s}) + {n}) / (2 * {n})) / 100 + 0.0)"


SILVER_CURATED_SQL = f"WITH {SILVER_CURATED_CTE} SELECT * FROM silver"

GOLD_CURATED_CTE = f"""
gold AS (
  SELECT airline, airline_code, origin, origin_city, dest, dest_city,
    COUNT(*) AS total_flights,
    {round2('SUM(dep_delay)', 'COUNT(dep_delay)')} AS avg_dep_delay_min,
    {round2('SUM(arr_delay)', 'COUNT(arr_delay)')} AS avg_arr_delay_min,
    {round2('SUM(distance)', 'COUNT(distance)')} AS avg_distance_miles,
    {round2('SUM(delay_due_carrier)', 'COUNT(delay_due_carrier)')} AS avg_carrier_delay,
    {round2('SUM(delay_due_weather)', 'COUNT(delay_due_weather)')} AS avg_weather_delay,
    {round2('SUM(delay_due_nas)', 'COUNT(delay_due_nas)')} AS avg_nas_delay,
    {round2('SUM(delay_due_late_aircraft)', 'COUNT(delay_due_late_aircraft)')} AS avg_late_aircraft_delay,
    CAST(SUM(cancelled) AS DOUBLE) AS total_cancelled,
    {round2('100 * SUM(cancelled)', 'COUNT(*)')} AS cancellation_rate_pct,
    CAST(SUM(diverted) AS DOUBLE) AS total_diverted,
    MIN(fl_date) AS first_flight_date, MAX(fl_date) AS last_flight_date
  FROM silver
  GROUP BY airline, airline_code, origin, origin_city, dest, dest_city
  HAVING COUNT(*) >= {{min_rows}} AND COUNT(arr_delay) > 0
)"""


def gold_curated_sql(min_rows: int = 10) -> str:
    return f"WITH {SILVER_CURATED_CTE}, {GOLD_CURATED_CTE.format(min_rows=min_rows)} SELECT * FROM gold"


def _prepend(cte: str, body: str) -> str:
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return f"WITH {cte}, {text[5:]}"
    return f"WITH {cte} {text}"


def with_silver(body: str) -> str:
    """``body`` (a query over ``silver``) preceded by the curated cleaning rules over ``flights``."""
    return _prepend(SILVER_CURATED_CTE, body)


def with_gold(body: str, min_rows: int = 10) -> str:
    """``body`` (a query over ``gold``) preceded by the curated silver and gold rules."""
    return _prepend(f"{SILVER_CURATED_CTE}, {GOLD_CURATED_CTE.format(min_rows=min_rows)}", body)


SILVER_DIRECT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT CAST(FL_DATE AS DATE) AS fl_date, AIRLINE AS airline, AIRLINE_CODE AS airline_code,
  CAST(FL_NUMBER AS INTEGER) AS fl_number, ORIGIN AS origin, ORIGIN_CITY AS origin_city, DEST AS dest,
  DEST_CITY AS dest_city, CAST(CRS_DEP_TIME AS INTEGER) AS crs_dep_time,
  {", ".join(f"CAST(NULLIF({c}, 'NaN') AS REAL) AS {c.lower()}" for c in ("DEP_TIME", "DEP_DELAY"))},
  CAST(CRS_ARR_TIME AS INTEGER) AS crs_arr_time,
  {", ".join(f"CAST(NULLIF({c}, 'NaN') AS REAL) AS {c.lower()}" for c in (
      "ARR_TIME", "ARR_DELAY", "DISTANCE", "AIR_TIME", "ELAPSED_TIME", "DELAY_DUE_CARRIER", "DELAY_DUE_WEATHER",
      "DELAY_DUE_NAS", "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT", "CANCELLED"))},
  CANCELLATION_CODE AS cancellation_code, CAST(NULLIF(DIVERTED, 'NaN') AS REAL) AS diverted
FROM d
WHERE FL_DATE IS NOT NULL AND AIRLINE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
  AND regexp_full_match(FL_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"""


def _favg(c: str) -> str:
    return f"CAST(round(CAST(AVG(CAST(NULLIF({c}, 'NaN') AS REAL)) AS DECIMAL(38, 10)), 2) AS DOUBLE)"


GOLD_DIRECT_SQL = f"""
SELECT AIRLINE AS airline, AIRLINE_CODE AS airline_code, ORIGIN AS origin, ORIGIN_CITY AS origin_city,
  DEST AS dest, DEST_CITY AS dest_city, COUNT(*) AS total_flights,
  {_favg('DEP_DELAY')} AS avg_dep_delay_min, {_favg('ARR_DELAY')} AS avg_arr_delay_min,
  {_favg('DISTANCE')} AS avg_distance_miles, {_favg('DELAY_DUE_CARRIER')} AS avg_carrier_delay,
  {_favg('DELAY_DUE_WEATHER')} AS avg_weather_delay, {_favg('DELAY_DUE_NAS')} AS avg_nas_delay,
  {_favg('DELAY_DUE_LATE_AIRCRAFT')} AS avg_late_aircraft_delay,
  round(SUM(CAST(NULLIF(CANCELLED, 'NaN') AS REAL)), 0) AS total_cancelled,
  CAST(round(CAST(100.0 * SUM(CAST(NULLIF(CANCELLED, 'NaN') AS REAL)) / COUNT(*) AS DECIMAL(38, 10)), 2)
    AS DOUBLE) AS cancellation_rate_pct,
  MIN(TRY_CAST(regexp_extract(FL_DATE, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE)) AS first_flight_date,
  MAX(TRY_CAST(regexp_extract(FL_DATE, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE)) AS last_flight_date
FROM flights
WHERE FL_DATE IS NOT NULL AND AIRLINE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) >= 10"""

ROUTE_FLIGHT_COUNTS_SQL = """
SELECT AIRLINE AS airline, AIRLINE_CODE AS airline_code, ORIGIN AS origin, ORIGIN_CITY AS origin_city,
  DEST AS dest, DEST_CITY AS dest_city, COUNT(*) AS total_flights
FROM flights WHERE FL_DATE IS NOT NULL AND AIRLINE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6"""

DEDUP_RAW_ROWS_SQL = "SELECT DISTINCT * FROM flights"

_TOKEN_LIST = ", ".join("'" + t + "'" for t in NA_TOKENS)
NULLIFY_NA_TOKENS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS) + " FROM flights"

BRONZE_CURATED_CTE = "bronze AS (" + NULLIFY_NA_TOKENS_SQL + ")"

# The curated chain over the stored raw layer: tokens nulled, then cleaned, then aggregated.
REFRESH_LAYERS_CURATED_SQL = (
    f"WITH {BRONZE_CURATED_CTE}, {SILVER_CURATED_CTE_TEMPLATE.format(source='bronze')}, "
    f"{GOLD_CURATED_CTE.format(min_rows=10)} SELECT * FROM gold")
