"""Reports over the curated cleaned layer, each computed from the raw flight rows.

Every function takes (spark, base_dir), rebuilds the curated silver rows from the
``flights`` table under ``base_dir`` and returns a DataFrame. Each is one pass of
partial aggregation plus one exchange on its group keys unless noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import aggregates as A
from contrail.operators.cleaning import silver
from contrail.operators.effects import additive_effects
from contrail.operators.joins import broadcast_if_small
from contrail.operators.level_shifts import level_periods
from contrail.operators.route_stats import mean2, rate_pct
from contrail.plans.plain_sql import round2, with_silver
from contrail.schema import CURATED, DELAY_CAUSE_COLUMNS
from contrail.sources import tables



def curated_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver(tables.flights(spark, base_dir), CURATED)


def origin_departure_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure delay and cancellation figures per origin airport."""
    s = curated_silver(spark, base_dir)
    agg = s.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("dep_delay").alias("departures"),
        A.mean_double(F.col("dep_delay")).alias("avg_dep_delay_min"),
        A.count_if(F.col("dep_delay") >= 15).alias("_late"),
        F.sum("cancelled").alias("_cancelled"),
    )
    return agg.select(
        "origin", "flights", "departures", "avg_dep_delay_min",
        A.pct(F.col("_late"), F.col("departures")).alias("late_departure_pct"),
        A.pct(F.col("_cancelled"), F.col("flights")).alias("cancellation_rate_pct"),
    )


ORIGIN_DEPARTURE_DELAYS_SQL = with_silver("""
SELECT origin, COUNT(*) AS flights, COUNT(dep_delay) AS departures,
  AVG(dep_delay)::DOUBLE AS avg_dep_delay_min,
  100.0 * COUNT(*) FILTER (WHERE dep_delay >= 15) / NULLIF(COUNT(dep_delay), 0) AS late_departure_pct,
  100.0 * SUM(cancelled)::DOUBLE / COUNT(*) AS cancellation_rate_pct
FROM silver GROUP BY origin""")


def airport_daily_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily flights, cancellations, diversions and mean departure delay per origin."""
    s = curated_silver(spark, base_dir)
    return s.groupBy("origin", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("double").alias("cancelled"),
        F.sum("diverted").cast("double").alias("diverted"),
        A.mean_double(F.col("dep_delay")).alias("avg_dep_delay_min"),
    )


AIRPORT_DAILY_OPERATIONS_SQL = with_silver("""
SELECT origin, fl_date, COUNT(*) AS flights, SUM(cancelled)::DOUBLE AS cancelled,
  SUM(diverted)::DOUBLE AS diverted, AVG(dep_delay)::DOUBLE AS avg_dep_delay_min
FROM silver GROUP BY origin, fl_date""")


def disruption_days(spark: SparkSession, base_dir: str, min_flights: int = 5,
                    min_pct: float = 25.0) -> DataFrame:
    """Airport days with at least ``min_flights`` flights and ``min_pct`` percent cancelled."""
    s = curated_silver(spark, base_dir)
    daily = s.groupBy("origin", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.coalesce(F.col("cancelled"), F.lit(0))).alias("_cancelled"),
    )
    share = F.lit(100.0) * F.col("_cancelled").cast("double") / F.col("flights")
    return daily.where((F.col("flights") >= min_flights) & (share >= min_pct)).select(
        "origin", "fl_date", "flights", F.col("_cancelled").cast("bigint").alias("cancelled"),
        share.alias("cancellation_pct"))


DISRUPTION_DAYS_SQL = with_silver("""
SELECT origin, fl_date, COUNT(*) AS flights, SUM(COALESCE(cancelled, 0))::BIGINT AS cancelled,
  100.0 * SUM(COALESCE(cancelled, 0))::DOUBLE / COUNT(*) AS cancellation_pct
FROM silver GROUP BY origin, fl_date
HAVING COUNT(*) >= 5 AND 100.0 * SUM(COALESCE(cancelled, 0))::DOUBLE / COUNT(*) >= 25""")


def route_delay_percentiles(spark: SparkSession, base_dir: str, min_arrivals: int = 10) -> DataFrame:
    """Exact median and 90th percentile of arrival delay per airline code and directed route."""
    s = curated_silver(spark, base_dir)
    return A.exact_percentiles(s, ["airline_code", "origin", "dest"], "arr_delay", [0.5, 0.9],
                               ["median_arr_delay", "p90_arr_delay"], min_arrivals, "arrivals")


ROUTE_DELAY_PERCENTILES_SQL = with_silver("""
SELECT airline_code, origin, dest, COUNT(arr_delay) AS arrivals,
  quantile_cont(arr_delay::DOUBLE, 0.5) AS median_arr_delay,
  quantile_cont(arr_delay::DOUBLE, 0.9) AS p90_arr_delay
FROM silver WHERE arr_delay IS NOT NULL GROUP BY airline_code, origin, dest
HAVING COUNT(arr_delay) >= 10""")


def route_delay_quantiles_approx(spark: SparkSession, base_dir: str, min_arrivals: int = 10) -> DataFrame:
    """Sketch-based median and 90th percentile of arrival delay per airline route."""
    s = curated_silver(spark, base_dir)
    return A.approx_percentiles(s, ["airline_code", "origin", "dest"], "arr_delay", [0.5, 0.9],
                                ["approx_median", "approx_p90"], min_arrivals, "arrivals")


def distinct_flight_numbers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct flight numbers and routes per airline code and year."""
    s = curated_silver(spark, base_dir)
    route = F.when(F.col("origin").isNotNull() & F.col("dest").isNotNull(), F.struct("origin", "dest"))
    return s.groupBy("airline_code", F.year("fl_date").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("fl_number", rsd).alias("approx_flight_numbers"),
        F.approx_count_distinct(route, rsd).alias("approx_routes"),
    )


def delay_cause_sum_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline code, rows breaking the rule that causes are recorded for, and sum to, late arrivals."""
    s = curated_silver(spark, base_dir)
    causes = [F.col(c) for c in DELAY_CAUSE_COLUMNS]
    none_recorded = F.coalesce(*causes).isNull()
    all_recorded = causes[0].isNotNull()
    for c in causes[1:]:
        all_recorded = all_recorded & c.isNotNull()
    total = causes[0]
    for c in causes[1:]:
        total = total + c
    late = F.col("arr_delay") >= 15
    return s.groupBy("airline_code").agg(
        A.count_if(late).alias("late_arrivals"),
        A.count_if(late & none_recorded).alias("missing_causes"),
        A.count_if(all_recorded & ~F.coalesce(total == F.col("arr_delay"), F.lit(False))).alias("sum_mismatch"),
        A.count_if(~none_recorded & ~F.coalesce(late, F.lit(False))).alias("causes_when_not_late"),
    )


DELAY_CAUSE_SUM_CHECK_SQL = with_silver("""
SELECT airline_code,
  COUNT(*) FILTER (WHERE arr_delay >= 15) AS late_arrivals,
  COUNT(*) FILTER (WHERE arr_delay >= 15 AND COALESCE(delay_due_carrier, delay_due_weather,
    delay_due_nas, delay_due_security, delay_due_late_aircraft) IS NULL) AS missing_causes,
  COUNT(*) FILTER (WHERE delay_due_carrier IS NOT NULL AND delay_due_weather IS NOT NULL
    AND delay_due_nas IS NOT NULL AND delay_due_security IS NOT NULL AND delay_due_late_aircraft IS NOT NULL
    AND (arr_delay IS NULL OR delay_due_carrier + delay_due_weather + delay_due_nas + delay_due_security
         + delay_due_late_aircraft <> arr_delay)) AS sum_mismatch,
  COUNT(*) FILTER (WHERE COALESCE(delay_due_carrier, delay_due_weather, delay_due_nas,
    delay_due_security, delay_due_late_aircraft) IS NOT NULL
    AND (arr_delay IS NULL OR arr_delay < 15)) AS causes_when_not_late
FROM silver GROUP BY airline_code""")


def cancellation_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellations per airline code and reason code, with the reason text and share."""
    s = curated_silver(spark, base_dir)
    counts = s.where(F.col("cancelled") == 1).groupBy("airline_code", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancellations"))
    # Broadcasting the small reason register keeps the counts in place.
    reasons = tables.cancel_reasons(spark, base_dir).select(
        F.col("reason_code").alias("cancellation_code"), "reason")
    joined = counts.join(broadcast_if_small(reasons), "cancellation_code", "left")
    shared = A.share_within(joined, ["airline_code"], "cancellations", "share_pct")
    return shared.select("airline_code", "cancellation_code", "reason", "cancellations", "share_pct")


CANCELLATION_REASON_BREAKDOWN_SQL = with_silver("""
WITH c AS (SELECT airline_code, cancellation_code, COUNT(*) AS cancellations
           FROM silver WHERE cancelled = 1 GROUP BY airline_code, cancellation_code)
SELECT c.airline_code, c.cancellation_code, r.reason, c.cancellations,
  100.0 * c.cancellations / SUM(c.cancellations) OVER (PARTITION BY c.airline_code) AS share_pct
FROM c LEFT JOIN cancel_reasons r ON r.reason_code = c.cancellation_code""")


def route_delay_credibility(spark: SparkSession, base_dir: str, k: float = 100.0) -> DataFrame:
    """Route mean arrival delay shrunk toward the airline mean by k / (n + k)."""
    s = curated_silver(spark, base_dir)
    out = A.shrunk_means(s, ["airline_code"], ["origin", "dest"], "arr_delay", k, "arrivals",
                         "route_mean", "airline_mean", "adjusted_mean")
    return out.select("airline_code", "origin", "dest", "arrivals", "route_mean", "airline_mean",
                      "adjusted_mean")


ROUTE_DELAY_CREDIBILITY_SQL = with_silver("""
WITH r AS (SELECT airline_code, origin, dest, COUNT(arr_delay) AS arrivals, SUM(arr_delay) AS s
           FROM silver WHERE arr_delay IS NOT NULL GROUP BY airline_code, origin, dest),
     a AS (SELECT airline_code, AVG(arr_delay)::DOUBLE AS airline_mean FROM silver GROUP BY airline_code)
SELECT r.airline_code, r.origin, r.dest, r.arrivals, (r.s / r.arrivals)::DOUBLE AS route_mean, a.airline_mean,
  (r.s::DOUBLE + 100 * a.airline_mean) / (r.arrivals + 100) AS adjusted_mean
FROM r JOIN a ON r.airline_code IS NOT DISTINCT FROM a.airline_code""")


def arrival_delay_histogram(spark: SparkSession, base_dir: str, width: int = 15) -> DataFrame:
    """Arrival delays per airline code in ``width``-minute bins, with each bin's share."""
    s = curated_silver(spark, base_dir).where(F.col("arr_delay").isNotNull())
    binned = s.groupBy("airline_code", A.floor_bin(F.col("arr_delay"), width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    return A.share_within(binned, ["airline_code"], "arrivals", "share_pct")


ARRIVAL_DELAY_HISTOGRAM_SQL = with_silver("""
WITH b AS (SELECT airline_code, CAST(floor(arr_delay / 15) * 15 AS INTEGER) AS bin_start, COUNT(*) AS arrivals
           FROM silver WHERE arr_delay IS NOT NULL GROUP BY 1, 2)
SELECT airline_code, bin_start, arrivals,
  100.0 * arrivals / SUM(arrivals) OVER (PARTITION BY airline_code) AS share_pct FROM b""")


def state_pair_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights, mean distance and mean arrival delay between pairs of states.

    Flights are first reduced to per-route partial sums, then joined to the airport
    register twice; the register has one row per airport, so the joins never multiply rows.
    """
    s = curated_silver(spark, base_dir)
    routes = s.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("distance").alias("_sd"), F.count("distance").alias("_nd"),
        F.sum("arr_delay").alias("_sa"), F.count("arr_delay").alias("_na"))
    ap = tables.airports(spark, base_dir).select("airport_code", "state_code")
    o = ap.select(F.col("airport_code").alias("origin"), F.col("state_code").alias("origin_state"))
    d = ap.select(F.col("airport_code").alias("dest"), F.col("state_code").alias("dest_state"))
    joined = routes.join(o, "origin", "left").join(d, "dest", "left")
    agg = joined.groupBy("origin_state", "dest_state").agg(
        F.sum("_n").alias("flights"), F.sum("_sd").alias("_sd"), F.sum("_nd").alias("_nd"),
        F.sum("_sa").alias("_sa"), F.sum("_na").alias("_na"))
    return agg.select(
        "origin_state", "dest_state", "flights",
        F.when(F.col("_nd") > 0, F.col("_sd").cast("double") / F.col("_nd")).alias("avg_distance"),
        F.when(F.col("_na") > 0, F.col("_sa").cast("double") / F.col("_na")).alias("avg_arr_delay_min"))


STATE_PAIR_TRAFFIC_SQL = with_silver("""
SELECT o.state_code AS origin_state, d.state_code AS dest_state, COUNT(*) AS flights,
  AVG(s.distance)::DOUBLE AS avg_distance, AVG(s.arr_delay)::DOUBLE AS avg_arr_delay_min
FROM silver s LEFT JOIN airports o ON o.airport_code = s.origin
LEFT JOIN airports d ON d.airport_code = s.dest GROUP BY 1, 2""")


def flight_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight keys (date, code, number, origin) held by two or more differing cleaned rows."""
    keys = ["fl_date", "airline_code", "fl_number", "origin"]
    # Nearly every flight is a group of its own, so the groups are formed where equal rows are removed.
    s = silver(tables.flights(spark, base_dir), CURATED, together=keys)
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("dest")).cast("long").alias("distinct_dests"),
        F.size(F.collect_set("arr_delay")).cast("long").alias("distinct_arr_delays"))
    return agg.where(F.col("rows") >= 2)


FLIGHT_KEY_CONFLICTS_SQL = with_silver("""
SELECT fl_date, airline_code, fl_number, origin, COUNT(*) AS rows,
  COUNT(DISTINCT dest) AS distinct_dests, COUNT(DISTINCT arr_delay) AS distinct_arr_delays
FROM silver GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2""")


def carrier_network_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact routes and airports each airline code served per calendar year."""
    s = curated_silver(spark, base_dir)
    route = F.when(F.col("origin").isNotNull() & F.col("dest").isNotNull(), F.struct("origin", "dest"))
    # Distinct airports per group are bounded by the airport register, so the two sets
    # (built map-side, merged after the exchange) stay small however many rows a group has.
    return s.groupBy("airline_code", F.year("fl_date").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct(route).alias("routes"),
        F.size(F.array_union(F.collect_set("origin"), F.collect_set("dest"))).cast("bigint").alias("airports"),
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"))


CARRIER_NETWORK_SIZE_SQL = with_silver("""
WITH s AS (SELECT *, CAST(year(fl_date) AS INTEGER) AS year FROM silver),
e AS (SELECT airline_code, year, origin AS a FROM s UNION SELECT airline_code, year, dest FROM s)
SELECT s.airline_code, s.year, COUNT(*) AS flights,
  COUNT(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN origin || '>' || dest END) AS routes,
  (SELECT COUNT(DISTINCT a) FROM e WHERE e.airline_code IS NOT DISTINCT FROM s.airline_code
     AND e.year = s.year) AS airports,
  MIN(fl_date) AS first_date, MAX(fl_date) AS last_date
FROM s GROUP BY s.airline_code, s.year""")


def cancellation_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows by cancelled value and cancellation code class."""
    s = curated_silver(spark, base_dir)
    code = F.col("cancellation_code")
    code_class = (F.when(code.isNull(), "null").when(code.isin("A", "B", "C", "D"), "letter")
                  .when(code == "NaN", "nan_text").otherwise("other"))
    c = F.col("cancelled")
    value = F.when(c.isNull(), "null").when(c == 1, "1").when(c == 0, "0").otherwise("other")
    return s.groupBy(value.alias("cancelled_value"), code_class.alias("code_class")).agg(
        F.count(F.lit(1)).alias("rows"))


CANCELLATION_CODE_AUDIT_SQL = with_silver("""
SELECT CASE WHEN cancelled IS NULL THEN 'null' WHEN cancelled = 1 THEN '1'
            WHEN cancelled = 0 THEN '0' ELSE 'other' END AS cancelled_value,
  CASE WHEN cancellation_code IS NULL THEN 'null' WHEN cancellation_code IN ('A','B','C','D') THEN 'letter'
       WHEN cancellation_code = 'NaN' THEN 'nan_text' ELSE 'other' END AS code_class,
  COUNT(*) AS rows
FROM silver GROUP BY 1, 2""")


def carrier_monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly arrivals, mean arrival delay, on-time and cancellation rates per airline code."""
    s = curated_silver(spark, base_dir)
    agg = s.groupBy("airline_code", F.trunc("fl_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arr_delay").alias("arrivals"),
        A.mean_double(F.col("arr_delay")).alias("avg_arr_delay_min"),
        A.count_if(F.col("arr_delay") < 15).alias("_on_time"),
        F.sum("cancelled").alias("_cancelled"))
    return agg.select("airline_code", "month", "flights", "arrivals", "avg_arr_delay_min",
                      A.pct(F.col("_on_time"), F.col("arrivals")).alias("on_time_pct"),
                      A.pct(F.col("_cancelled"), F.col("flights")).alias("cancellation_rate_pct"))


CARRIER_MONTHLY_PERFORMANCE_SQL = with_silver("""
SELECT airline_code, CAST(date_trunc('month', fl_date) AS DATE) AS month, COUNT(*) AS flights,
  COUNT(arr_delay) AS arrivals, AVG(arr_delay)::DOUBLE AS avg_arr_delay_min,
  100.0 * COUNT(*) FILTER (WHERE arr_delay < 15) / NULLIF(COUNT(arr_delay), 0) AS on_time_pct,
  100.0 * SUM(cancelled)::DOUBLE / COUNT(*) AS cancellation_rate_pct
FROM silver GROUP BY 1, 2""")


def delay_cause_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded delay minutes per airline code split by cause, with each cause's share."""
    s = curated_silver(spark, base_dir)
    names = ["carrier", "weather", "nas", "security", "late_aircraft"]
    agg = s.groupBy("airline_code").agg(
        A.count_if(F.coalesce(*[F.col(c) for c in DELAY_CAUSE_COLUMNS]).isNotNull()).alias("recorded_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"{n}_min")
          for c, n in zip(DELAY_CAUSE_COLUMNS, names)])
    total = F.col("carrier_min")
    for n in names[1:]:
        total = total + F.col(f"{n}_min")
    return agg.select("airline_code", "recorded_rows", *[f"{n}_min" for n in names],
                      *[A.pct(F.col(f"{n}_min"), total).alias(f"{n}_pct") for n in names])


DELAY_CAUSE_SHARE_SQL = with_silver("""
WITH a AS (SELECT airline_code,
  COUNT(*) FILTER (WHERE COALESCE(delay_due_carrier, delay_due_weather, delay_due_nas, delay_due_security,
                                  delay_due_late_aircraft) IS NOT NULL) AS recorded_rows,
  COALESCE(SUM(delay_due_carrier), 0)::DOUBLE AS carrier_min, COALESCE(SUM(delay_due_weather), 0)::DOUBLE AS weather_min,
  COALESCE(SUM(delay_due_nas), 0)::DOUBLE AS nas_min, COALESCE(SUM(delay_due_security), 0)::DOUBLE AS security_min,
  COALESCE(SUM(delay_due_late_aircraft), 0)::DOUBLE AS late_aircraft_min
  FROM silver GROUP BY airline_code),
t AS (SELECT *, NULLIF(carrier_min + weather_min + nas_min + security_min + late_aircraft_min, 0) AS tot FROM a)
SELECT airline_code, recorded_rows, carrier_min, weather_min, nas_min, security_min, late_aircraft_min,
  100.0 * carrier_min / tot AS carrier_pct, 100.0 * weather_min / tot AS weather_pct,
  100.0 * nas_min / tot AS nas_pct, 100.0 * security_min / tot AS security_pct,
  100.0 * late_aircraft_min / tot AS late_aircraft_pct FROM t""")


def audit_missing_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cleaned rows record no delay cause at all, and their share."""
    s = curated_silver(spark, base_dir)
    agg = s.agg(F.count(F.lit(1)).alias("total_rows"),
                A.count_if(F.coalesce(*[F.col(c) for c in DELAY_CAUSE_COLUMNS]).isNull()).alias("no_cause_rows"))
    return agg.select("total_rows", "no_cause_rows",
                      F.round(A.pct(F.col("no_cause_rows"), F.col("total_rows")), 2).alias("no_cause_pct"))


AUDIT_MISSING_CAUSES_SQL = with_silver("""
SELECT COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE COALESCE(delay_due_carrier, delay_due_weather, delay_due_nas, delay_due_security,
                                  delay_due_late_aircraft) IS NULL) AS no_cause_rows,
  round(100.0 * COUNT(*) FILTER (WHERE COALESCE(delay_due_carrier, delay_due_weather, delay_due_nas,
        delay_due_security, delay_due_late_aircraft) IS NULL) / NULLIF(COUNT(*), 0), 2) AS no_cause_pct
FROM silver""")


def yearly_route_delay_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change in mean arrival delay per airline code and directed route.

    One row per route and calendar year with at least one row; the previous year's mean
    is taken only from the year immediately before. The lag runs over the aggregated
    (route, year) rows, one route per window partition.
    """
    s = curated_silver(spark, base_dir)
    keys = ["airline_code", "origin", "dest"]
    yearly = s.groupBy(*keys, F.year("fl_date").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"), A.mean_double(F.col("arr_delay")).alias("avg_arr_delay_min"))
    w = Window.partitionBy(*keys).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_arr_delay_min").over(w))
    out = yearly.withColumn("prev_avg_arr_delay_min", prev)
    return out.select(*keys, "year", "flights", "avg_arr_delay_min", "prev_avg_arr_delay_min",
                      (F.col("avg_arr_delay_min") - F.col("prev_avg_arr_delay_min")).alias("change_min"))


YEARLY_ROUTE_DELAY_CHANGE_SQL = with_silver("""
WITH y AS (SELECT airline_code, origin, dest, CAST(year(fl_date) AS INTEGER) AS year, COUNT(*) AS flights,
                  AVG(arr_delay)::DOUBLE AS avg_arr_delay_min
           FROM silver GROUP BY 1, 2, 3, 4)
SELECT c.airline_code, c.origin, c.dest, c.year, c.flights, c.avg_arr_delay_min,
  p.avg_arr_delay_min AS prev_avg_arr_delay_min, c.avg_arr_delay_min - p.avg_arr_delay_min AS change_min
FROM y c LEFT JOIN y p ON c.airline_code IS NOT DISTINCT FROM p.airline_code AND c.origin = p.origin
  AND c.dest = p.dest AND p.year = c.year - 1""")



def worst_airlines(spark: SparkSession, base_dir: str, by: str, k: int = 10) -> DataFrame:
    """The ``k`` airlines (name and code) worst by mean arrival delay or cancellation rate.

    Computed from all cleaned flights rather than gold, whose means are rounded and
    leave out small routes. Means and rates are exact, rounded to 2 places. Ties go to
    the other metric (NULL last), then airline and code ascending (NULL first).
    """
    s = curated_silver(spark, base_dir)
    agg = s.groupBy("airline", "airline_code").agg(
        F.count(F.lit(1)).alias("flights"),
        mean2(F.col("arr_delay")).alias("avg_arr_delay_min"),
        rate_pct(F.sum("cancelled"), F.count(F.lit(1))).alias("cancellation_rate_pct"))
    metric, other = (("avg_arr_delay_min", "cancellation_rate_pct") if by == "arrival_delay"
                     else ("cancellation_rate_pct", "avg_arr_delay_min"))
    order = [F.desc_nulls_last(metric), F.desc_nulls_last(other),
             F.asc_nulls_first("airline"), F.asc_nulls_first("airline_code")]
    top = agg.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "airline", "airline_code", "flights",
                         F.col("avg_arr_delay_min").cast(T.DecimalType(15, 2)).alias("avg_arr_delay_min"),
                         F.col("cancellation_rate_pct").cast(T.DecimalType(29, 2)).alias("cancellation_rate_pct"))


def worst_airlines_by_arrival_delay(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return worst_airlines(spark, base_dir, "arrival_delay", k)


def worst_airlines_by_cancellation_rate(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return worst_airlines(spark, base_dir, "cancellation_rate", k)


def _worst_airlines_sql(metric: str, other: str) -> str:
    order = (f"{metric} DESC NULLS LAST, {other} DESC NULLS LAST, airline ASC NULLS FIRST, "
             f"airline_code ASC NULLS FIRST")
    return with_silver(f"""
WITH a AS (SELECT airline, airline_code, COUNT(*) AS flights,
             {round2('SUM(arr_delay)', 'COUNT(arr_delay)')} AS avg_arr_delay_min,
             {round2('100 * SUM(cancelled)', 'COUNT(*)')} AS cancellation_rate_pct
           FROM silver GROUP BY airline, airline_code)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, airline, airline_code, flights,
  avg_arr_delay_min, cancellation_rate_pct FROM a ORDER BY {order} LIMIT 10""")


WORST_AIRLINES_BY_ARRIVAL_DELAY_SQL = _worst_airlines_sql("avg_arr_delay_min", "cancellation_rate_pct")
WORST_AIRLINES_BY_CANCELLATION_RATE_SQL = _worst_airlines_sql("cancellation_rate_pct", "avg_arr_delay_min")


def departure_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure delay by scheduled departure hour per airline code, to see when delays build up.

    hour: the scheduled departure's hour of day (crs_dep_time div 100, 2400 read as 0);
    flights: rows; departures: rows with a departure delay; avg_dep_delay_min and
    late_departure_pct (delay of 15 minutes or more) over those, not rounded.
    """
    s = curated_silver(spark, base_dir).where(F.col("crs_dep_time").isNotNull())
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")
    agg = s.groupBy("airline_code", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.count("dep_delay").alias("departures"),
        A.mean_double(F.col("dep_delay")).alias("avg_dep_delay_min"),
        A.count_if(F.col("dep_delay") >= 15).alias("_late"))
    return agg.select("airline_code", "hour", "flights", "departures", "avg_dep_delay_min",
                      A.pct(F.col("_late"), F.col("departures")).alias("late_departure_pct"))


DEPARTURE_HOUR_PROFILE_SQL = with_silver("""
SELECT airline_code, CAST(floor(crs_dep_time / 100) % 24 AS INTEGER) AS hour, COUNT(*) AS flights,
  COUNT(dep_delay) AS departures, AVG(dep_delay)::DOUBLE AS avg_dep_delay_min,
  100.0 * COUNT(*) FILTER (WHERE dep_delay >= 15) / NULLIF(COUNT(dep_delay), 0) AS late_departure_pct
FROM silver WHERE crs_dep_time IS NOT NULL GROUP BY 1, 2""")


SHORTEST_CONNECTION, LONGEST_CONNECTION = 30, 240


def missed_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a late arrival misses the airline's next onward departure, per airline and airport.

    A flight connects to the airline's earliest departure slot from its destination 30 to 240
    minutes after its scheduled arrival. Slots are gathered in blocks as long as the longest
    connection, each with the slots of the block after it, so every flight finds its slot with
    one join on (airline, airport, block) and no group grows with the span of the data.
    """
    def point(hhmm: str) -> Column:
        return F.unix_date("fl_date") * 1440 + F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100

    s = (curated_silver(spark, base_dir).dropna(subset=["airline_code", "crs_dep_time", "crs_arr_time"])
         .withColumn("dep", point("crs_dep_time")).withColumn("arr", point("crs_arr_time"))
         .withColumn("arr", F.col("arr") + F.when(F.col("arr") < F.col("dep"), 1440).otherwise(0)))
    left = F.when(~F.col("cancelled").eqNullSafe(F.lit(1)), F.col("dep") + F.col("dep_delay"))
    slots = s.groupBy("airline_code", F.col("origin").alias("airport"), "dep").agg(F.max(left).alias("last_departure"))
    block = F.floor(F.col("dep") / LONGEST_CONNECTION)
    blocks = (slots.withColumn("block", F.explode(F.array(block - 1, block))).groupBy("airline_code", "airport", "block")
              .agg(F.sort_array(F.collect_list(F.struct("dep", "last_departure"))).alias("slots")))
    earliest = F.col("arr") + SHORTEST_CONNECTION
    arrivals = s.select("airline_code", F.col("dest").alias("airport"), "arr", "arr_delay",
                        F.floor(earliest / LONGEST_CONNECTION).alias("block"))
    onward = F.get(F.filter("slots", lambda x: x["dep"] >= earliest), 0)
    connected = (arrivals.join(blocks, ["airline_code", "airport", "block"]).withColumn("onward", onward)
                 .where(F.col("onward.dep") <= F.col("arr") + LONGEST_CONNECTION))
    caught = F.coalesce(F.col("onward.last_departure") >= earliest + F.col("arr_delay"), F.lit(False))
    return connected.groupBy("airline_code", "airport").agg(
        F.count(F.lit(1)).alias("connections"), A.count_if(~caught).alias("missed"),
        (F.lit(100.0) * A.count_if(~caught) / F.count(F.lit(1))).alias("missed_pct"))


MISSED_CONNECTIONS_SQL = with_silver("""
WITH p AS (SELECT *, epoch(fl_date)::BIGINT // 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS dep,
        epoch(fl_date)::BIGINT // 60 + crs_arr_time // 100 * 60 + crs_arr_time % 100 AS landing
      FROM silver WHERE airline_code IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL),
f AS (SELECT *, landing + CASE WHEN landing < dep THEN 1440 ELSE 0 END AS arr FROM p),
slots AS (SELECT airline_code, origin, dep, MAX(dep + dep_delay) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS gone
          FROM f GROUP BY ALL),
c AS (SELECT f.airline_code, f.dest, COALESCE(s.gone >= f.arr + f.arr_delay + 30, FALSE) AS caught
      FROM f ASOF JOIN slots s ON f.airline_code = s.airline_code AND f.dest = s.origin AND f.arr + 30 <= s.dep
      WHERE s.dep <= f.arr + 240)
SELECT airline_code, dest AS airport, COUNT(*) AS connections, COUNT(*) FILTER (WHERE NOT caught) AS missed,
  100.0 * COUNT(*) FILTER (WHERE NOT caught) / COUNT(*) AS missed_pct
FROM c GROUP BY ALL""")


def airline_delay_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay per airline code, plain and after allowing for the airports it serves.

    The adjusted mean is the overall level plus the airline's own effect, once origins and
    destinations have taken their share. The effects, one for each airline code, are broadcast.
    """
    s = curated_silver(spark, base_dir).where(F.col("arr_delay").isNotNull())
    level, (airlines, _, _) = additive_effects(s, "arr_delay", ["airline_code", "origin", "dest"])
    adjusted = spark.createDataFrame([(code, level + effect) for code, effect in airlines.items()],
                                     "_code string, adjusted_arr_delay_min double")
    means = s.groupBy("airline_code").agg(F.count(F.lit(1)).alias("arrivals"),
                                          A.mean_double(F.col("arr_delay")).alias("avg_arr_delay_min"))
    return means.join(F.broadcast(adjusted), F.col("airline_code").eqNullSafe(F.col("_code"))).drop("_code")


def delay_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady arrival delay per airline code and airport; a new one begins where the level moved."""
    arrived = curated_silver(spark, base_dir).where("arr_delay IS NOT NULL")
    rows = arrived.select("airline_code", F.col("dest").alias("airport"), "fl_date", "arr_delay")
    return level_periods(rows, ["airline_code", "airport"], "fl_date", "arr_delay").withColumnRenamed("mean", "avg_arr_delay_min")
