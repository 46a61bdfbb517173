"""Sketches, graph iterations and distributed ranking against brute-force answers."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from contrail.operators import aggregates as A
from contrail.operators import graph
from contrail.operators.effects import additive_effects
from contrail.operators.ranking import global_rank
from contrail.plans import network_reports, raw_reports, silver_reports
from tests.helpers import duck
from contrail.plans.plain_sql import SILVER_CURATED_CTE


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    got = silver_reports.route_delay_quantiles_approx(spark, small_dir).collect()
    con = duck(small_dir)
    vals = con.execute(f"WITH {SILVER_CURATED_CTE} SELECT airline_code, origin, dest, "
                       f"list(arr_delay::DOUBLE ORDER BY arr_delay) v FROM silver WHERE arr_delay IS NOT NULL "
                       f"GROUP BY 1, 2, 3").fetchall()
    exact = {(a, o, d): v for a, o, d, v in vals}
    assert got
    for r in got:
        v = exact[(r.airline_code, r.origin, r.dest)]
        n = len(v)
        assert r.arrivals == n >= 10
        for q, x in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= x <= hi


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = silver_reports.distinct_flight_numbers_approx(spark, small_dir).collect()
    con = duck(small_dir)
    rows = con.execute(f"WITH {SILVER_CURATED_CTE} SELECT airline_code, year(fl_date), COUNT(DISTINCT fl_number), "
                       f"COUNT(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN origin||'>'||dest END) "
                       f"FROM silver GROUP BY 1, 2").fetchall()
    exact = {(a, y): (f, r) for a, y, f, r in rows}
    for r in got:
        f, rt = exact[(r.airline_code, r.year)]
        for est, true in ((r.approx_flight_numbers, f), (r.approx_routes, rt)):
            assert abs(est - true) <= 0.05 * true and (true == 0 or est >= 1)


def test_heavy_hitters_match_brute_force(spark, small_dir):
    got = {(r.origin, r.dest): (r.approx_flights, r.total_rows)
           for r in raw_reports.route_volume_heavy_hitters(spark, small_dir).collect()}
    con = duck(small_dir)
    pairs = con.execute("SELECT ORIGIN, DEST, COUNT(*) FROM flights WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL "
                        "GROUP BY 1, 2").fetchall()
    n = sum(c for _, _, c in pairs)
    for o, d, c in pairs:
        if c >= 0.01 * n:
            assert got[(o, d)][0] == c and got[(o, d)][1] == n
        if c < 0.009 * n:
            assert (o, d) not in got


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    names = [f"N{i:02d}" for i in range(40)]
    edges = [(rnd.choice(names[:20]), rnd.choice(names[:20])) for _ in range(25)]
    edges += [(names[30], names[31]), (names[31], names[35])]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: min(m for m in names if find(m) == find(n)) for n in names}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(nodes, e).collect()}
    for n in names:
        assert got[n] == (comp[n], sum(1 for m in names if comp[m] == comp[n]))


def test_pagerank_matches_power_iteration_with_sinks(spark):
    names = ["A", "B", "C", "D", "E"]
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("D", "C", 5)]  # E has no edges
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.score for r in graph.pagerank(nodes, e).collect()}
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((5, 5))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(1)
    s = np.ones(5) / 5
    for _ in range(500):
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        s = 0.15 / 5 + 0.85 * (s @ p + s[out == 0].sum() / 5)
    for n in names:
        assert abs(got[n] - s[idx[n]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_global_rank_matches_sorting_with_ties(spark):
    rnd = random.Random(3)
    vals = [float(rnd.randint(0, 30)) for _ in range(300)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, score double")
    got = {r.id: r.rank for r in global_rank(df, "score", buckets=8).collect()}
    for i, v in enumerate(vals):
        greater = sum(1 for u in vals if u is not None and (v is None or u > v))
        assert got[i] == 1 + greater


def test_hub_rank_scores_sum_to_one(spark, small_dir):
    rows = network_reports.airport_hub_rank(spark, small_dir).collect()
    assert abs(sum(r.score for r in rows) - 1.0) < 1e-9
    assert min(r.rank for r in rows) == 1


def test_shares_add_to_one_hundred(spark, small_dir):
    for r in silver_reports.delay_cause_share(spark, small_dir).collect():
        parts = [r.carrier_pct, r.weather_pct, r.nas_pct, r.security_pct, r.late_aircraft_pct]
        if parts[0] is not None:
            assert abs(sum(parts) - 100.0) < 1e-9
    hist = silver_reports.arrival_delay_histogram(spark, small_dir)
    for r in hist.groupBy("airline_code").agg(F.sum("share_pct").alias("s")).collect():
        assert abs(r.s - 100.0) < 1e-9


def test_credibility_lies_between_route_and_airline_mean(spark, small_dir):
    for r in silver_reports.route_delay_credibility(spark, small_dir).collect():
        lo, hi = sorted((r.route_mean, r.airline_mean))
        assert lo - 1e-9 <= r.adjusted_mean <= hi + 1e-9


def test_share_within_handles_null_partition(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), ("x", 2)], "k string, n long")
    got = {(r.k, r.n): r.s for r in A.share_within(df, ["k"], "n", "s").collect()}
    assert got == {(None, 1): 25.0, (None, 3): 75.0, ("x", 2): 100.0}


def test_adjusted_delays_equal_row_by_row_least_squares(spark, small_dir):
    rows = duck(small_dir).execute(f"WITH {SILVER_CURATED_CTE} SELECT airline_code, origin, dest, arr_delay::DOUBLE "
                                   "FROM silver WHERE arr_delay IS NOT NULL").fetchall()
    number = {x: k + 1 for k, x in enumerate(dict.fromkeys((place, r[place]) for r in rows for place in range(3)))}
    x = np.zeros((len(rows) + len(number), len(number) + 1))
    x[:len(rows), 0] = 1
    for k, r in enumerate(rows):
        x[k, [number[place, r[place]] for place in range(3)]] = 1
    x[len(rows):, 1:] = np.eye(len(number)) * math.sqrt(10)
    found = np.linalg.lstsq(x, np.array([r[3] for r in rows] + [0.0] * len(number)), rcond=None)[0]
    got = silver_reports.airline_delay_adjusted(spark, small_dir).collect()
    assert {r.airline_code for r in got} == {r[0] for r in rows}
    for r in got:
        delays = [row[3] for row in rows if row[0] == r.airline_code]
        assert r.arrivals == len(delays) and math.isclose(r.avg_arr_delay_min, np.mean(delays), abs_tol=1e-9)
        assert math.isclose(r.adjusted_arr_delay_min, found[0] + found[number[0, r.airline_code]], abs_tol=1e-6)


def test_additive_effects_without_rows(spark):
    assert additive_effects(spark.createDataFrame([], "a string, v double"), "v", ["a"]) == (0.0, [{}])


def test_unknown_airport_without_a_city_does_not_conform(spark, tmp_path):
    spark.createDataFrame([("XX1", None, "NW1", "Here, WA"), ("NW1", None, "XX1", "There, OR")],
                          "ORIGIN string, ORIGIN_CITY string, DEST string, DEST_CITY string").write.parquet(f"{tmp_path}/flights.parquet")
    spark.createDataFrame([("NW1", "Here, WA")], "airport_code string, city_name string").write.parquet(f"{tmp_path}/airports.parquet")
    found = {tuple(r) for r in raw_reports.airport_city_conformance(spark, str(tmp_path)).collect()}
    assert found == {("XX1", None, 1, None), ("XX1", "There, OR", 1, None), ("NW1", None, 1, "Here, WA")}
