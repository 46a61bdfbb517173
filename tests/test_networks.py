"""Itineraries, joint disruptions, shared routes and level shifts against plain searches."""

import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from contrail.operators.itineraries import earliest_arrivals
from contrail.operators.level_shifts import level_periods, periods
from contrail.operators.similar_text import similar_pairs
from contrail.plans import network_reports, silver_reports
from contrail.plans.plain_sql import SILVER_CURATED_CTE
from tests.helpers import duck


def search(flights: list[tuple], origin: str) -> dict:
    """{airport: (arrival, legs)} by following every flight, round by round."""
    best, reached = {}, {origin: -10**9}
    for legs in range(1, len(flights) + 1):
        after = dict(reached)
        for a, b, departs, arrives in flights:
            if a in reached and departs >= reached[a] + 30 and arrives < after.get(b, 10**9):
                after[b], best[b] = arrives, (arrives, legs)
        if after == reached:
            break
        reached = after
    best.pop(origin, None)
    return best


def test_earliest_arrivals_equal_a_plain_search(spark):
    rng = random.Random(4)
    flights = [(*rng.sample("ABCDEFGHIJ", 2), t := rng.randint(0, 3000), t + rng.randint(0, 400)) for _ in range(90)]
    flights += [("A", "A", 0, 5), flights[0], ("X", "Y", 10, 20)]
    found = earliest_arrivals(spark.createDataFrame(flights, "origin string, dest string, departs long, arrives long")).collect()
    expected = {(o, d, *v) for o in "ABCDEFGHIJXY" for d, v in search(flights, o).items()}
    assert {tuple(r) for r in found} == expected and max(r["legs"] for r in found) > 2


def test_itineraries_reach_airports_without_a_direct_flight(spark, small_dir):
    found = {(r["origin"], r["dest"]): r for r in network_reports.earliest_itineraries(spark, small_dir).collect()}
    timetable = duck(small_dir).execute(
        f"WITH {SILVER_CURATED_CTE} SELECT origin, dest, (fl_date - DATE '2023-07-01') * 1440, crs_dep_time, crs_arr_time FROM silver "
        "WHERE fl_date BETWEEN '2023-07-01' AND '2023-07-07' AND cancelled IS DISTINCT FROM 1").fetchall()
    minutes = lambda t: t // 100 * 60 + t % 100
    flights = [(o, d, day + minutes(a), day + minutes(b) + 1440 * (minutes(b) < minutes(a))) for o, d, day, a, b in timetable if None not in (a, b)]
    expected = {(o, d): v for o in {f[0] for f in flights} for d, v in search(flights, o).items()}
    assert {k: (r["arrival_min"], r["legs"]) for k, r in found.items()} == expected


@pytest.mark.parametrize("min_days", [2, 3])
def test_joint_disruptions_equal_counting_all_sets(spark, small_dir, min_days):
    days = defaultdict(set)
    for r in silver_reports.disruption_days(spark, small_dir, min_flights=1, min_pct=25.0).collect():
        days[r["fl_date"]].add(r["origin"])
    counts = defaultdict(int)
    for airports in days.values():
        for size in range(2, len(airports) + 1):
            for chosen in itertools.combinations(sorted(airports), size):
                counts[chosen] += 1
    found = {tuple(r["airports"]): r["days"] for r in network_reports.joint_disruptions(spark, small_dir, min_days).collect()}
    assert found == {k: n for k, n in counts.items() if n >= min_days}


def test_shared_routes_are_estimated_within_the_stated_error(spark, small_dir):
    routes = defaultdict(set)
    for code, year, origin, dest in duck(small_dir).execute(
            f"WITH {SILVER_CURATED_CTE} SELECT DISTINCT airline_code, year(fl_date), origin, dest FROM silver WHERE airline_code IS NOT NULL").fetchall():
        routes[code] |= {(origin, dest)} if 2019 <= year <= 2023 else set()
    found = network_reports.airline_route_overlap(spark, small_dir).collect()
    assert {(r[0], r[1]) for r in found} == set(itertools.combinations(sorted(routes), 2))
    for a, b, shared, total in found:
        true = len(routes[a] | routes[b])
        assert abs(total - true) <= 0.05 * true and abs(shared - len(routes[a] & routes[b])) <= 0.05 * true


def test_periods_have_the_smallest_total():
    rng = np.random.default_rng(2)
    for _ in range(30):
        days = [rng.normal(rng.choice([0, 0, 30]), 3, rng.integers(1, 5)) for _ in range(rng.integers(1, 9))]
        rows = np.concatenate(days)
        penalty = 10 * rows.var() * np.log(len(rows))

        def total(starts: tuple) -> float:
            parts = [np.concatenate(days[a:b]) for a, b in zip(starts, [*starts[1:], len(days)])]
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(starts) - 1)
        every = [(0, *c) for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
        found = periods(*(np.array([f(d) for d in days]) for f in (len, np.sum, lambda d: (d ** 2).sum())))
        assert total(tuple(found)) == pytest.approx(min(map(total, every)), abs=1e-6)


def test_planted_shifts_are_found_and_steady_series_stay_whole(spark):
    start, rng = datetime.date(2022, 1, 1), random.Random(8)
    rows = [(code, start + datetime.timedelta(d), rng.gauss(level(d), 4.0)) for code, level in
            [("A1", lambda d: 5 if d < 100 else 25), (None, lambda d: 5)] for d in range(200) for _ in range(3)]
    rows += [("C3", start, 7.0), ("C3", start + datetime.timedelta(9), 7.0)]
    found = level_periods(spark.createDataFrame(rows, "code string, day date, delay double"), ["code"], "day", "delay").collect()
    assert sorted((r["code"] or "", r["first_date"], r["arrivals"]) for r in found) == [
        ("", start, 600), ("A1", start, 300), ("A1", start + datetime.timedelta(100), 300), ("C3", start, 2)]


def test_similar_pairs_equal_comparing_all(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abC é,", k=rng.randint(0, 9))) for _ in range(150)]
    parts = lambda t: {t.lower()[k:k + 3] for k in range(max(1, len(t) - 2))}
    expected = {(a, b) for a in texts[:80] for b in texts[80:] if 2 * len(parts(a) & parts(b)) >= len(parts(a) | parts(b))}
    sides = [spark.createDataFrame([(t,) for t in side], "x string") for side in (texts[:80], texts[80:])]
    assert {(r["text"], r["name"]) for r in similar_pairs(*sides, 0.5).collect()} == expected
