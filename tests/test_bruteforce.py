"""Queries without SQL checked against plain-Python versions over the small tables."""

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from contrail.plans import drop_reports, gold_reports, raw_reports
from contrail.schema import EXPECTED_HEADER, NA_TOKENS, RAW_COLUMNS
from tests.helpers import assert_same_rows, duck
from contrail.plans import plain_sql


def drops_by_file(base):
    t = pq.read_table(f"{base}/flight_drops.parquet").to_pylist()
    files = defaultdict(list)
    for r in t:
        files[r["path"]].append(r)
    for p in files:
        files[p].sort(key=lambda r: r["line_no"])
    return files


def fields_of(line):
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True)) if line else [""]


def real_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_bronze_loads_match_python_csv(spark, small_dir):
    by_name, by_pos = [], []
    for path, rows in drops_by_file(small_dir).items():
        names = [n.upper() for n in fields_of(rows[0]["line"].lstrip("﻿"))]
        for r in rows[1:]:
            if r["line"] == "":
                continue
            f = fields_of(r["line"])
            rec = {}
            for c in RAW_COLUMNS:
                i = names.index(c) if c in names else -1
                v = f[i] if 0 <= i < len(f) else None
                rec[c] = None if v == "" else v
            by_name.append([rec[c] for c in RAW_COLUMNS])
            pos = [(f[i] if i < len(f) else None) for i in range(32)]
            by_pos.append([None if v is None or v in NA_TOKENS else v for v in pos])
    assert_same_rows(drop_reports.bronze_load_direct(spark, small_dir), by_name_frame(by_name))
    assert_same_rows(drop_reports.bronze_load_curated(spark, small_dir), by_name_frame(by_pos))


def by_name_frame(rows):
    import pandas as pd
    return pd.DataFrame(rows, columns=list(RAW_COLUMNS))


def reason_of(line):
    if re.fullmatch(r"\s*", line):
        return "blank"
    f = fields_of(line)
    if len(f) != 32:
        return "field_count"
    if any(f[i - 1] == "" for i in (1, 2, 7, 9)):
        return "missing_required"
    if real_date(f[0]) is None:
        return "bad_date"
    if any(f[i - 1] and not (re.fullmatch(r"[+-]?\d+", f[i - 1]) and -2**31 <= int(f[i - 1]) < 2**31) for i in (6, 11, 18)):
        return "bad_number"
    for i in (12, 13, 19, 20, 21, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32):
        v = f[i - 1]
        if not (v == "" or v == "NaN" or re.fullmatch(r"[+-]?\d+(\.\d+)?", v)):
            return "bad_number"
    return None


def test_line_validation_matches_python(spark, small_dir):
    expected = []
    for path, rows in drops_by_file(small_dir).items():
        for r in rows[1:]:
            reason = reason_of(r["line"])
            if reason:
                expected.append([path, r["line_no"], reason])
    import pandas as pd
    assert_same_rows(drop_reports.csv_line_validation(spark, small_dir),
                     pd.DataFrame(expected, columns=["path", "line_no", "reason"]))


def test_manifest_headers_and_late_rows_match_python(spark, small_dir):
    import pandas as pd
    manifest, headers, late = [], [], []
    upper_sorted = sorted(RAW_COLUMNS)
    for path, rows in drops_by_file(small_dir).items():
        y, m = re.search(r"(\d{4})/(\d{2})/[^/]*$", path).groups()
        month = dt.date(int(y), int(m), 1)
        at = rows[0]["delivered_at"]
        head = rows[0]["line"]
        manifest.append([path, month, at, len(rows), sum(1 for r in rows[1:] if r["line"] != ""),
                         max(len(r["line"]) for r in rows), head == EXPECTED_HEADER])
        if head == EXPECTED_HEADER:
            issue = None
        elif head.startswith("﻿") and head[1:] == EXPECTED_HEADER:
            issue = "byte_order_mark"
        elif head.upper() == EXPECTED_HEADER:
            issue = "case"
        elif sorted(head.upper().split(",")) == upper_sorted:
            issue = "order"
        else:
            issue = "other"
        if issue:
            headers.append([path, issue, at])
        dates = [real_date(r["line"].split(",")[0]) for r in rows[1:]]
        early = [d for d in dates if d is not None and d < month]
        if early:
            late.append([path, month, len(early), min(early), at])
    assert_same_rows(drop_reports.drop_file_manifest(spark, small_dir), pd.DataFrame(manifest))
    assert_same_rows(drop_reports.csv_header_conformance(spark, small_dir), pd.DataFrame(headers))
    assert_same_rows(drop_reports.late_row_report(spark, small_dir), pd.DataFrame(late))


def test_date_shapes_and_reject_reasons_match_python(spark, odd_dir):
    import pandas as pd
    texts = [r["FL_DATE"] for r in pq.read_table(f"{odd_dir}/flights.parquet", columns=["FL_DATE"]).to_pylist()]
    rows, values = Counter(), defaultdict(set)
    for t in texts:
        if t is None:
            shape = "null"
        elif real_date(t):
            shape = "strict"
        else:
            m = re.match(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
            ok = False
            if m:
                try:
                    dt.date(*map(int, m.groups()))
                    ok = True
                except ValueError:
                    ok = False
            shape = "lenient" if ok else "invalid"
        rows[shape] += 1
        if t is not None:
            values[shape].add(t)
    expected = pd.DataFrame([[s, n, len(values[s])] for s, n in rows.items()])
    assert_same_rows(raw_reports.date_shape_audit(spark, odd_dir), expected)


def test_profile_diff_matches_both_gold_statements(spark, small_dir):
    import math
    con = duck(small_dir)
    keys = ["airline", "airline_code", "origin", "origin_city", "dest", "dest_city"]
    cur = {tuple(r[:6]): r for r in con.execute(plain_sql.gold_curated_sql()).fetchall()}
    dct = {tuple(r[:6]): r for r in con.execute(plain_sql.GOLD_DIRECT_SQL).fetchall()}
    expected = []

    def val(row, i):
        return None if row is None or row[i] is None else float(row[i])

    for k in set(cur) | set(dct):
        c, d = cur.get(k), dct.get(k)
        cf, df_ = (c[6] if c else None), (d[6] if d else None)
        ca, da = val(c, 8), val(d, 8)
        cc, dc = val(c, 15), val(d, 15)

        def differ(a, b):
            return (a is None) != (b is None) or (a is not None and not math.isclose(a, b, abs_tol=1e-9))
        if c is None or d is None or cf != df_ or differ(ca, da) or differ(cc, dc):
            expected.append(list(k) + [c is not None, d is not None, cf, df_, ca, da, cc, dc])
    import pandas as pd
    got = gold_reports.profile_gold_diff(spark, small_dir)
    assert got.columns[:6] == keys
    assert_same_rows(got, pd.DataFrame(expected))


def test_stream_route_stats_match_python(spark, small_dir):
    import pandas as pd
    from contrail.plans import stream_jobs
    acc = {}
    for path, rows in drops_by_file(small_dir).items():
        names = [n.upper() for n in fields_of(rows[0]["line"].lstrip("﻿"))]
        for r in rows[1:]:
            if r["line"] == "" or reason_of(r["line"]) is not None:
                continue
            f = fields_of(r["line"])
            rec = {c: (f[names.index(c)] if c in names and names.index(c) < len(f) else "") for c in RAW_COLUMNS}
            key = tuple(rec[c] or None for c in ("AIRLINE_CODE", "ORIGIN", "DEST"))
            a = acc.setdefault(key, [0, 0, 0, 0.0, None])
            a[0] += 1
            if rec["CANCELLED"] not in ("", "NaN") and float(rec["CANCELLED"]) == 1:
                a[1] += 1
            if rec["ARR_DELAY"] not in ("", "NaN"):
                a[2] += 1
                a[3] += float(rec["ARR_DELAY"])
            a[4] = r["delivered_at"] if a[4] is None else max(a[4], r["delivered_at"])
    expected = pd.DataFrame([list(k) + [a[0], a[1], a[2], (a[3] / a[2]) if a[2] else None, a[4]]
                             for k, a in acc.items()])
    assert_same_rows(stream_jobs.stream_route_stats(spark, small_dir), expected)


def test_validated_refresh_matches_sql_over_python_records(spark, small_dir):
    import duckdb
    import pandas as pd
    from contrail.plans import ingest
    recs = []
    for path, rows in drops_by_file(small_dir).items():
        names = [n.upper() for n in fields_of(rows[0]["line"].lstrip("﻿"))]
        for r in rows[1:]:
            if r["line"] == "" or reason_of(r["line"]) is not None:
                continue
            f = fields_of(r["line"])
            rec = [f[names.index(c)] if c in names and names.index(c) < len(f) else None for c in RAW_COLUMNS]
            recs.append([None if v == "" else v for v in rec])
    valid = pd.DataFrame(recs, columns=list(RAW_COLUMNS), dtype=object)
    con = duckdb.connect()
    con.register("flights", valid)
    expected = con.execute(plain_sql.gold_curated_sql()).df()
    assert_same_rows(ingest.validated_drop_refresh(spark, small_dir), expected)


def _network_edges(small_dir):
    con = duck(small_dir)
    rows = con.execute(f"WITH {plain_sql.SILVER_CURATED_CTE} SELECT origin, dest FROM silver").fetchall()
    nodes = sorted({x for r in rows for x in r if x is not None})
    edges = Counter((o, d) for o, d in rows if o is not None and d is not None and o != d)
    return nodes, edges


def test_components_on_flights_match_union_find(spark, small_dir):
    from contrail.plans import network_reports
    nodes, edges = _network_edges(small_dir)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    import pandas as pd
    expected = pd.DataFrame([[n, min(members[find(n)]), len(members[find(n)])] for n in nodes])
    assert_same_rows(network_reports.airport_connectivity_components(spark, small_dir), expected)


def test_hub_rank_on_flights_matches_dense_power_iteration(spark, small_dir):
    import numpy as np
    from contrail.plans import network_reports
    nodes, edges = _network_edges(small_dir)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] = c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.ones(n) / n
    for _ in range(3000):
        nxt = 0.15 / n + 0.85 * (s @ p + s[out == 0].sum() / n)
        if np.abs(nxt - s).sum() < 1e-15:
            s = nxt
            break
        s = nxt
    got = {r.airport_code: (r.score, r.rank) for r in network_reports.airport_hub_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for node in nodes:
        assert abs(got[node][0] - s[idx[node]]) <= 1e-9 * max(1.0, s[idx[node]]) + 1e-12
        assert got[node][1] == 1 + sum(1 for m in nodes if got[m][0] > got[node][0])


def test_layer_row_counts_equal_each_stage_counted_alone(spark, odd_dir):
    from pyspark.sql import functions as F
    from contrail.operators.cleaning import dedup, require, silver
    from contrail.operators.route_stats import curated_gold, direct_gold
    from contrail.schema import CURATED, DIRECT
    from contrail.sources import tables
    raw = tables.flights(spark, odd_dir)
    keys = ["airline", "airline_code", "origin", "origin_city", "dest", "dest_city"]
    expected = dict(
        raw_rows=raw.count(), required_rows=require(raw).count(),
        shaped_rows=require(raw).where(F.col("FL_DATE").rlike(r"^\d{4}-\d{2}-\d{2}\z")).count(),
        distinct_raw_rows=dedup(raw.select(*RAW_COLUMNS)).count(), silver_direct_rows=silver(raw, DIRECT).count(),
        silver_curated_rows=silver(raw, CURATED).count(),
        curated_groups=silver(raw, CURATED).select(*keys).distinct().count(),
        gold_direct_rows=direct_gold(raw).count(), gold_curated_rows=curated_gold(silver(raw, CURATED)).count())
    assert raw_reports.layer_row_counts(spark, odd_dir).first().asDict() == expected
