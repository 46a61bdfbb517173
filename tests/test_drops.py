"""Delivered CSV lines: field splitting, header binding, validation, manifests and resends."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import csvtext
from contrail.operators import drops as D
from contrail.schema import EXPECTED_HEADER, RAW_COLUMNS

T0 = dt.datetime(2023, 2, 3, 4, 5, 6)


def lines(spark, files):
    """files: {path: (delivered_at, [line, ...])} -> a flight_drops-shaped DataFrame."""
    rows = [(p, i + 1, text, t) for p, (t, ls) in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "path string, line_no int, line string, delivered_at timestamp")


def record(**over):
    vals = {c: "" for c in RAW_COLUMNS}
    vals.update(FL_DATE="2023-01-05", AIRLINE="Carrier One", AIRLINE_CODE="C1", FL_NUMBER="100", ORIGIN="AA1",
                DEST="BB2", CRS_DEP_TIME="900", CRS_ARR_TIME="1100", DEP_DELAY="5.0", ARR_DELAY="NaN",
                CANCELLED="0.0", DIVERTED="0.0")
    vals.update(over)
    return [vals[c] for c in RAW_COLUMNS]


def csv_line(fields):
    def q(f):
        return '"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f
    return ",".join(q(f) for f in fields)


def test_split_and_unquote(spark):
    rows = [('a,"b,""c""",,d',), ('"",x',), ('plain',), (',"x, y",z',), ('',), ('a,"open, to the end',)]
    df = spark.createDataFrame(rows, "line string")
    got = [r.f for r in df.select(csvtext.parse_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", 'b,"c"', None, "d"], [None, "x"], ["plain"], [None, "x, y", "z"], [None],
                   ["a", '"open, to the end']]


def test_binding_by_header_name_handles_order_case_and_bom(spark):
    swapped = list(RAW_COLUMNS)
    i, j = swapped.index("ELAPSED_TIME"), swapped.index("AIR_TIME")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    rec = record(ELAPSED_TIME="120.0", AIR_TIME="100.0", AIRLINE='Redrock "R", LLC')
    by_swapped = [rec[RAW_COLUMNS.index(c)] for c in swapped]
    files = {
        "landing/flights/2023/01/a.csv": (T0, [EXPECTED_HEADER, csv_line(rec)]),
        "landing/flights/2023/01/b.csv": (T0, [",".join(c.lower() for c in swapped), csv_line(by_swapped)]),
        "landing/flights/2023/01/c.csv": (T0, ["﻿" + EXPECTED_HEADER, csv_line(rec), "", csv_line(rec[:5])]),
    }
    out = D.records_by_name(lines(spark, files), keep_source=True).collect()
    assert len(out) == 4
    full = [r for r in out if r.source_line_no == 2]
    assert {(r.ELAPSED_TIME, r.AIR_TIME, r.AIRLINE) for r in full} == {("120.0", "100.0", 'Redrock "R", LLC')}
    short = [r for r in out if r.source_line_no == 4][0]
    assert short.FL_NUMBER is None and short.AIRLINE_CODE == "C1" and short.DEP_TIME is None


def test_binding_by_position_nulls_tokens_and_drops_extra_fields(spark):
    rec = record(DEP_TIME="NA", TAXI_OUT=" NaN")
    files = {"landing/flights/2023/01/a.csv": (T0, ["whatever header", csv_line(rec + ["extra", "more"])])}
    out = D.records_by_position(lines(spark, files)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.DEP_TIME is None and r.TAXI_OUT == " NaN" and r.ARR_DELAY is None and r.WHEELS_OFF is None


def test_line_validation_reasons_in_order(spark):
    good = record()
    cases = [
        csv_line(good),
        "   ",
        csv_line(good[:31]),
        csv_line(record(ORIGIN="")),
        csv_line(record(FL_DATE="2023-02-30")),
        csv_line(record(FL_DATE="2023-2-3")),
        csv_line(record(DEP_DELAY="1e5")),
        csv_line(record(FL_NUMBER="12.0")),
        csv_line(record(ORIGIN="", FL_DATE="bad")),
        "# end of extract",
    ]
    files = {"landing/flights/2023/01/a.csv": (T0, [EXPECTED_HEADER] + cases)}
    got = {r.line_no: r.reason for r in D.classify_lines(lines(spark, files)).collect()}
    assert [got[i] for i in range(2, 12)] == [None, "blank", "field_count", "missing_required", "bad_date",
                                              "bad_date", "bad_number", "bad_number", "missing_required",
                                              "field_count"]


def test_header_issues(spark):
    hs = [EXPECTED_HEADER, "﻿" + EXPECTED_HEADER, EXPECTED_HEADER.lower(),
          ",".join(reversed(RAW_COLUMNS)), "FL_DATE,AIRLINE"]
    df = spark.createDataFrame([(h,) for h in hs], "line string")
    got = [r.i for r in df.select(D.header_issue(F.col("line")).alias("i")).collect()]
    assert got == ["none", "byte_order_mark", "case", "order", "other"]


def test_manifest_late_rows_and_resends(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=1)
    body = [EXPECTED_HEADER, csv_line(record(FL_DATE="2022-12-30")), csv_line(record()), ""]
    files = {
        "landing/flights/2023/01/a.csv": (t1, body),
        "landing/flights/2023/01/a-resend.csv": (t2, body),
        "landing/flights/2023/01/b.csv": (t3, body),
        "landing/flights/2023/01/c.csv": (t3, body[:2] + [csv_line(record(FL_NUMBER="7"))]),
    }
    drops = lines(spark, files)
    man = {r.path: r for r in D.manifest(drops).collect()}
    a = man["landing/flights/2023/01/a.csv"]
    assert (a.lines, a.records, a.header_ok, str(a.file_month)) == (4, 2, True, "2023-01-01")
    late = {r.path: r.late_records for r in D.late_records(drops).collect()}
    assert late == {p: 1 for p in files}
    resent = {r.path: r.original_path for r in D.resent_files(drops).collect()}
    # a and b share content; a was delivered first, so both later copies point to it
    assert resent == {"landing/flights/2023/01/a-resend.csv": "landing/flights/2023/01/a.csv",
                      "landing/flights/2023/01/b.csv": "landing/flights/2023/01/a.csv"}


def test_validated_load_splits_every_data_line(spark, small_dir):
    from contrail.plans import drop_reports
    from contrail.sources import catalog, tables
    catalog.ensure_namespace(spark, "quarantinetest")
    drops = tables.flight_drops(spark, small_dir)
    counts = drop_reports.load_validated_drops(spark, drops, "quarantinetest.valid", "quarantinetest.rejected")
    data_lines = drops.where(F.col("line_no") > 1).count()
    assert counts["valid"] + counts["rejected"] == data_lines
    assert counts["rejected"] == drop_reports.csv_line_validation(spark, small_dir).count()
    assert spark.table("quarantinetest.rejected").columns == ["path", "line_no", "reason", "line"]
    assert spark.table("quarantinetest.valid").columns == list(RAW_COLUMNS)
