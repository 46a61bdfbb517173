"""Cleaning and route statistics on small hand-built raw rows, odd rows included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail.functions import convert
from contrail.operators.cleaning import dedup, nullify_tokens, silver
from contrail.operators.route_stats import curated_gold, direct_gold
from contrail.schema import CURATED, DIRECT, RAW_COLUMNS, RAW_SCHEMA


def raw_row(**values):
    base = {c: None for c in RAW_COLUMNS}
    base.update(FL_DATE="2023-01-05", AIRLINE="Carrier One", AIRLINE_CODE="C1", FL_NUMBER="100",
                ORIGIN="AA1", ORIGIN_CITY="Alpha, ST", DEST="BB2", DEST_CITY="Beta, ST", CRS_DEP_TIME="0900",
                CRS_ARR_TIME="1100", DEP_DELAY="5.0", ARR_DELAY="20.0", DISTANCE="700.0", CANCELLED="0.0",
                DIVERTED="0.0")
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_nullify_tokens_exact_and_idempotent(spark):
    df = frame(spark, [raw_row(DEP_TIME=t) for t in ["NaN", " NaN", "Nan", "NONE", "", "nan", "-1.#IND", "12.0"]])
    once = nullify_tokens(df)
    got = [r.DEP_TIME for r in once.collect()]
    assert got == [None, " NaN", "Nan", "NONE", None, None, None, "12.0"]
    assert sorted(map(str, nullify_tokens(once).collect())) == sorted(map(str, once.collect()))


def test_curated_silver_merges_number_spellings_and_dropped_columns(spark):
    rows = [raw_row(), raw_row(ARR_DELAY="20", DEP_DELAY="5"), raw_row(TAXI_OUT="9.0"), raw_row(ARR_DELAY="NaN")]
    s = silver(frame(spark, rows), CURATED)
    assert s.count() == 2
    assert s.schema["arr_delay"].dataType.simpleString() == "decimal(18,6)"
    assert s.schema["crs_dep_time"].dataType.simpleString() == "int"
    assert {r.crs_dep_time for r in s.collect()} == {900}


def test_direct_silver_keeps_rows_differing_after_conversion(spark):
    rows = [raw_row(), raw_row(), raw_row(ARR_DELAY="20"), raw_row(TAXI_OUT="9.0")]
    s = silver(frame(spark, rows), DIRECT)
    assert s.count() == 3  # exact repeat removed; number spelling and dropped column keep rows apart
    assert "crs_elapsed_time" not in s.columns
    assert s.columns.index("air_time") < s.columns.index("elapsed_time")


def test_required_fields_and_date_shape(spark):
    rows = [raw_row(FL_DATE=None), raw_row(AIRLINE=None), raw_row(ORIGIN=None), raw_row(DEST=None),
            raw_row(FL_DATE="2023-1-5"), raw_row(FL_DATE="2023-01-05 00:00"), raw_row(AIRLINE=""),
            raw_row(AIRLINE="NaN"), raw_row(FL_DATE="2023-01-05\n")]
    for profile in (CURATED, DIRECT):  # a date with a final line break is no date for either
        assert len(silver(frame(spark, rows), profile).collect()) == 2
    assert sorted(r.airline for r in silver(frame(spark, rows), CURATED).collect()) == ["", "NaN"]


@pytest.mark.parametrize("bad", [{"FL_DATE": "2023-02-30"}, {"FL_NUMBER": "12.0"}, {"ARR_DELAY": "abc"},
                                 {"CRS_DEP_TIME": "NaN"}, {"DISTANCE": "nan"}])
def test_curated_conversion_failure_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="cannot convert|CAST|cast"):
        silver(frame(spark, [raw_row(**bad)]), CURATED).collect()


def test_curated_gold_rounding_null_keys_and_hidden_groups(spark):
    rows = [raw_row(FL_NUMBER=str(i), ARR_DELAY=str(d) + ".0") for i, d in enumerate([1, 2] * 4 + [2, 2])]
    rows += [raw_row(FL_NUMBER=str(100 + i), DEST_CITY=None) for i in range(10)]
    rows += [raw_row(FL_NUMBER=str(200 + i), DEST="CC3", ARR_DELAY="NaN", CANCELLED="1.0") for i in range(12)]
    g = curated_gold(silver(frame(spark, rows), CURATED)).collect()
    by_dest = {(r.dest, r.dest_city): r for r in g}
    assert ("CC3", "Beta, ST") not in by_dest  # a group without any arrival delay is hidden
    main = by_dest[("BB2", "Beta, ST")]
    assert main.total_flights == 10 and main.avg_arr_delay_min == Decimal("1.60")
    assert by_dest[("BB2", None)].total_flights == 10
    assert main.cancellation_rate_pct == Decimal("0.00")


def test_half_away_from_zero(spark):
    rows = [raw_row(FL_NUMBER=str(i), ARR_DELAY=v) for i, v in enumerate(["-1.0", "-2.0"] + ["-1.0"] * 6 + ["-2.0", "-2.0"])]
    rows += [raw_row(FL_NUMBER=str(50 + i), ARR_DELAY="-1.0", ORIGIN="ZZ9") for i in range(7)]
    rows += [raw_row(FL_NUMBER=str(60 + i), ARR_DELAY="-2.0", ORIGIN="ZZ9") for i in range(1)]
    g = {r.origin: r for r in curated_gold(silver(frame(spark, rows), CURATED), min_rows=8).collect()}
    assert g["AA1"].avg_arr_delay_min == Decimal("-1.30")
    assert g["ZZ9"].avg_arr_delay_min == Decimal("-1.13")  # -1.125 rounds away from zero


def test_direct_gold_counts_repeats_and_reads_dates_leniently(spark):
    rows = [raw_row()] * 6 + [raw_row(FL_DATE="2023-1-4")] * 2 + [raw_row(FL_DATE="2023-01-09 00:00")] * 2
    rows += [raw_row(FL_DATE="2023/01/01")]
    g = direct_gold(frame(spark, rows)).collect()
    assert len(g) == 1
    r = g[0]
    assert r.total_flights == 11
    assert str(r.first_flight_date) == "2023-01-04" and str(r.last_flight_date) == "2023-01-09"
    assert r.total_cancelled == 0.0 and r.cancellation_rate_pct == 0.0


def test_dedup_treats_nulls_as_equal(spark):
    rows = [raw_row(DEP_TIME=None)] * 3 + [raw_row(DEP_TIME="")]
    assert dedup(frame(spark, rows)).count() == 2


def test_lenient_and_strict_date_readings(spark):
    texts = ["2023-01-05", "2023-1-5", "2023-02-30", "2023-01-05 10:00", "2023/01/05", "", None, "20230105"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(convert.lenient_date(F.col("t")).cast("string").alias("l"),
                    convert.real_date(F.col("t")).cast("string").alias("s")).collect()
    assert [r.l for r in got] == ["2023-01-05", "2023-01-05", None, "2023-01-05", None, None, None, None]
    assert [r.s for r in got] == ["2023-01-05", None, None, None, None, None, None, None]


def test_legacy_date_reads_as_sparks_legacy_parser(spark):
    texts = ["2021-3-7", "21-3-7", "2021-003-07", "2021-03-071", " 2021- 3-7", "2021 -3-7", "-2021-3-7", "2021--3-7",
             "0-1-1", "2021-02-29", "2020-02-29x", "2021-3", "2021-3-7 00:00", "20210307", "", None]
    texts += [f"{a}{year}-{b}{month}-{b}{day}{c}" for year in (1583, 2000, 2021, 9999) for month in (0, 2, 12, 13)
              for day in (0, 1, 28, 29, 30, 31, 32) for a in ("", "0", " ") for b in ("", "0", " ", "-") for c in ("", "-1", "Z")]
    legacy = spark.newSession()
    legacy.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    legacy.conf.set("spark.sql.ansi.enabled", "false")
    rows = [(t,) for t in texts]
    expected = legacy.createDataFrame(rows, "t string").select("t", F.to_date("t", "yyyy-MM-dd")).collect()
    assert spark.createDataFrame(rows, "t string").select("t", convert.legacy_date(F.col("t"))).collect() == expected
