"""Route statistics from stored monthly figures equal those computed from the flights themselves."""

import datetime

import pytest
from pyspark.sql import functions as F

from contrail.operators.cleaning import silver
from contrail.operators.route_stats import curated_gold, monthly_figures
from contrail.plans import monthly
from contrail.schema import CURATED
from contrail.sources import catalog, tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    rows = silver(tables.flights(spark, f"{data_root}/sf0.001"), CURATED).persist()
    yield rows
    rows.unpersist()  # other tests look at the plans of the same rows


def test_any_span_equals_statistics_of_its_flights(spark, cleaned):
    catalog.ensure_namespace(spark, "monthlytest")
    monthly.replace_months(monthly_figures(cleaned), "monthlytest.spans")
    spans = [("2019-01-01", "2023-12-01"), ("2020-02-01", "2020-02-01"), ("2021-11-01", "2022-03-01"), ("2030-01-01", "2031-01-01")]
    for first, last in ((datetime.date.fromisoformat(a), datetime.date.fromisoformat(b)) for a, b in spans):
        rows = cleaned.where(F.trunc("fl_date", "month").between(first, last))
        for min_rows in (1, 10):
            expected = curated_gold(rows, min_rows)
            found = monthly.stats_between(spark, "monthlytest.spans", first, last, min_rows)
            assert found.schema.simpleString() == expected.schema.simpleString()
            assert_same_rows(found, expected.toPandas())


def test_replacing_a_month_changes_only_that_month(spark, cleaned):
    catalog.ensure_namespace(spark, "monthlytest")
    monthly.replace_months(monthly_figures(cleaned), "monthlytest.changes")
    march, april = datetime.date(2021, 3, 1), datetime.date(2021, 4, 1)
    month = F.trunc("fl_date", "month")
    changed = cleaned.where(month == march).withColumn("arr_delay", F.col("arr_delay") + 5)
    monthly.replace_months(monthly_figures(changed), "monthlytest.changes", [march, april])  # no flights are left in April
    after = cleaned.where(~month.isin(march, april)).unionByName(changed)
    stored = spark.table("monthlytest.changes")
    assert_same_rows(stored, monthly_figures(after).select(*stored.columns).toPandas())
