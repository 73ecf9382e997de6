"""Laws that the review tables keep on the shared tables, and display text on small numbers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mallmetrics.plans import receipts, reviews, traffic
from mallmetrics.sources import read_table
from tests.conftest import duck, table_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@SCALES
def test_monthly_traffic_equals_history_and_panel(spark, scale):
    tables = table_dir(scale)
    trends = reviews.kpi_monthly_trends(spark, tables).where("kpi = 'traffic'")
    months = {r.month: int(r.value) for r in trends.collect()}
    daily = traffic.traffic_daily_clean(spark, tables).groupBy(F.trunc("date", "month").alias("m")).agg(F.sum("traffic").alias("t"))
    assert months == {r.m: r.t for r in daily.collect()}
    panel = reviews.center_kpi_monthly(spark, tables)
    assert panel.groupBy("center_id", "month").count().where("count > 1").isEmpty()
    assert {r.month: r.t for r in panel.groupBy("month").agg(F.sum("traffic").alias("t")).where("t is not null").collect()} == months


def test_periods_of_the_supplied_day(spark):
    tables = table_dir("sf0.001")
    columns = ["period_type", "date_order", "start_date", "end_date", "period_year"]
    day = spark.sql("select date '2022-01-25' as run_day")
    supplied = read_table(spark, tables, "date_periods").select(columns)
    assert rows(reviews.reporting_periods(day).select(columns)) == rows(supplied)
    made = reviews.reporting_periods_for_days(spark, tables)
    assert made.groupBy("run_day").count().where("count <> 15").isEmpty()


@SCALES
def test_every_input_row_is_accounted_for(spark, scale, tmp_path):
    tables, folder = table_dir(scale), str(tmp_path / "quarantine")
    for _ in range(2):  # a rerun replaces what the first one wrote
        out = reviews.kpi_input_reconciliation(spark, tables, folder)
    totals = {r.source: r.n for r in out.groupBy("source").agg(F.sum("row_count").alias("n")).collect()}
    assert totals == {n: read_table(spark, tables, n).count() for n in ("receipts", "traffic_counts")}
    kept = out.where("reason = 'kept' and source = 'receipts'").agg(F.sum("row_count")).first()[0]
    assert kept == receipts.receipts_valid_clean(spark, tables).count()
    assert spark.read.parquet(folder).count() == out.where("reason <> 'kept'").agg(F.sum("row_count")).first()[0]


@SCALES
def test_comparable_leases_equal_a_self_join(spark, scale):
    from mallmetrics.plans.sales import LEASE_SALES_ENRICHED_SQL
    expected = duck(table_dir(scale)).sql(f"""
        WITH e AS ({LEASE_SALES_ENRICHED_SQL}), u AS (SELECT lease_key, categories, month, SUM(sales_1m) AS s FROM e
          WHERE sales_1m IS NOT NULL GROUP BY ALL)
        SELECT CAST(a.month AS DATE), COUNT(*), COUNT(b.s), SUM(CASE WHEN b.s IS NOT NULL THEN a.s END), SUM(b.s)
        FROM u a LEFT JOIN u b ON a.lease_key = b.lease_key AND a.categories = b.categories AND a.month = b.month + INTERVAL 1 YEAR
        GROUP BY 1 HAVING COUNT(b.s) > 0""").fetchall()
    found = reviews.comparable_lease_sales(spark, table_dir(scale)).where("category = 'Portfolio'")
    assert rows(found.select("month", "reporting_leases", "comp_leases", "sales", "sales_ly")) == sorted(expected, key=str)


def test_display_text(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("999.95", "-1250", "1049999999.9", "2500000")], "v decimal(29,4)")
    text = [tuple(r) for r in df.select(reviews.money_text(F.col("v"), 1), reviews.scaled_text(F.col("v"), 1, 3, "K")).collect()]
    assert text == [("$1,000.0", "1.0K"), ("-$1.3K", "-1.3K"), ("$1.0B", "1,050,000.0K"), ("$2.5M", "2,500.0K")]


def test_display_table_has_thirteen_rows_for_each_kpi(spark):
    shown = reviews.kpi_goal_display(spark, table_dir("odd"))
    assert {r.kpi: r["count"] for r in shown.groupBy("kpi").count().collect()} == dict.fromkeys(
        ("revenue", "receipts", "wifi", "web", "members_center", "members_web"), 13)
    assert shown.where("month_num = 13 and t2022 <> '-'").isEmpty()
