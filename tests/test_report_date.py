"""A refresh for a report date uses nothing that came later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mallmetrics.plans import forecasts, series
from mallmetrics.sources import read_table
from mallmetrics.sources.tables import KNOWN_ON, TablesOn
from tests.conftest import table_dir

DAY = dt.date(2021, 12, 25)


def test_tables_end_with_the_report_date(spark):
    tables = TablesOn(table_dir("sf0.001"), DAY)
    for name, column in KNOWN_ON.items():
        rows, every = read_table(spark, tables, name), read_table(spark, str(table_dir("sf0.001")), name)
        assert rows.agg(F.max(F.to_date(column))).first()[0] <= DAY
        assert rows.count() == every.where(F.col(column).isNull() | (F.to_date(column) <= F.lit(DAY))).count()
    assert read_table(spark, tables, "lease_sales").agg(F.max("date_key")).first()[0] == 20211130


def test_every_forecast_series_ends_with_the_report_date(spark):
    tables = TablesOn(table_dir("sf0.001"), DAY)
    last = {r.series_id: r.last for r in forecasts.all_series(spark, tables)[0].groupBy("series_id").agg(F.max("ds").alias("last")).collect()}
    assert set(last) == {"traffic", "wifi", "receipts", "revenue", "web", "members_center", "members_web"}
    assert max(last.values()) <= DAY


def test_a_plain_folder_keeps_all_rows(spark):
    tables = table_dir("sf0.001")
    assert series.web_series(spark, tables).agg(F.max("ds")).first()[0] > DAY


def test_holdout_overlay_covers_actuals_and_forecasts(spark):
    rows = forecasts.kpi_holdout_overlay(spark, table_dir("sf0.001")).toPandas()
    assert not rows.duplicated(["series", "model", "ds"]).any()
    assert set(rows[rows.series == "members_web"].model) == {"1W", "2W", "4W"}
    soon = rows[rows.holdout & rows.y.notna() & (rows.ds < dt.date(2022, 7, 1))]
    assert len(soon) and soon.yhat.notna().all()
    assert (rows[rows.series.str.startswith("members")].yhat.dropna() >= 0).all()
