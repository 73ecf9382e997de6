"""Daily (or monthly) KPI series as (series_id, ds, y), built from the cleaned tables.

These are the inputs of the forecasts, trend lines and hold-out overlays.
Values of zero are treated as missing where a zero means "not recorded"
(wifi and receipt customers), so they do not drag the fitted level down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.plans.contacts import wifi_daily_optins
from mallmetrics.plans.members import new_members_daily_by_channel
from mallmetrics.plans.receipts import receipts_daily_funnel
from mallmetrics.plans.sales import sales_monthly
from mallmetrics.plans.traffic import traffic_daily_clean
from mallmetrics.plans.web import web_sessions_daily_load
from mallmetrics.sources.tables import known_days

RECEIPTS_START = dt.date(2015, 1, 1)
MEMBERS_START = dt.date(2017, 1, 1)


def _series(df: DataFrame, tables: str, series_id: str, ds: str, y) -> DataFrame:
    return known_days(df, tables, ds).select(F.lit(series_id).alias("series_id"), F.col(ds).alias("ds"), y.cast("double").alias("y"))


def traffic_series(spark: SparkSession, tables: str) -> DataFrame:
    """Daily portfolio traffic."""
    daily = traffic_daily_clean(spark, tables).groupBy("date").agg(F.sum("traffic").alias("traffic"))
    return _series(daily, tables, "traffic", "date", F.col("traffic"))


def wifi_series(spark: SparkSession, tables: str) -> DataFrame:
    """Daily distinct wifi customers, zero as missing."""
    return _series(wifi_daily_optins(spark, tables), tables, "wifi", "date",
                   F.when(F.col("distc_cust") > 0, F.col("distc_cust")))


def receipts_series(spark: SparkSession, tables: str) -> DataFrame:
    """Daily unique receipt customers from 2015 on, zero as missing."""
    d = receipts_daily_funnel(spark, tables).where(F.col("date") >= F.lit(RECEIPTS_START))
    return _series(d, tables, "receipts", "date", F.when(F.col("uniq_cust") > 0, F.col("uniq_cust")))


def revenue_series(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly portfolio sales (month starts)."""
    return _series(sales_monthly(spark, tables), tables, "revenue", "month", F.col("sales"))


def web_series(spark: SparkSession, tables: str) -> DataFrame:
    """Daily web sessions (null stays missing)."""
    return _series(web_sessions_daily_load(spark, tables), tables, "web", "date", F.col("sessions"))


def member_series(spark: SparkSession, tables: str) -> DataFrame:
    """Daily new memberships per channel from 2017 ('members_center', 'members_web')."""
    d = (new_members_daily_by_channel(spark, tables)
         .where(F.col("web_cent").isin("Center", "Web") & (F.col("date") >= F.lit(MEMBERS_START))))
    return known_days(d, tables, "date").select(F.concat(F.lit("members_"), F.lower("web_cent")).alias("series_id"),
                    F.col("date").alias("ds"), F.col("new_mem_count").cast("double").alias("y"))


def local_regression_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Loess trend lines (span 0.75, degree 2) through daily portfolio traffic,
    daily unique receipt customers and daily web sessions."""
    from mallmetrics.operators.smoothing import local_regression
    traffic = (traffic_daily_clean(spark, tables).groupBy("date").agg(F.sum("traffic").alias("y"))
               .select(F.lit("traffic").alias("series"), "date", "y"))
    receipts = receipts_daily_funnel(spark, tables).select(F.lit("receipts").alias("series"), "date",
                                                           F.col("uniq_cust").alias("y"))
    web = (web_sessions_daily_load(spark, tables).where(F.col("sessions").isNotNull())
           .select(F.lit("web").alias("series"), "date", F.col("sessions").alias("y")))
    return local_regression(traffic.unionByName(receipts).unionByName(web))
