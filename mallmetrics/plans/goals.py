"""Goal tables: month-by-year actuals next to the monthly sums of each
scenario's forecast for the target year, and a blank column for the goal the
business sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.plans import forecasts as FC
from mallmetrics.plans.contacts import wifi_month_year_actuals
from mallmetrics.plans.members import new_member_month_year_actuals
from mallmetrics.plans.receipts import receipts_month_year_actuals
from mallmetrics.plans.sales import revenue_month_year_actuals
from mallmetrics.plans.traffic import traffic_month_year_actuals
from mallmetrics.plans.web import web_sessions_month_year_actuals
from mallmetrics.sources import write_csv

TARGET_YEAR = 2022


def forecast_by_month(fc: DataFrame, columns: dict[str, str], year: int = TARGET_YEAR,
                      keys: list[str] | None = None, clamp_negative: bool = False) -> DataFrame:
    """Sum of yhat per month of `year` for each label in `columns`
    ({label: output column}); with `clamp_negative`, negative daily
    forecasts count as zero.  A null forecast day makes its month null."""
    keys = keys or []
    yhat = F.when(F.col("yhat") <= 0, F.lit(0.0)).otherwise(F.col("yhat")) if clamp_negative else F.col("yhat")
    f = fc.where((F.year("ds") == year) & F.col("label").isin(list(columns))).select(
        *keys, F.month("ds").cast("int").alias("month_num"), "label", yhat.alias("v"))
    aggs = []
    for label, out in columns.items():
        is_l = F.col("label") == label
        aggs.append(F.when(F.count(F.when(is_l & F.col("v").isNull(), 1)) == 0,
                           F.sum(F.when(is_l, F.col("v")))).alias(out))
    return f.groupBy(*keys, "month_num").agg(*aggs)


def goal_table(actuals: DataFrame, fc: DataFrame, columns: dict[str, str], keys: list[str] | None = None,
               clamp_negative: bool = False, year: int = TARGET_YEAR) -> DataFrame:
    """Actual month rows joined (left, on month and keys) with forecast month sums."""
    keys = keys or []
    monthly = forecast_by_month(fc, columns, year, keys=keys, clamp_negative=clamp_negative)
    base = actuals.drop("business_goal")
    out = base.join(monthly, [*keys, "month_num"], "left")
    return out.select(*base.columns, *columns.values(), F.lit(None).cast("double").alias("business_goal"))


def traffic_goal_table(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic actuals with 2022 monthly sums of the High, Low and Mid scenarios."""
    return goal_table(traffic_month_year_actuals(spark, tables), FC.traffic_forecast_scenarios(spark, tables),
                      {"High": "fc2022_high", "Low": "fc2022_low", "Mid": "fc2022_mid"})


def wifi_goal_table(spark: SparkSession, tables: str) -> DataFrame:
    """Wifi actuals with 2022 monthly sums of scenarios M1-M4."""
    return goal_table(wifi_month_year_actuals(spark, tables), FC.wifi_forecast_scenarios(spark, tables),
                      {f"M{i}": f"fc2022_m{i}" for i in range(1, 5)})


def receipts_goal_table(spark: SparkSession, tables: str) -> DataFrame:
    """Receipt-customer actuals with 2022 monthly sums of scenarios M1-M4."""
    return goal_table(receipts_month_year_actuals(spark, tables), FC.receipts_forecast_scenarios(spark, tables),
                      {f"M{i}": f"fc2022_m{i}" for i in range(1, 5)})


def revenue_goal_table(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue actuals with 2022 monthly High, Low and Mid scenario forecasts."""
    return goal_table(revenue_month_year_actuals(spark, tables), FC.revenue_forecast_scenarios(spark, tables),
                      {"High": "fc2022_high", "Low": "fc2022_low", "Mid": "fc2022_mid"})


def web_sessions_goal_table(spark: SparkSession, tables: str) -> DataFrame:
    """Web-session actuals with 2022 monthly Flat, High and Mid scenario forecasts."""
    return goal_table(web_sessions_month_year_actuals(spark, tables),
                      FC.web_sessions_forecast_scenarios(spark, tables),
                      {"Flat": "fc2022_flat", "High": "fc2022_high", "Mid": "fc2022_mid"})


def new_member_goal_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Center and web goal tables in one frame (keyed by web_cent): actual new
    memberships and zero-clamped 2022 forecasts of the three scenarios of each
    channel (fc2022_m1 = linear with shock, m2 = saturating with shock,
    m3 = pre-2020 history)."""
    fc = FC.new_member_forecast_scenarios(spark, tables).withColumn(
        "web_cent", F.when(F.col("series_id") == "members_web", "Web").otherwise("Center"))
    fc = fc.withColumn("label", F.regexp_replace("label", "[CW]$", ""))
    return goal_table(new_member_month_year_actuals(spark, tables), fc,
                      {"M1": "fc2022_m1", "M2": "fc2022_m2", "M3": "fc2022_m3"}, keys=["web_cent"],
                      clamp_negative=True)


def export_new_member_goals(df: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the center and web goal tables as two CSV files."""
    out = {}
    for channel in ["Center", "Web"]:
        suffix = channel[0]
        t = df.where(F.col("web_cent") == channel).drop("web_cent")
        for i in (1, 2, 3):
            t = t.withColumnRenamed(f"fc2022_m{i}", f"fc2022_m{i}{suffix.lower()}")
        out[channel] = write_csv(t.orderBy("month_num"), f"{out_dir.rstrip('/')}/new_member_{channel.lower()}")
    return out
