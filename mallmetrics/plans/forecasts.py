"""Scenario forecasts per KPI, the all-KPI scenario grid, and forecast views
(future frame, design frame, decomposition, hold-out overlay).

Each KPI has 3-4 scenarios: growth (linear / flat / saturating), with the
2020-2021 demand shock as a regressor on the full history, or trained on the
pre-2020 history only with a longer horizon.  Labels are what the goal tables
show.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.operators.forecast import (KEY, Scenario, block_slices, design, forecast, forecast_each, spec_frame,
                                            training_rows)
from mallmetrics.plans import series as S
from mallmetrics.plans.contacts import wifi_daily_optins
from mallmetrics.plans.members import new_members_daily_by_channel
from mallmetrics.plans.receipts import receipts_daily_funnel
from mallmetrics.plans.sales import sales_monthly
from mallmetrics.plans.traffic import traffic_daily_clean
from mallmetrics.session import checkpointed
from mallmetrics.sources.tables import day_of

CUTOFF = dt.date(2022, 1, 1)       # full-history models train before this date
PRE_SHOCK = dt.date(2020, 1, 1)    # pre-shock models train before this date
MEMBERS_START = dt.date(2017, 1, 1)


def _four(label_1: str, label_2: str, label_3: str, label_4: str, start=None, freq="D",
          short=365, long=1095) -> list[Scenario]:
    return [
        Scenario("M1", label_1, "linear", start, CUTOFF, short, freq, shock=True),
        Scenario("M2", label_2, "flat", start, CUTOFF, short, freq, shock=True),
        Scenario("M3", label_3, "linear", start, PRE_SHOCK, long, freq, shock=False),
        Scenario("M4", label_4, "flat", start, PRE_SHOCK, long, freq, shock=False),
    ]


TRAFFIC_SCENARIOS = _four("Low", "Mid", "High", "M4")
WIFI_SCENARIOS = _four("M1", "M2", "M3", "M4")
RECEIPTS_SCENARIOS = _four("M1", "M2", "M3", "M4", start=dt.date(2015, 1, 1))
REVENUE_SCENARIOS = _four("High", "Low", "Mid", "M4", freq="MS", short=24, long=36)
WEB_SCENARIOS = [
    Scenario("M1", "Mid", "linear", None, CUTOFF, 365, shock=True, changepoint_prior_scale=0.2),
    Scenario("M2", "Flat", "flat", None, CUTOFF, 365, shock=True),
    Scenario("M3", "High", "linear", None, PRE_SHOCK, 1095, shock=False),
]
MEMBER_CENTER_SCENARIOS = [
    Scenario("M1C", "M1C", "linear", MEMBERS_START, CUTOFF, 365, shock=True),
    Scenario("M2C", "M2C", "logistic", MEMBERS_START, CUTOFF, 365, shock=True, cap=1000.0, floor=20.0),
    Scenario("M3C", "M3C", "linear", MEMBERS_START, PRE_SHOCK, 1095, shock=False),
]
MEMBER_WEB_SCENARIOS = [
    Scenario("M1W", "M1W", "linear", MEMBERS_START, CUTOFF, 365, shock=True),
    Scenario("M2W", "M2W", "logistic", MEMBERS_START, CUTOFF, 365, shock=True, cap=110.0, floor=20.0),
    Scenario("M4W", "M3W", "logistic", MEMBERS_START, PRE_SHOCK, 1095, shock=False, cap=130.0, floor=20.0),
]
# Quick look at where traffic is heading: one linear model over the whole
# history, no holiday calendar and no shock regressor, one year ahead.
EXPLORATORY_TRAFFIC_SCENARIOS = [
    Scenario("M0", "Exploratory", "linear", None, None, 365, shock=False, holidays=False),
]


def for_year(scenarios: list[Scenario], year: int) -> list[Scenario]:
    """`scenarios` for the goals of `year`: full histories end with the year before, and every horizon covers the year."""
    out = []
    for s in scenarios:
        end = dt.date(year, 1, 1) if s.train_end == CUTOFF else min(s.train_end, dt.date(year, 1, 1))
        steps = (year + 1 - end.year) * 12 if s.freq == "MS" else (dt.date(year, 12, 31) - end).days + 1
        out.append(dataclasses.replace(s, train_end=end, horizon=max(s.horizon, steps)))
    return out


def _specs(series_id: str, scenarios: list[Scenario]) -> list[tuple[str, Scenario]]:
    return [(series_id, s) for s in scenarios]


def run_forecast(series: DataFrame, specs: list[tuple[str, Scenario]]) -> DataFrame:
    """Fit and score `specs`; the small aggregated series, read several times by
    the fit and the scoring, is computed once and checkpointed."""
    return forecast(checkpointed(series), specs)


def traffic_forecast_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Four traffic scenarios (Low, Mid, High, M4) over daily portfolio traffic."""
    return run_forecast(S.traffic_series(spark, tables), _specs("traffic", TRAFFIC_SCENARIOS))


def traffic_exploratory_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline traffic forecast: linear trend with yearly and weekly seasonality
    over all cleaned history (no holidays, no shock), scored over the history
    and 365 days past its last day, with components."""
    return run_forecast(S.traffic_series(spark, tables), _specs("traffic", EXPLORATORY_TRAFFIC_SCENARIOS))


def per_center_traffic_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """The four traffic scenarios fitted to the daily traffic of every center on its own, for goals of centers.

    One row per center, model (1 to 4) and day: the days it was fitted to, and
    365 days from 2022 on (models 3 and 4: 1,095 days from 2020 on)."""
    daily = checkpointed(traffic_daily_clean(spark, tables).select(
        F.col("center_id").cast("string").alias("series_id"), F.col("date").alias("ds"), F.col("traffic").cast("double").alias("y")))
    return forecast_each(daily, TRAFFIC_SCENARIOS).select(
        F.col("series_id").cast("long").alias("center_id"), F.substring("model", 2, 1).cast("int").alias("model"), "ds", "is_future",
        F.col("y").cast("long").alias("y"), "yhat", "yhat_lower", "yhat_upper")


def wifi_forecast_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Four scenarios over daily distinct wifi customers (zeros missing)."""
    return run_forecast(S.wifi_series(spark, tables), _specs("wifi", WIFI_SCENARIOS))


def receipts_forecast_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Four scenarios over daily unique receipt customers (zeros missing)."""
    return run_forecast(S.receipts_series(spark, tables), _specs("receipts", RECEIPTS_SCENARIOS))


def revenue_forecast_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Four monthly revenue scenarios (High, Low, Mid, M4), 24 or 36 months ahead."""
    return run_forecast(S.revenue_series(spark, tables), _specs("revenue", REVENUE_SCENARIOS))


def web_sessions_forecast_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Three web-session scenarios (Mid, Flat, High)."""
    return run_forecast(S.web_series(spark, tables), _specs("web", WEB_SCENARIOS))


def new_member_forecast_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Linear and saturating scenarios per channel over daily new memberships."""
    specs = _specs("members_center", MEMBER_CENTER_SCENARIOS) + _specs("members_web", MEMBER_WEB_SCENARIOS)
    return run_forecast(S.member_series(spark, tables), specs)


def all_series(spark: SparkSession, tables: str) -> tuple[DataFrame, list[tuple[str, Scenario]]]:
    series = (S.traffic_series(spark, tables).unionByName(S.wifi_series(spark, tables))
              .unionByName(S.receipts_series(spark, tables)).unionByName(S.revenue_series(spark, tables))
              .unionByName(S.web_series(spark, tables)).unionByName(S.member_series(spark, tables)))
    specs = (_specs("traffic", TRAFFIC_SCENARIOS) + _specs("wifi", WIFI_SCENARIOS)
             + _specs("receipts", RECEIPTS_SCENARIOS) + _specs("revenue", REVENUE_SCENARIOS)
             + _specs("web", WEB_SCENARIOS) + _specs("members_center", MEMBER_CENTER_SCENARIOS)
             + _specs("members_web", MEMBER_WEB_SCENARIOS))
    year = day_of(tables, CUTOFF).year
    return series, [(series_id, s) for series_id, scenario in specs for s in for_year([scenario], year)]


def kpi_scenario_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Every KPI x channel x scenario fitted and scored in one job, keyed by (series_id, model)."""
    series, specs = all_series(spark, tables)
    return run_forecast(series, specs)


def forecast_future_frame(spark: SparkSession, tables: str, horizons: tuple[int, ...] = (365, 1095)) -> DataFrame:
    """Per KPI series and horizon: history dates (before 2022) plus the horizon days after the last one."""
    hist = (S.traffic_series(spark, tables).where(F.col("ds") < F.lit(CUTOFF))
            .unionByName(S.receipts_series(spark, tables)
                         .where(F.col("ds").between(F.lit(dt.date(2015, 1, 1)), F.lit(dt.date(2021, 12, 31)))))
            .unionByName(S.wifi_series(spark, tables).where(F.col("ds") < F.lit(CUTOFF)))
            .unionByName(S.web_series(spark, tables).where(F.col("ds") < F.lit(CUTOFF)))
            .select("series_id", "ds"))
    each_horizon = F.explode(F.array(*[F.lit(int(x)) for x in horizons])).alias("horizon")
    past = hist.select("series_id", each_horizon, "ds", F.lit(False).alias("is_future"))
    last = hist.groupBy("series_id").agg(F.max("ds").alias("last")).select("series_id", "last", each_horizon)
    ahead = last.select("series_id", "horizon", F.explode(F.sequence(
        F.date_add("last", 1), F.date_add("last", F.col("horizon")))).alias("ds"), F.lit(True).alias("is_future"))
    return past.unionByName(ahead).withColumnRenamed("series_id", "series")


def _daily_kpis(spark, tables):
    series = (S.traffic_series(spark, tables).unionByName(S.receipts_series(spark, tables))
              .unionByName(S.wifi_series(spark, tables)).unionByName(S.web_series(spark, tables)))
    specs = (_specs("traffic", TRAFFIC_SCENARIOS) + _specs("receipts", RECEIPTS_SCENARIOS)
             + _specs("wifi", WIFI_SCENARIOS) + _specs("web", WEB_SCENARIOS))
    return series, specs


def forecast_feature_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Design columns of every training date of the daily KPI scenarios: scaled
    time, trend (offset, slope, changepoint hinges), yearly and weekly Fourier
    terms, holiday and shock indicators."""
    series, specs = _daily_kpis(spark, tables)
    rows = design(training_rows(series, spec_frame(spark, specs)))
    sl = block_slices()
    parts = {f"{name}_x": F.slice("x", lo + 1, hi - lo) for name, (lo, hi) in sl.items()}
    return rows.select(*KEY, "ds", "y", "t", *[c.alias(n) for n, c in parts.items()])


def forecast_decomposition(spark: SparkSession, tables: str) -> DataFrame:
    """Trend, holiday, weekly and yearly components of each daily scenario forecast;
    they add up to yhat."""
    series, specs = _daily_kpis(spark, tables)
    f = run_forecast(series, specs)
    return f.select(*KEY, "label", "ds", "is_future", "yhat", "trend", "holidays", "weekly", "yearly")


def forecast_holdout_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Actual daily traffic and web sessions full-joined to each scenario's
    forecast by date, marked 'train' before the scenario's cut-off, else 'holdout'."""
    series = S.traffic_series(spark, tables).unionByName(S.web_series(spark, tables))
    specs = _specs("traffic", TRAFFIC_SCENARIOS) + _specs("web", WEB_SCENARIOS)
    series = checkpointed(series)
    f = forecast(series, specs).select(*KEY, "label", "ds", "yhat", "yhat_lower", "yhat_upper")
    models = spec_frame(spark, specs).select(*KEY, "label", "train_end")
    actual = series.join(F.broadcast(models.select(*KEY)), "series_id").select(
        *KEY, "ds", F.col("y").alias("actual"))
    joined = actual.join(f.drop("label"), [*KEY, "ds"], "full_outer").join(F.broadcast(models), KEY, "left")
    return joined.select(*KEY, "label", "ds", "actual", "yhat", "yhat_lower", "yhat_upper",
                         F.when(F.col("ds") < F.col("train_end"), "train").otherwise("holdout").alias("split"))


def kpi_holdout_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Actual revenue, receipt customers, wifi customers and new members next to
    every scenario's forecast by date; `holdout` marks dates from the scenario's
    cut-off on.

    Zeros are actuals here, though the fits treat some of them as missing."""
    zero_kept = lambda df, name, ds, y: df.select(F.lit(name).alias("series_id"), F.col(ds).alias("ds"), F.col(y).cast("double").alias("y"))
    members = new_members_daily_by_channel(spark, tables).where(F.col("web_cent").isin("Center", "Web"))
    actual = checkpointed(
        zero_kept(sales_monthly(spark, tables), "revenue", "month", "sales")
        .unionByName(zero_kept(receipts_daily_funnel(spark, tables), "receipts", "date", "uniq_cust"))
        .unionByName(zero_kept(wifi_daily_optins(spark, tables), "wifi", "date", "distc_cust"))
        .unionByName(members.select(F.concat(F.lit("members_"), F.lower("web_cent")).alias("series_id"), F.col("date").alias("ds"),
                                    F.col("new_mem_count").cast("double").alias("y"))))
    series = (S.revenue_series(spark, tables).unionByName(S.receipts_series(spark, tables))
              .unionByName(S.wifi_series(spark, tables)).unionByName(S.member_series(spark, tables)))
    specs = (_specs("revenue", REVENUE_SCENARIOS) + _specs("receipts", RECEIPTS_SCENARIOS) + _specs("wifi", WIFI_SCENARIOS)
             + _specs("members_center", MEMBER_CENTER_SCENARIOS) + _specs("members_web", MEMBER_WEB_SCENARIOS))
    floor = F.when(F.col("series_id").startswith("members_"), F.greatest("yhat", F.lit(0.0))).otherwise(F.col("yhat"))
    scored = run_forecast(series, specs).select(*KEY, "ds", floor.alias("yhat"))
    models = spec_frame(spark, specs).select(*KEY, "train_end")  # one row for each scenario
    dated = actual.join(F.broadcast(models.select(*KEY)), "series_id")
    return dated.join(scored, [*KEY, "ds"], "full_outer").join(F.broadcast(models), KEY).select(
        F.col("series_id").alias("series"), F.substring("model", 2, 9).alias("model"), "ds", (F.col("ds") >= F.col("train_end")).alias("holdout"), "y", "yhat")


def _future_frame_sql():
    from mallmetrics.plans.contacts import WIFI_DAILY_OPTINS_SQL
    from mallmetrics.plans.receipts import RECEIPTS_DAILY_FUNNEL_SQL
    from mallmetrics.plans.traffic import TRAFFIC_DAILY_CLEAN_SQL
    from mallmetrics.plans.web import WEB_SESSIONS_DAILY_LOAD_SQL
    return f"""
WITH clean AS ({TRAFFIC_DAILY_CLEAN_SQL}),
funnel AS ({RECEIPTS_DAILY_FUNNEL_SQL}),
wifi AS ({WIFI_DAILY_OPTINS_SQL}),
web AS ({WEB_SESSIONS_DAILY_LOAD_SQL}),
h AS (
  SELECT DISTINCT 'traffic' AS series, date AS ds FROM clean WHERE date < DATE '2022-01-01'
  UNION ALL SELECT 'receipts', date FROM funnel WHERE date BETWEEN DATE '2015-01-01' AND DATE '2021-12-31'
  UNION ALL SELECT 'wifi', date FROM wifi WHERE date < DATE '2022-01-01'
  UNION ALL SELECT 'web', date FROM web WHERE date < DATE '2022-01-01'
),
hz AS (SELECT * FROM (VALUES (365), (1095)) v(horizon)),
last AS (SELECT series, MAX(ds) AS last FROM h GROUP BY series)
SELECT h.series, CAST(hz.horizon AS INTEGER) AS horizon, h.ds, FALSE AS is_future FROM h CROSS JOIN hz
UNION ALL
SELECT series, CAST(horizon AS INTEGER), CAST(unnest(generate_series(last + INTERVAL 1 DAY,
       last + to_days(CAST(horizon AS INTEGER)), INTERVAL 1 DAY)) AS DATE), TRUE
FROM last CROSS JOIN hz
"""


FORECAST_FUTURE_FRAME_SQL = _future_frame_sql()
