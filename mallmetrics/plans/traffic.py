"""Center traffic: cleaning counter readings, period scorecards, month tables.

Cleaning rules (report date `as_of`):
* a reading counts once per count_id (exact repeats are dropped);
* readings from 2016-01-01 up to, not including, the day before `as_of`;
* the pedestrian-counted center converts people to vehicles (integer
  division by 3, truncated toward zero) and needs no confirmation; every
  other reading must be confirmed (modified_on set);
* only active centers present in the reporting lookup are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import report_date
from mallmetrics.functions.columns import sum_or_zero, ts_in_days, utc_date, utc_ts
from mallmetrics.operators.periods import (attach_periods, compare_periods, period_envelope, pivot_orders,
                                           select_periods)
from mallmetrics.operators.reshape import add_total_row, month_year_table, thousands_text
from mallmetrics.sources import read_table, write_csv, write_table
from mallmetrics.sources.tables import day_of

AS_OF = dt.date(2022, 1, 25)
HISTORY_START = dt.date(2016, 1, 1)
PEOPLE_COUNTED_CENTERS = (104,)
PEOPLE_PER_VEHICLE = 3
GOAL_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]
CENTER_ATTRS = ["bldg_group_name", "center_group", "region", "relative_size"]


def reporting_centers(spark: SparkSession, tables: str) -> DataFrame:
    """Active centers of the reporting lookup with their attributes."""
    return (read_table(spark, tables, "centers")
            .where((F.col("is_active") == 1) & F.col("bldg_group_name").isNotNull())
            .select("center_id", *CENTER_ATTRS, "is_closed"))


#: Readings that are equal in these are repeats.
READING_KEY = ["count_id", "center_id", "date"]


def counted_readings(spark: SparkSession, tables: str, as_of: dt.date | None = None,
                     days: tuple | None = None) -> DataFrame:
    """Every counter reading that counts, with its repeats: count_id, center_id, date, reading (vehicles), arrived (when it was confirmed).

    `days` = (first, last) restricts the readings at the scan to those days."""
    as_of = as_of or day_of(tables, AS_OF)
    counts = read_table(spark, tables, "traffic_counts")
    people = F.col("center_id").isin(list(PEOPLE_COUNTED_CENTERS))
    readings = (counts
                .where((F.col("count_date") >= utc_ts(HISTORY_START))
                       & (F.col("count_date") < utc_ts(as_of - dt.timedelta(days=1))))
                .where(people | F.col("modified_on").isNotNull())
                .where(ts_in_days("count_date", *(days or (None, None))[:2]))
                .select("count_id", "center_id", utc_date("count_date").alias("date"),
                        F.when(people, F.expr(f"traffic_count div {PEOPLE_PER_VEHICLE}"))
                        .otherwise(F.col("traffic_count")).cast("long").alias("reading"),
                        F.coalesce("modified_on", "count_date").alias("arrived")))
    return readings.join(reporting_centers(spark, tables).select("center_id"), "center_id", "left_semi")


def clean_readings(spark: SparkSession, tables: str, as_of: dt.date | None = None,
                   days: tuple | None = None) -> DataFrame:
    """The rows of `counted_readings`, each once."""
    # The full reading table is shuffled once, for the de-duplication, on a key
    # that includes the reading id, so rows spread evenly even when one center
    # or one center-day holds a large share of all readings.  The daily sum is
    # then partially aggregated in the same tasks, so its own shuffle carries
    # at most one row per (task, center, day).
    return counted_readings(spark, tables, as_of, days).dropDuplicates(READING_KEY)


def clean_traffic_with_flags(spark: SparkSession, tables: str, as_of: dt.date | None = None,
                             days: tuple | None = None) -> DataFrame:
    """Cleaned center-days plus the center's is_closed flag (used by scorecards)."""
    daily = (clean_readings(spark, tables, as_of, days).groupBy("center_id", "date")
             .agg(sum_or_zero("reading").cast("long").alias("traffic")))
    return daily.join(reporting_centers(spark, tables), "center_id", "inner")


def traffic_daily_clean(spark: SparkSession, tables: str, as_of: dt.date | None = None) -> DataFrame:
    """One cleaned traffic total per (center_id, date) with center attributes."""
    return clean_traffic_with_flags(spark, tables, as_of).select(
        "center_id", "date", "traffic", *CENTER_ATTRS)


def save_traffic_daily(df: DataFrame, path: str) -> str:
    """Write the cleaned daily table partitioned by year (replacing earlier output)."""
    return write_table(df.withColumn("year", F.year("date")), path, ["year"])


def traffic_days_in_periods(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every (center-day, reporting period) pair with start <= date <= end."""
    periods = select_periods(read_table(spark, tables, "date_periods"))
    env = period_envelope(periods)
    daily = clean_traffic_with_flags(spark, tables, as_of, env).select("center_id", "date", "traffic")
    return attach_periods(daily, periods, "date", envelope=env).select(
        "center_id", "date", "traffic", "period_type", "date_order", "period_year")


def traffic_scorecard(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Traffic of CY / LY / LY2 for the five period types, for the portfolio,
    each region and each center size (closed centers excluded)."""
    periods = select_periods(read_table(spark, tables, "date_periods"))
    env = period_envelope(periods)
    daily = (clean_traffic_with_flags(spark, tables, as_of, env)
             .where(~F.coalesce(F.col("is_closed"), F.lit(False))))
    groupings = [("All", F.lit("Portfolio")), ("Region", F.col("region")),
                 ("RelativeSize", F.col("relative_size"))]
    return compare_periods(daily, periods, "date", groupings, sum_or_zero("traffic").cast("long"),
                           envelope=env)


def write_scorecard_csv(df: DataFrame, path: str) -> str:
    return write_csv(df, path)


def traffic_center_drilldown(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-center traffic of year-to-date and the current week vs the two prior years."""
    periods = select_periods(read_table(spark, tables, "date_periods"), ["YTD", "Wk"])
    env = period_envelope(periods)
    daily = clean_traffic_with_flags(spark, tables, as_of, env)
    joined = attach_periods(daily, periods, "date", envelope=env)
    agg = (joined.groupBy("center_id", "bldg_group_name", "period_type", "date_order", "period_year")
           .agg(sum_or_zero("traffic").cast("long").alias("gross"),
                F.min("date").alias("first_day"), F.max("date").alias("last_day")))
    return pivot_orders(agg, ["center_id", "bldg_group_name"]).select(
        "center_id", "bldg_group_name", "period_type", "gross_cy", "gross_ly", "gross_ly2",
        "perc_cy_ly", "perc_cy_ly2")


def _portfolio_daily(spark, tables, as_of):
    return (traffic_daily_clean(spark, tables, as_of)
            .groupBy("date").agg(F.sum("traffic").alias("traffic")))


def traffic_month_year_actuals(spark: SparkSession, tables: str, as_of: dt.date = AS_OF,
                               years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year portfolio traffic (null where the month has no rows)."""
    return month_year_from_daily(traffic_daily_clean(spark, tables, as_of), years)


def month_year_from_daily(daily: DataFrame, years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year table from cleaned center-days (date, traffic)."""
    t = month_year_table(daily.select("date", "traffic"), "date", "traffic", years)
    return t.select("month_num", "month_name", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years],
                    "business_goal")


def traffic_monthly_by_year(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Portfolio traffic per (year, month_num) for seasonal overlay charts."""
    daily = traffic_daily_clean(spark, tables, as_of)
    return (daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month_num"))
            .agg(sum_or_zero("traffic").cast("long").alias("traffic")))


def traffic_history_vs_current(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly portfolio traffic labelled 'history' before the report year, else 'current'."""
    daily = traffic_daily_clean(spark, tables, as_of)
    year_start = dt.date(as_of.year, 1, 1)
    monthly = (daily.groupBy(F.trunc("date", "month").alias("month"))
               .agg(sum_or_zero("traffic").cast("long").alias("traffic")))
    return monthly.select("month", F.when(F.col("month") < F.lit(year_start), "history")
                          .otherwise("current").alias("era"), "traffic")


def traffic_goal_display(spark: SparkSession, tables: str, as_of: dt.date = AS_OF,
                         years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year traffic in thousands with a total row over complete years
    and formatted text columns."""
    table = traffic_month_year_actuals(spark, tables, as_of, years).drop("business_goal")
    running = [f"y{y}" for y in years if y >= as_of.year]
    with_total = add_total_row(table, [f"y{y}" for y in years], excluded=running)
    scaled = with_total.select("month_num", "month_name",
                               *[(F.col(f"y{y}").cast("double") / 1000).alias(f"y{y}") for y in years])
    return scaled.select("*", *[thousands_text(F.col(f"y{y}")).alias(f"t{y}") for y in years])


def report_date_for_days(spark: SparkSession, tables: str) -> DataFrame:
    """Report date for each run day found in the counter readings."""
    days = read_table(spark, tables, "traffic_counts").select(
        utc_date("count_date").alias("run_day")).distinct()
    return days.select("run_day", report_date("run_day").alias("report_date"))


# Reference SQL (DuckDB, UTC session) stating what the cleaned table holds.
TRAFFIC_DAILY_CLEAN_SQL = """
WITH r AS (
  SELECT DISTINCT count_id, center_id, CAST(count_date AS DATE) AS date,
         CASE WHEN center_id = 104 THEN traffic_count // 3 ELSE traffic_count END AS reading
  FROM traffic_counts
  WHERE count_date >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
    AND count_date < TIMESTAMPTZ '2022-01-24 00:00:00+00'
    AND (center_id = 104 OR modified_on IS NOT NULL)
)
SELECT r.center_id, r.date, CAST(COALESCE(SUM(r.reading), 0) AS BIGINT) AS traffic,
       c.bldg_group_name, c.center_group, c.region, c.relative_size
FROM r JOIN centers c ON c.center_id = r.center_id
WHERE c.is_active = 1 AND c.bldg_group_name IS NOT NULL
GROUP BY r.center_id, r.date, c.bldg_group_name, c.center_group, c.region, c.relative_size
"""

_CLEAN_CTE = "WITH clean AS (" + TRAFFIC_DAILY_CLEAN_SQL + ")"

TRAFFIC_DAYS_IN_PERIODS_SQL = _CLEAN_CTE + """
SELECT c.center_id, c.date, c.traffic, p.period_type, p.date_order, p.period_year
FROM clean c JOIN date_periods p ON c.date BETWEEN p.start_date AND p.end_date
"""

_SCORECARD_PIVOT = """
SELECT {keys}, period_type,
  MAX(gross) FILTER (WHERE date_order='CY') AS gross_cy,
  MAX(gross) FILTER (WHERE date_order='LY') AS gross_ly,
  MAX(gross) FILTER (WHERE date_order='LY2') AS gross_ly2,
  MAX('[' || CAST(first_day AS VARCHAR) || ' - ' || CAST(last_day AS VARCHAR) || ']') FILTER (WHERE date_order='CY') AS dates_cy,
  MAX('[' || CAST(first_day AS VARCHAR) || ' - ' || CAST(last_day AS VARCHAR) || ']') FILTER (WHERE date_order='LY') AS dates_ly,
  MAX('[' || CAST(first_day AS VARCHAR) || ' - ' || CAST(last_day AS VARCHAR) || ']') FILTER (WHERE date_order='LY2') AS dates_ly2,
  MAX(period_year) FILTER (WHERE date_order='CY') AS year_cy,
  MAX(period_year) FILTER (WHERE date_order='LY') AS year_ly,
  MAX(period_year) FILTER (WHERE date_order='LY2') AS year_ly2,
  CAST(MAX(gross) FILTER (WHERE date_order='CY') AS DOUBLE)
    / NULLIF(CAST(MAX(gross) FILTER (WHERE date_order='LY') AS DOUBLE), 0) - 1 AS perc_cy_ly,
  CAST(MAX(gross) FILTER (WHERE date_order='CY') AS DOUBLE)
    / NULLIF(CAST(MAX(gross) FILTER (WHERE date_order='LY2') AS DOUBLE), 0) - 1 AS perc_cy_ly2
FROM agg GROUP BY {keys}, period_type
"""


def scorecard_pivot_sql(keys: str) -> str:
    """The CY / LY / LY2 pivot over a CTE named `agg`, as reference SQL."""
    return _SCORECARD_PIVOT.format(keys=keys)


TRAFFIC_SCORECARD_SQL = """
WITH clean AS (""" + TRAFFIC_DAILY_CLEAN_SQL + """),
open_days AS (
  SELECT k.* FROM clean k JOIN centers c USING (center_id) WHERE NOT COALESCE(c.is_closed, FALSE)
),
g AS (
  SELECT 'All' AS grouping, 'Portfolio' AS group_value, date, traffic FROM open_days
  UNION ALL SELECT 'Region', region, date, traffic FROM open_days
  UNION ALL SELECT 'RelativeSize', relative_size, date, traffic FROM open_days
),
agg AS (
  SELECT grouping, group_value, p.period_type, p.date_order, p.period_year,
         CAST(COALESCE(SUM(traffic), 0) AS BIGINT) AS gross, MIN(date) AS first_day, MAX(date) AS last_day
  FROM g JOIN date_periods p ON g.date BETWEEN p.start_date AND p.end_date
  GROUP BY ALL
)
""" + scorecard_pivot_sql("grouping, group_value")

TRAFFIC_CENTER_DRILLDOWN_SQL = _CLEAN_CTE + """,
agg AS (
  SELECT center_id, bldg_group_name, p.period_type, p.date_order, p.period_year,
         CAST(COALESCE(SUM(traffic), 0) AS BIGINT) AS gross, MIN(date) AS first_day, MAX(date) AS last_day
  FROM clean JOIN date_periods p ON date BETWEEN p.start_date AND p.end_date
  WHERE p.period_type IN ('YTD', 'Wk')
  GROUP BY ALL
),
s AS (""" + scorecard_pivot_sql("center_id, bldg_group_name") + """)
SELECT center_id, bldg_group_name, period_type, gross_cy, gross_ly, gross_ly2, perc_cy_ly, perc_cy_ly2 FROM s
"""


def month_year_sql(source_cte: str, value: str, years: list[int], keys: str = "",
                   null_poisons: bool = True, cast: str = "BIGINT", goal: bool = True) -> str:
    """Reference SQL for a month-by-year table over a CTE `src(date, value[, keys])`."""
    k = f"{keys}, " if keys else ""
    cols = []
    for y in years:
        s = f"SUM({value}) FILTER (WHERE year(date) = {y})"
        if null_poisons:
            s = (f"CASE WHEN COUNT(*) FILTER (WHERE year(date) = {y} AND {value} IS NULL) = 0 "
                 f"THEN {s} END")
        cols.append(f"CAST({s} AS {cast}) AS y{y}")
    keyspine = f"(SELECT DISTINCT {keys} FROM src) kv CROSS JOIN " if keys else ""
    join_keys = " AND ".join([f"a.{x.strip()} IS NOT DISTINCT FROM kv.{x.strip()}" for x in keys.split(",")]) if keys else ""
    goal_col = ", CAST(NULL AS DOUBLE) AS business_goal" if goal else ""
    sel_keys = ", ".join(f"kv.{x.strip()}" for x in keys.split(",")) + ", " if keys else ""
    return f"""{source_cte},
a AS (SELECT {k}month(date) AS month_num, {", ".join(cols)} FROM src GROUP BY ALL),
m AS (SELECT CAST(range AS INTEGER) AS month_num FROM range(1, 13))
SELECT {sel_keys}m.month_num, strftime(make_date(2000, m.month_num, 1), '%b') AS month_name,
       {", ".join(f"a.y{y}" for y in years)}{goal_col}
FROM {keyspine}m LEFT JOIN a ON a.month_num = m.month_num {("AND " + join_keys) if keys else ""}
"""


TRAFFIC_MONTH_YEAR_ACTUALS_SQL = month_year_sql(
    _CLEAN_CTE + ", src AS (SELECT date, traffic FROM clean)", "traffic", GOAL_YEARS)

TRAFFIC_MONTHLY_BY_YEAR_SQL = _CLEAN_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_num,
       CAST(COALESCE(SUM(traffic), 0) AS BIGINT) AS traffic
FROM clean GROUP BY ALL
"""

TRAFFIC_HISTORY_VS_CURRENT_SQL = _CLEAN_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CASE WHEN date_trunc('month', date) < DATE '2022-01-01' THEN 'history' ELSE 'current' END AS era,
       CAST(COALESCE(SUM(traffic), 0) AS BIGINT) AS traffic
FROM clean GROUP BY ALL
"""

TRAFFIC_GOAL_DISPLAY_SQL = "WITH t AS (" + TRAFFIC_MONTH_YEAR_ACTUALS_SQL.replace("WITH clean", "WITH clean", 1) + """),
tt AS (
  SELECT month_num, month_name, y2017, y2018, y2019, y2020, y2021, y2022 FROM t
  UNION ALL
  SELECT 13, 'Total', SUM(y2017), SUM(y2018), SUM(y2019), SUM(y2020), SUM(y2021), NULL FROM t
),
d AS (
  SELECT month_num, month_name, y2017 / 1000.0 AS y2017, y2018 / 1000.0 AS y2018, y2019 / 1000.0 AS y2019,
         y2020 / 1000.0 AS y2020, y2021 / 1000.0 AS y2021, y2022 / 1000.0 AS y2022 FROM tt
)
SELECT *, COALESCE(format('{:,.1f}K', y2017), '-') AS t2017, COALESCE(format('{:,.1f}K', y2018), '-') AS t2018,
       COALESCE(format('{:,.1f}K', y2019), '-') AS t2019, COALESCE(format('{:,.1f}K', y2020), '-') AS t2020,
       COALESCE(format('{:,.1f}K', y2021), '-') AS t2021, COALESCE(format('{:,.1f}K', y2022), '-') AS t2022
FROM d
"""

REPORT_DATE_FOR_DAYS_SQL = """
SELECT DISTINCT CAST(count_date AS DATE) AS run_day,
  last_day(date_trunc('month', CAST(count_date AS DATE))
           - (CASE WHEN day(CAST(count_date AS DATE)) < 20 THEN INTERVAL 2 MONTH ELSE INTERVAL 1 MONTH END))::DATE AS report_date
FROM traffic_counts
"""
