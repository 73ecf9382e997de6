"""Customer contacts: the daily wifi opt-in series and the CSR / wifi scorecard.

Contacts may arrive repeated (same contact_id, identical row); a contact
counts once.  Filters run before de-duplication, so only the contacts that
matter are shuffled on contact_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import day_spine
from mallmetrics.functions.columns import ts_in_days, utc_date, utc_ts
from mallmetrics.operators.periods import compare_periods, period_envelope, select_periods
from mallmetrics.operators.reshape import month_year_table
from mallmetrics.sources import read_table, write_table
from mallmetrics.sources.tables import day_of

WIFI_PROMOS = (7001, 7002)
WIFI_START = dt.date(2017, 1, 1)
AS_OF = dt.date(2022, 1, 25)
GOAL_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]


def wifi_optin_rows(contacts: DataFrame, contact_types: DataFrame, closed_centers: DataFrame,
                    start: dt.date = WIFI_START, as_of: dt.date = AS_OF) -> DataFrame:
    """Wifi landing-page opt-ins (not yet de-duplicated): promo, known type,
    date window, and not at a closed center (null / unknown center stays)."""
    return (contacts
            .where(F.col("promo_id").isin(list(WIFI_PROMOS))
                   & (F.col("contact_date") >= utc_ts(start)) & (F.col("contact_date") < utc_ts(as_of)))
            .join(contact_types.select("contact_type_id"), "contact_type_id", "left_semi")
            .join(closed_centers, "center_id", "left_anti"))


def daily_optins(rows: DataFrame) -> DataFrame:
    """uniq_log and distinct non-null customers per UTC day of de-duplicated rows."""
    return (rows.groupBy(utc_date("contact_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("uniq_log"), F.countDistinct("customer_id").alias("distc_cust")))


def _closed(spark, tables):
    return read_table(spark, tables, "centers").where(F.col("is_closed")).select("center_id")


def wifi_daily_optins(spark: SparkSession, tables: str, as_of: dt.date | None = None,
                      days: tuple | None = None) -> DataFrame:
    """Daily wifi opt-ins and distinct customers, zero-filled from 2017-01-01 to the day after `as_of`.

    `days` = (first, last) keeps only that part of the series: the contact
    scan and the zero-filled calendar are both restricted to it."""
    as_of = as_of or day_of(tables, AS_OF)
    spine_end = as_of + dt.timedelta(days=1)
    first, last = (days or (None, None))[:2]
    contacts = read_table(spark, tables, "contacts").where(ts_in_days("contact_date", first, last))
    rows = wifi_optin_rows(contacts, read_table(spark, tables, "contact_types"), _closed(spark, tables),
                           as_of=as_of).dropDuplicates(["contact_id"])
    daily = daily_optins(rows)
    lo, hi = max(WIFI_START, first or WIFI_START), min(spine_end, last or spine_end)
    spine = day_spine(spark, lo, hi) if lo <= hi else spark.createDataFrame([], "date date")
    return (daily.join(spine, "date", "full_outer")
            .select("date", F.coalesce("uniq_log", F.lit(0)).cast("long").alias("uniq_log"),
                    F.coalesce("distc_cust", F.lit(0)).cast("long").alias("distc_cust")))


def save_wifi_daily(df: DataFrame, path: str) -> str:
    return write_table(df, path)


def csr_daily(spark: SparkSession, tables: str, days: tuple | None = None) -> DataFrame:
    """Human-handled contacts (a staff login is set) per UTC contact day."""
    c = (read_table(spark, tables, "contacts")
         .where(F.col("created_by").isNotNull() & ts_in_days("contact_date", *(days or (None, None))[:2]))
         .select("contact_id", "contact_date").dropDuplicates(["contact_id"]))
    return c.groupBy(utc_date("contact_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))


def csr_wifi_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """CSR contacts and wifi opt-ins, CY / LY / LY2 for the five period types."""
    periods = select_periods(read_table(spark, tables, "date_periods"))
    env = period_envelope(periods)
    wifi = wifi_daily_optins(spark, tables, days=env).select("date", F.col("uniq_log").alias("n"))
    rows = (csr_daily(spark, tables, env).withColumn("grouping", F.lit("CSR"))
            .unionByName(wifi.withColumn("grouping", F.lit("wifi")))
            .withColumn("group_value", F.col("grouping")))
    return compare_periods(rows, periods, "date", [], F.sum("n").cast("long"), envelope=env)


def wifi_month_year_actuals(spark: SparkSession, tables: str, years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year sum of daily distinct wifi customers."""
    t = month_year_table(wifi_daily_optins(spark, tables), "date", "distc_cust", years)
    return t.select("month_num", "month_name", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years],
                    "business_goal")


# Reference SQL (DuckDB, UTC session).
WIFI_DAILY_OPTINS_SQL = """
WITH c AS (SELECT DISTINCT * FROM contacts),
o AS (
  SELECT * FROM c
  WHERE promo_id IN (7001, 7002) AND contact_type_id IN (SELECT contact_type_id FROM contact_types)
    AND contact_date >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND contact_date < TIMESTAMPTZ '2022-01-25 00:00:00+00'
    AND (center_id IS NULL OR center_id NOT IN (SELECT center_id FROM centers WHERE is_closed))
),
d AS (SELECT CAST(contact_date AS DATE) AS date, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS k FROM o GROUP BY 1),
s AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2017-01-01', DATE '2022-01-27', INTERVAL 1 DAY) t(x))
SELECT COALESCE(d.date, s.date) AS date, COALESCE(d.n, 0) AS uniq_log, COALESCE(d.k, 0) AS distc_cust
FROM d FULL OUTER JOIN s ON d.date = s.date
"""


def _csr_sql():
    from mallmetrics.plans.traffic import scorecard_pivot_sql
    return "WITH w AS (" + WIFI_DAILY_OPTINS_SQL + """),
csr AS (SELECT CAST(contact_date AS DATE) AS date, COUNT(*) AS n
        FROM (SELECT DISTINCT * FROM contacts) WHERE created_by IS NOT NULL GROUP BY 1),
r AS (SELECT 'CSR' AS grouping, date, n FROM csr UNION ALL SELECT 'wifi', date, uniq_log FROM w),
agg AS (
  SELECT grouping, grouping AS group_value, p.period_type, p.date_order, p.period_year,
         CAST(SUM(n) AS BIGINT) AS gross, MIN(date) AS first_day, MAX(date) AS last_day
  FROM r JOIN date_periods p ON date BETWEEN p.start_date AND p.end_date GROUP BY ALL
)
""" + scorecard_pivot_sql("grouping, group_value")


def _wifi_month_sql():
    from mallmetrics.plans.traffic import month_year_sql
    return month_year_sql("WITH w AS (" + WIFI_DAILY_OPTINS_SQL + "), src AS (SELECT date, distc_cust FROM w)",
                          "distc_cust", GOAL_YEARS)


CSR_WIFI_SCORECARD_SQL = _csr_sql()
WIFI_MONTH_YEAR_ACTUALS_SQL = _wifi_month_sql()
