"""Web sessions: load the exported daily sheet and tabulate it by month and year.

The export labels days as month/day/year without zero padding and carries a
blank row and a column-total row; rows whose label is not a calendar date are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.operators.reshape import month_year_table
from mallmetrics.sources import read_table, write_table

DAY_LABEL_FORMAT = "M/d/yyyy"
GOAL_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]


def parse_day_label(c) -> F.Column:
    """Date from an unpadded 'm/d/yyyy' label; null when it is not a valid date."""
    return F.to_date(F.try_to_timestamp(F.trim(c), F.lit(DAY_LABEL_FORMAT)))


def web_sessions_daily_load(spark: SparkSession, tables: str) -> DataFrame:
    """Daily web sessions from the sheet (null sessions stay null)."""
    sheet = read_table(spark, tables, "web_sessions")
    return (sheet.select(parse_day_label(F.col("day_index")).alias("date"), "sessions")
            .where(F.col("date").isNotNull()))


def save_web_sessions_daily(df: DataFrame, path: str) -> str:
    return write_table(df, path)


def web_sessions_month_year_actuals(spark: SparkSession, tables: str, years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year web sessions; a null day makes its month null."""
    t = month_year_table(web_sessions_daily_load(spark, tables), "date", "sessions", years)
    return t.select("month_num", "month_name", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years],
                    "business_goal")


WEB_SESSIONS_DAILY_LOAD_SQL = """
SELECT CAST(try_strptime(day_index, '%m/%d/%Y') AS DATE) AS date, sessions
FROM web_sessions WHERE try_strptime(day_index, '%m/%d/%Y') IS NOT NULL
"""


def _month_sql():
    from mallmetrics.plans.traffic import month_year_sql
    return month_year_sql("WITH w AS (" + WEB_SESSIONS_DAILY_LOAD_SQL + "), src AS (SELECT date, sessions FROM w)",
                          "sessions", GOAL_YEARS)


WEB_SESSIONS_MONTH_YEAR_ACTUALS_SQL = _month_sql()
