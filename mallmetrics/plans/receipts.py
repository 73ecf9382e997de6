"""Member receipts: validation, the daily receipts funnel, scorecards, cohorts.

A receipt is valid when its status is exactly 'A', it is not deleted, it names
a tenant other than the points / 'OTHER' placeholders, and its amount is below
the cap (null amounts fail).  Comparisons are exact: case and blanks matter.
Re-submitted copies stay (they are separate submissions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.columns import minute_boundaries, sum_or_zero, ts_in_days, utc_date
from mallmetrics.operators.periods import attach_periods, period_envelope, pivot_orders, select_periods
from mallmetrics.operators.reshape import add_total_row, month_year_table
from mallmetrics.sources import read_table, write_table

AMOUNT_CAP = 100_000
PLACEHOLDER_TENANTS = ("TCPTS", "OTHER")
MINUTES_PER_DAY = 1440
GOAL_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]
LOCKED_PERIODS = ("Lck-MTD", "Lck-YTD")
MEASURES = ("value", "members", "count", "average")
HIST_BINS = 30
HIST_MAX_COUNT = 99
# Years shown by the seasonal-trend report: the first-receipt month matrix and
# the customers-per-year table (complete years only).
SEASONAL_MATRIX_YEARS = [2017, 2018, 2019, 2020, 2021]
SEASONAL_YEARS = [2016, 2017, 2018, 2019, 2020, 2021]


def valid_receipt(amount_cap: int = AMOUNT_CAP) -> Column:
    """The receipt validity rule as one predicate."""
    return ((F.col("status") == "A") & F.col("deleted_on").isNull()
            & F.col("tenant_code").isNotNull()
            & ~F.col("tenant_code").isin(list(PLACEHOLDER_TENANTS))
            & (F.col("receipt_amount") < amount_cap))


def receipts_valid_clean(spark: SparkSession, tables: str, purchase_days: tuple | None = None) -> DataFrame:
    """Valid receipts with submission delay (minute boundaries), 24-hour and same-month flags.

    `purchase_days` = (first, last) restricts purchases at the scan."""
    r = read_table(spark, tables, "receipts").where(valid_receipt())
    if purchase_days:
        r = r.where(ts_in_days("purchase_date", *purchase_days[:2]))
    minutes = minute_boundaries("purchase_date", "created_on")
    return r.select(
        "receipt_id", "customer_id", "center_id", "tenant_code", "purchase_date", "created_on",
        "receipt_amount",
        utc_date("purchase_date").alias("purchase_day"),
        utc_date("created_on").alias("created_day"),
        minutes.alias("minutes_to_submit"),
    ).withColumns({
        "within_24h": F.col("minutes_to_submit") < MINUTES_PER_DAY,
        "same_month": F.trunc("purchase_day", "month") == F.trunc("created_day", "month"),
    })


def save_valid_receipts(df: DataFrame, path: str) -> str:
    """Write valid receipts partitioned by created month, replacing earlier output."""
    return write_table(df.withColumn("created_month", F.trunc("created_day", "month")), path,
                       ["created_month"])


def receipts_daily_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per submission day: receipts logged, unique customers, dollars (same-month submissions)."""
    v = receipts_valid_clean(spark, tables).where("same_month")
    return funnel_by_day(v)


def funnel_by_day(valid_same_month: DataFrame) -> DataFrame:
    """Daily funnel aggregate; distinct customers are pre-aggregated map-side,
    so the shared kiosk account costs one row per task and day."""
    return (valid_same_month.groupBy(F.col("created_day").alias("date"))
            .agg(F.count(F.lit(1)).alias("total_logged"),
                 F.countDistinct("customer_id").alias("uniq_cust"),
                 sum_or_zero("receipt_amount").cast("decimal(29,4)").alias("total_dollars")))


def receipts_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Value, members, count and average of receipts for CY / LY / LY2 under the
    '24h', 'all' and 'same' submission filters, in one pass."""
    periods = select_periods(read_table(spark, tables, "date_periods"))
    env = period_envelope(periods)
    v = receipts_valid_clean(spark, tables, env)
    joined = attach_periods(v, periods, "purchase_day", envelope=env)
    locked = F.col("period_type").isin(list(LOCKED_PERIODS))
    same = F.col("created_day").between(F.col("start_date"), F.col("end_date"))
    filters = F.filter(F.array(F.when(F.col("within_24h"), F.lit("24h")),
                               F.when(locked, F.lit("all")),
                               F.when(locked & same, F.lit("same"))),
                       lambda x: x.isNotNull())
    agg = (joined.select("customer_id", "receipt_amount", "purchase_day", "period_type",
                         "date_order", "period_year", F.explode(filters).alias("filter"))
           .groupBy("filter", "period_type", "date_order", "period_year")
           .agg(sum_or_zero("receipt_amount").cast("double").alias("value"),
                F.countDistinct("customer_id").cast("double").alias("members"),
                F.count(F.lit(1)).cast("double").alias("count"),
                F.avg("receipt_amount").cast("double").alias("average"),
                F.min("purchase_day").alias("first_day"), F.max("purchase_day").alias("last_day")))
    stacked = agg.select(
        "period_type", "date_order", "period_year", "first_day", "last_day",
        F.inline(F.array(*[F.struct(F.concat(F.lit(m + "|"), F.col("filter")).alias("type_name"),
                                     F.col(m).alias("gross")) for m in MEASURES])))
    return pivot_orders(stacked, ["type_name"])


def receipts_first_per_customer_year(spark: SparkSession, tables: str,
                                     purchase_days: tuple | None = None) -> DataFrame:
    """First purchase day and number of valid receipts per (customer, year).

    `purchase_days` = (first, last) restricts purchases at the scan; pass
    whole years so per-year counts stay complete."""
    v = receipts_valid_clean(spark, tables, purchase_days)
    return (v.groupBy("customer_id", F.year("purchase_day").alias("year"))
            .agg(F.min("purchase_day").alias("first_day"),
                 F.count(F.lit(1)).alias("receipt_count")))


def receipt_customers_month_share(spark: SparkSession, tables: str) -> DataFrame:
    """Customers by month of their first receipt of the year, and the month's share of the year."""
    first = receipts_first_per_customer_year(spark, tables)
    by_month = (first.groupBy("year", F.month("first_day").alias("month_num"))
                .agg(F.count(F.lit(1)).alias("customers")))
    w_year = by_month.groupBy("year").agg(F.sum("customers").cast("long").alias("year_customers"))
    return (by_month.join(w_year, "year")
            .select("year", "month_num", "customers", "year_customers",
                    (F.col("customers") / F.col("year_customers")).alias("share")))


def receipts_per_customer_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """30 equal-width bins over [1, 99] receipts per customer-year (all bins present)."""
    first = receipts_first_per_customer_year(spark, tables).where(F.col("receipt_count") <= HIST_MAX_COUNT)
    width = HIST_MAX_COUNT - 1
    counts = (first.select(F.least(F.lit(HIST_BINS - 1),
                                   F.floor((F.col("receipt_count") - 1) * HIST_BINS / width)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("customer_years")))
    bins = spark.range(HIST_BINS).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select("bin", (1 + F.col("bin") * width / HIST_BINS).alias("bin_low"),
                    (1 + (F.col("bin") + 1) * width / HIST_BINS).alias("bin_high"),
                    F.coalesce("customer_years", F.lit(0)).cast("long").alias("customer_years")))


def _whole_years(years: list[int]) -> tuple[dt.date, dt.date]:
    return dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)


def receipts_first_month_matrix(spark: SparkSession, tables: str,
                                years: list[int] = SEASONAL_MATRIX_YEARS) -> DataFrame:
    """Seasonal trend table: customers counted in the month of their first valid
    receipt of the year, one column per year, twelve month rows and a total row.

    Each customer-year counts once, so the total row is the number of
    customers who logged at least one receipt that year."""
    first = receipts_first_per_customer_year(spark, tables, _whole_years(years)).select(
        F.col("first_day").alias("date"), F.lit(1).alias("one"))
    t = month_year_table(first, "date", "one", years, null_poisons=False, goal_column=False)
    t = t.select("month_num", "month_name", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years])
    return add_total_row(t, [f"y{y}" for y in years])


def receipt_customers_per_year(spark: SparkSession, tables: str,
                               years: list[int] = SEASONAL_YEARS) -> DataFrame:
    """Unique customers with at least one valid receipt per purchase year.

    The distinct count is pre-aggregated per (year, customer) before the
    shuffle, so a hot customer costs one row per task."""
    v = receipts_valid_clean(spark, tables, _whole_years(years))
    return (v.groupBy(F.year("purchase_day").alias("year"))
            .agg(F.countDistinct("customer_id").alias("customers")))


def receipts_month_year_actuals(spark: SparkSession, tables: str,
                                years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year sum of daily unique receipt customers."""
    daily = receipts_daily_funnel(spark, tables)
    t = month_year_table(daily, "date", "uniq_cust", years)
    return t.select("month_num", "month_name", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years],
                    "business_goal")


# HLL sketch size: 2^14 registers, relative standard error about 0.8 %.
HLL_LG_CONFIG_K = 14


def approx_distinct_by(rows: DataFrame, by: str, key: str, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """(`by`, approx_customers, rows): approximate distinct `key` per `by` value, one pass.

    Each task folds its rows into an HLL sketch per group (DataSketches: a
    group with few keys is held as an exact list or set, a large one as
    2^lg_config_k registers); only sketches are shuffled and merged, so a hot
    key costs nothing and no (group, key) pairs move.
    """
    return rows.groupBy(by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("long").alias("approx_customers"),
        F.count(F.lit(1)).alias("rows"))


def receipts_daily_customers_approx(spark: SparkSession, tables: str,
                                    lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate distinct customers per submission day over all valid receipts.

    Small days are counted exactly by the sketch's list / set modes, large days
    within about 0.8 % (one standard error), in a single scan."""
    v = receipts_valid_clean(spark, tables).select(F.col("created_day").alias("date"), "customer_id")
    return approx_distinct_by(v, "date", "customer_id", lg_config_k)


def receipt_amount_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles, 90th and 95th percentiles of valid amounts per purchase year
    (rank error at most 1/accuracy of the year's rows)."""
    v = receipts_valid_clean(spark, tables).where(F.col("receipt_amount").isNotNull())
    probs = [0.25, 0.5, 0.75, 0.9, 0.95]
    q = (v.groupBy(F.year("purchase_day").alias("year"))
         .agg(F.count("receipt_amount").alias("n"),
              F.percentile_approx(F.col("receipt_amount").cast("double"), probs, accuracy).alias("_q")))
    return q.select("year", "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])


# Reference SQL (DuckDB, UTC session).
RECEIPTS_VALID_CLEAN_SQL = """
SELECT receipt_id, customer_id, center_id, tenant_code, purchase_date, created_on, receipt_amount,
       CAST(purchase_date AS DATE) AS purchase_day, CAST(created_on AS DATE) AS created_day,
       date_diff('minute', purchase_date, created_on) AS minutes_to_submit,
       date_diff('minute', purchase_date, created_on) < 1440 AS within_24h,
       date_trunc('month', CAST(purchase_date AS DATE)) = date_trunc('month', CAST(created_on AS DATE)) AS same_month
FROM receipts
WHERE status = 'A' AND deleted_on IS NULL AND tenant_code IS NOT NULL
  AND tenant_code NOT IN ('TCPTS', 'OTHER') AND receipt_amount < 100000
"""

_VALID = "WITH v AS (" + RECEIPTS_VALID_CLEAN_SQL + ")"

RECEIPTS_DAILY_FUNNEL_SQL = _VALID + """
SELECT created_day AS date, COUNT(*) AS total_logged, COUNT(DISTINCT customer_id) AS uniq_cust,
       CAST(COALESCE(SUM(receipt_amount), 0) AS DECIMAL(29,4)) AS total_dollars
FROM v WHERE same_month GROUP BY created_day
"""

RECEIPTS_FIRST_PER_CUSTOMER_YEAR_SQL = _VALID + """
SELECT customer_id, CAST(year(purchase_day) AS INTEGER) AS year, MIN(purchase_day) AS first_day,
       COUNT(*) AS receipt_count
FROM v GROUP BY ALL
"""

RECEIPT_CUSTOMERS_MONTH_SHARE_SQL = "WITH f AS (" + RECEIPTS_FIRST_PER_CUSTOMER_YEAR_SQL + """),
m AS (SELECT year, CAST(month(first_day) AS INTEGER) AS month_num, COUNT(*) AS customers FROM f GROUP BY ALL),
y AS (SELECT year, COUNT(*) AS year_customers FROM f GROUP BY year)
SELECT m.year, m.month_num, m.customers, y.year_customers, m.customers / y.year_customers AS share
FROM m JOIN y USING (year)
"""

RECEIPTS_PER_CUSTOMER_HISTOGRAM_SQL = "WITH f AS (" + RECEIPTS_FIRST_PER_CUSTOMER_YEAR_SQL + """),
c AS (SELECT CAST(LEAST(29, FLOOR((receipt_count - 1) * 30 / 98)) AS INTEGER) AS bin, COUNT(*) AS n
      FROM f WHERE receipt_count < 100 GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 30))
SELECT b.bin, 1 + b.bin * 98 / 30 AS bin_low, 1 + (b.bin + 1) * 98 / 30 AS bin_high,
       COALESCE(c.n, 0) AS customer_years
FROM b LEFT JOIN c USING (bin)
"""

RECEIPTS_FIRST_MONTH_MATRIX_SQL = _VALID + """,
f AS (SELECT customer_id, year(purchase_day) AS year, MIN(purchase_day) AS first_day
      FROM v WHERE purchase_day BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' GROUP BY ALL),
a AS (SELECT CAST(month(first_day) AS INTEGER) AS month_num,
             NULLIF(COUNT(*) FILTER (WHERE year = 2017), 0) AS y2017,
             NULLIF(COUNT(*) FILTER (WHERE year = 2018), 0) AS y2018,
             NULLIF(COUNT(*) FILTER (WHERE year = 2019), 0) AS y2019,
             NULLIF(COUNT(*) FILTER (WHERE year = 2020), 0) AS y2020,
             NULLIF(COUNT(*) FILTER (WHERE year = 2021), 0) AS y2021
      FROM f GROUP BY 1),
m AS (SELECT CAST(range AS INTEGER) AS month_num FROM range(1, 13)),
t AS (SELECT m.month_num, strftime(make_date(2000, m.month_num, 1), '%b') AS month_name,
             a.y2017, a.y2018, a.y2019, a.y2020, a.y2021
      FROM m LEFT JOIN a USING (month_num))
SELECT * FROM t
UNION ALL SELECT 13, 'Total', SUM(y2017), SUM(y2018), SUM(y2019), SUM(y2020), SUM(y2021) FROM t
"""

RECEIPT_CUSTOMERS_PER_YEAR_SQL = _VALID + """
SELECT CAST(year(purchase_day) AS INTEGER) AS year, COUNT(DISTINCT customer_id) AS customers
FROM v WHERE year(purchase_day) BETWEEN 2016 AND 2021 GROUP BY 1
"""

RECEIPTS_SCORECARD_SQL = _VALID + """,
j AS (
  SELECT v.*, p.period_type, p.date_order, p.period_year,
         created_day BETWEEN p.start_date AND p.end_date AS in_same
  FROM v JOIN date_periods p ON v.purchase_day BETWEEN p.start_date AND p.end_date
),
f AS (
  SELECT *, '24h' AS filter FROM j WHERE within_24h
  UNION ALL SELECT *, 'all' FROM j WHERE period_type IN ('Lck-MTD', 'Lck-YTD')
  UNION ALL SELECT *, 'same' FROM j WHERE period_type IN ('Lck-MTD', 'Lck-YTD') AND in_same
),
a AS (
  SELECT filter, period_type, date_order, period_year,
         CAST(COALESCE(SUM(receipt_amount), 0) AS DOUBLE) AS value,
         CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS members,
         CAST(COUNT(*) AS DOUBLE) AS count, CAST(AVG(receipt_amount) AS DOUBLE) AS average,
         MIN(purchase_day) AS first_day, MAX(purchase_day) AS last_day
  FROM f GROUP BY ALL
),
agg AS (
  SELECT 'value|' || filter AS type_name, period_type, date_order, period_year, value AS gross, first_day, last_day FROM a
  UNION ALL SELECT 'members|' || filter, period_type, date_order, period_year, members, first_day, last_day FROM a
  UNION ALL SELECT 'count|' || filter, period_type, date_order, period_year, count, first_day, last_day FROM a
  UNION ALL SELECT 'average|' || filter, period_type, date_order, period_year, average, first_day, last_day FROM a
)
"""


def _month_year_receipts_sql():
    from mallmetrics.plans.traffic import month_year_sql
    return month_year_sql("WITH d AS (" + RECEIPTS_DAILY_FUNNEL_SQL + "), src AS (SELECT date, uniq_cust FROM d)",
                          "uniq_cust", GOAL_YEARS)


def _scorecard_sql():
    from mallmetrics.plans.traffic import scorecard_pivot_sql
    return RECEIPTS_SCORECARD_SQL + scorecard_pivot_sql("type_name")


RECEIPTS_SCORECARD_SQL = _scorecard_sql()
RECEIPTS_MONTH_YEAR_ACTUALS_SQL = _month_year_receipts_sql()
