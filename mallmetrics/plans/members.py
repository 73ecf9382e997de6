"""Memberships: new-member series by channel, loyalty scorecard, first receipts,
retention and same-year conversion, customer membership status.

A membership line is a transaction detail for product 1 (new membership),
not deleted, with detail and transaction status exactly 'A' or 'N'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import day_spine
from mallmetrics.functions.columns import ts_in_days, utc_date, utc_ts
from mallmetrics.operators.periods import compare_periods, period_envelope, select_periods
from mallmetrics.operators.reshape import month_year_table
from mallmetrics.plans.receipts import valid_receipt
from mallmetrics.sources import read_table, write_table
from mallmetrics.sources.tables import day_of

NEW_MEMBERSHIP_PRODUCT = 1
ACTIVE_STATUSES = ("A", "N")
BULK_IMPORT_LOGIN = 2620
CHANNELS = ("Center", "Web")
SPINE_START, SPINE_END = dt.date(2017, 1, 1), dt.date(2022, 1, 26)
EARLIEST_VALID_DATE = dt.date(2000, 1, 1)
GOAL_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]
PROFILE_PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]
COHORT_START = dt.date(2019, 1, 1)
RECEIPT_HISTORY_START = dt.date(2016, 1, 1)
CONVERSION_AMOUNT_CAP = 10_000


def web_cent(from_web: str = "from_web"):
    """'Web' / 'Center' from the web flag; null stays null."""
    c = F.col(from_web)
    return F.when(c, F.lit("Web")).when(~c, F.lit("Center"))


def membership_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Membership lines with their transaction's customer, center, channel and date."""
    details = (read_table(spark, tables, "transaction_details")
               .where((F.col("product_id") == NEW_MEMBERSHIP_PRODUCT) & F.col("deleted_on").isNull()
                      & F.col("status").isin(list(ACTIVE_STATUSES)))
               .select("detail_id", "transaction_id", F.col("created_on").alias("detail_created_on")))
    tx = (read_table(spark, tables, "transactions")
          .where(F.col("status").isin(list(ACTIVE_STATUSES)))
          .select("transaction_id", "customer_id", "center_id", "from_web", "transaction_date",
                  F.col("created_on").alias("transaction_created_on")))
    return details.join(tx, "transaction_id", "inner")


def closed_centers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "centers").where(F.col("is_closed")).select("center_id")


def new_member_lines(spark: SparkSession, tables: str, days: tuple | None = None) -> DataFrame:
    """Dated membership lines outside closed centers (null / unknown center stays).

    `days` = (first, last) restricts transaction dates at the scan."""
    lines = membership_lines(spark, tables).where(
        F.col("transaction_date").isNotNull() & (F.col("transaction_date") >= utc_ts(EARLIEST_VALID_DATE)))
    if days:
        lines = lines.where(ts_in_days("transaction_date", *days[:2]))
    return (lines.join(closed_centers(spark, tables), "center_id", "left_anti")
            .withColumns({"date": utc_date("transaction_date"), "web_cent": web_cent()}))


def new_members_daily_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Daily new memberships per channel, zero-filled from 2017 to the day after the report date."""
    counts = (new_member_lines(spark, tables).groupBy("date", "web_cent")
              .agg(F.count(F.lit(1)).alias("new_mem_count")))
    one_day = dt.timedelta(days=1)
    spine = day_spine(spark, SPINE_START, day_of(tables, SPINE_END - one_day) + one_day).select(
        "date", F.explode(F.array(*[F.lit(c) for c in CHANNELS])).alias("web_cent"))
    return (counts.join(spine, ["date", "web_cent"], "full_outer")
            .select("date", "web_cent", F.coalesce("new_mem_count", F.lit(0)).cast("long").alias("new_mem_count")))


def save_new_members_daily(df: DataFrame, path: str) -> str:
    return write_table(df, path)


def new_member_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles (linear interpolation), mean and sample sd of daily new memberships per channel."""
    d = (new_members_daily_by_channel(spark, tables)
         .where(F.col("date").between(F.lit(dt.date(2017, 1, 1)), F.lit(dt.date(2021, 12, 31)))
                & F.col("web_cent").isin(list(CHANNELS))))
    agg = d.groupBy("web_cent").agg(
        F.percentile(F.col("new_mem_count").cast("double"), PROFILE_PROBS).alias("_q"),
        F.avg("new_mem_count").alias("mean"), F.stddev_samp("new_mem_count").alias("sd"))
    names = ["q0", "q25", "q50", "q75", "q90", "q95", "q100"]
    return agg.select("web_cent", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "mean", "sd")


def new_member_month_year_actuals(spark: SparkSession, tables: str,
                                  years: list[int] = GOAL_YEARS) -> DataFrame:
    """Month-by-year new memberships per channel (24 rows)."""
    d = new_members_daily_by_channel(spark, tables).where(F.col("web_cent").isin(list(CHANNELS)))
    channels = spark.createDataFrame([(c,) for c in CHANNELS], "web_cent string")
    t = month_year_table(d, "date", "new_mem_count", years, keys=["web_cent"], key_values=channels)
    return t.select("web_cent", "month_num", "month_name",
                    *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years], "business_goal")


def new_customers(spark: SparkSession, tables: str, days: tuple | None = None) -> DataFrame:
    """Customers who weren't imported in bulk, by the day they were created, with ('TC') or without ('Insider') a membership.

    `days` = (first, last) restricts creation dates at the scan."""
    member_customers = membership_lines(spark, tables).select("customer_id").distinct().withColumn("_tc", F.lit(True))
    return (read_table(spark, tables, "customers")
            .where(F.col("created_by").isNotNull() & (F.col("created_by") != BULK_IMPORT_LOGIN))
            .where(ts_in_days("created_on", *(days or (None, None))[:2]))
            .join(member_customers, "customer_id", "left")
            .select("customer_id", utc_date("created_on").alias("date"),
                    F.when(F.col("_tc"), "TC").otherwise("Insider").alias("tc_or_insid")))


def loyalty_health_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """New members by channel and new customers by membership status, CY / LY / LY2."""
    periods = select_periods(read_table(spark, tables, "date_periods"))
    env = period_envelope(periods)
    members = compare_periods(
        new_member_lines(spark, tables, env), periods, "date",
        [("All", F.lit("Portfolio")), ("WebCent", F.col("web_cent"))],
        F.count(F.lit(1)), envelope=env).withColumn("type_name", F.lit("NewMembers"))
    customers = compare_periods(
        new_customers(spark, tables, env), periods, "date", [("All", F.lit("Portfolio")), ("TCorInsid", F.col("tc_or_insid"))],
        F.countDistinct("customer_id"), envelope=env).withColumn("type_name", F.lit("NewCustomers"))
    cols = ["type_name", "grouping", "group_value", "period_type", "gross_cy", "gross_ly", "gross_ly2",
            "dates_cy", "dates_ly", "dates_ly2", "year_cy", "year_ly", "year_ly2", "perc_cy_ly", "perc_cy_ly2"]
    return members.select(*cols).unionByName(customers.select(*cols))


def _cohort_lines(spark, tables):
    return (membership_lines(spark, tables)
            .where(F.col("detail_created_on") >= utc_ts(COHORT_START))
            .select("detail_id", "customer_id", utc_date("detail_created_on").alias("join_day")))


def _member_receipts(spark, tables, amount_cap=100_000, since=RECEIPT_HISTORY_START):
    r = read_table(spark, tables, "receipts").where(valid_receipt(amount_cap))
    if since is not None:
        r = r.where(F.col("created_on") >= utc_ts(since))
    return r.select("receipt_id", "customer_id", "created_on")


def new_members_first_receipt(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest logged receipt (ties kept) of members who joined since 2019, with days to it.

    The earliest submission per customer is found by aggregation first and then
    joined back on (customer_id, created_on), so a customer with very many
    receipts is never paired with each of its lines.
    """
    lines = _cohort_lines(spark, tables)
    receipts = _member_receipts(spark, tables)
    first_at = receipts.groupBy("customer_id").agg(F.min("created_on").alias("created_on"))
    firsts = (receipts.join(first_at, ["customer_id", "created_on"], "inner")
              .select("customer_id", "receipt_id", F.col("created_on").alias("first_receipt_at")))
    return (lines.join(firsts, "customer_id", "inner")
            .select("detail_id", "customer_id", "join_day", "receipt_id", "first_receipt_at",
                    F.datediff(utc_date("first_receipt_at"), F.col("join_day")).alias("days_to_first")))


def receipt_retention_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Members joined since 2019 by whether they logged receipts in 2020, 2021 or both."""
    members = _cohort_lines(spark, tables).select("customer_id")
    r = _member_receipts(spark, tables).withColumn("yr", F.year(utc_date("created_on")))
    per = (r.groupBy("customer_id")
           .agg(F.max((F.col("yr") == 2020).cast("int")).alias("y20"),
                F.max((F.col("yr") == 2021).cast("int")).alias("y21"))
           .where((F.col("y20") == 1) | (F.col("y21") == 1))
           .join(members, "customer_id", "left_semi"))
    flags = per.select(
        "customer_id",
        F.when(F.col("y20") == 1, "Yes_2020").otherwise("No_2020").alias("recp2020"),
        F.when((F.col("y21") == 1) & (F.col("y20") == 1), "Yes2021_Yes2020")
        .when(F.col("y21") == 1, "Yes2021_No2020").otherwise("Only2020").alias("recp2021"))
    return flags.groupBy("recp2020", "recp2021").agg(F.countDistinct("customer_id").alias("customers"))


def same_year_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Per join year: members joined, and those who logged a valid receipt (< 10,000) that year."""
    joins = (membership_lines(spark, tables).groupBy("customer_id")
             .agg(F.min(utc_date("detail_created_on")).alias("join_day"))
             .select("customer_id", F.year("join_day").alias("join_year")))
    receipt_years = (_member_receipts(spark, tables, CONVERSION_AMOUNT_CAP, since=None)
                     .select("customer_id", F.year(utc_date("created_on")).alias("join_year"))
                     .distinct())
    converted = joins.join(receipt_years, ["customer_id", "join_year"], "left_semi")
    j = joins.groupBy("join_year").agg(F.count(F.lit(1)).alias("joined"))
    c = converted.groupBy("join_year").agg(F.count(F.lit(1)).alias("converted"))
    return (j.join(c, "join_year", "left")
            .select(F.col("join_year").cast("int").alias("join_year"), "joined",
                    F.coalesce("converted", F.lit(0)).cast("long").alias("converted"),
                    (F.coalesce("converted", F.lit(0)) / F.col("joined")).alias("rate")))


def customer_membership_status(spark: SparkSession, tables: str) -> DataFrame:
    """Customers full-joined to their membership lines, with status, join timing and channel.

    Written as (lines LEFT JOIN customers) UNION ALL (customers without lines):
    the customer side is unique per key, so a customer with very many lines
    only makes a skewed left-outer join, which adaptive execution can split;
    a full outer join could not be split.
    """
    customers = (read_table(spark, tables, "customers")
                 .where(F.col("created_by").isNotNull() & (F.col("created_by") != BULK_IMPORT_LOGIN))
                 .select("customer_id", F.col("created_on").alias("cust_created_on")))
    lines = membership_lines(spark, tables).select("customer_id", "detail_id", "transaction_date",
                                                   "detail_created_on", "from_web")
    with_lines = lines.join(customers, "customer_id", "left")
    without = (customers.join(lines.select("customer_id").distinct(), "customer_id", "left_anti")
               .select("customer_id", F.lit(None).cast("long").alias("detail_id"),
                       F.lit(None).cast("timestamp").alias("transaction_date"),
                       F.lit(None).cast("timestamp").alias("detail_created_on"),
                       F.lit(None).cast("boolean").alias("from_web"), "cust_created_on"))
    both = with_lines.unionByName(without)
    start_tc = utc_date("cust_created_on") == utc_date("detail_created_on")
    return both.select(
        "customer_id", "detail_id", "cust_created_on", "transaction_date",
        F.when(F.col("detail_id").isNull(), "Insider").otherwise("TC").alias("tc_or_insid"),
        F.when(start_tc, "StartTC").when(~start_tc, "StartInsider").alias("tc_when_join"),
        web_cent().alias("web_cent"))


# Reference SQL (DuckDB, UTC session).
MEMBERSHIP_LINES_CTE = """lines AS (
  SELECT d.detail_id, d.transaction_id, d.created_on AS detail_created_on, t.customer_id, t.center_id,
         t.from_web, t.transaction_date
  FROM transaction_details d JOIN transactions t USING (transaction_id)
  WHERE d.product_id = 1 AND d.deleted_on IS NULL AND d.status IN ('A', 'N') AND t.status IN ('A', 'N')
),
nm AS (
  SELECT *, CAST(transaction_date AS DATE) AS date,
         CASE WHEN from_web THEN 'Web' WHEN NOT from_web THEN 'Center' END AS web_cent
  FROM lines
  WHERE transaction_date IS NOT NULL AND transaction_date >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
    AND (center_id IS NULL OR center_id NOT IN (SELECT center_id FROM centers WHERE is_closed))
)"""

NEW_MEMBERS_DAILY_BY_CHANNEL_SQL = "WITH " + MEMBERSHIP_LINES_CTE + """,
c AS (SELECT date, web_cent, COUNT(*) AS n FROM nm GROUP BY ALL),
s AS (SELECT CAST(d AS DATE) AS date, ch.web_cent
      FROM range(DATE '2017-01-01', DATE '2022-01-27', INTERVAL 1 DAY) t(d)
      CROSS JOIN (VALUES ('Center'), ('Web')) ch(web_cent))
SELECT COALESCE(c.date, s.date) AS date, COALESCE(c.web_cent, s.web_cent) AS web_cent,
       COALESCE(c.n, 0) AS new_mem_count
FROM c FULL OUTER JOIN s ON c.date = s.date AND c.web_cent = s.web_cent
"""

NEW_MEMBER_PROFILE_SQL = "WITH d AS (" + NEW_MEMBERS_DAILY_BY_CHANNEL_SQL + """)
SELECT web_cent, quantile_cont(new_mem_count, 0.0) AS q0, quantile_cont(new_mem_count, 0.25) AS q25,
       quantile_cont(new_mem_count, 0.5) AS q50, quantile_cont(new_mem_count, 0.75) AS q75,
       quantile_cont(new_mem_count, 0.9) AS q90, quantile_cont(new_mem_count, 0.95) AS q95,
       quantile_cont(new_mem_count, 1.0) AS q100, AVG(new_mem_count) AS mean, stddev_samp(new_mem_count) AS sd
FROM d WHERE date BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' AND web_cent IN ('Web', 'Center')
GROUP BY web_cent
"""

_VALID_RECEIPTS = """SELECT receipt_id, customer_id, created_on FROM receipts
  WHERE status = 'A' AND deleted_on IS NULL AND tenant_code IS NOT NULL
    AND tenant_code NOT IN ('TCPTS', 'OTHER') AND receipt_amount < {cap}"""

NEW_MEMBERS_FIRST_RECEIPT_SQL = "WITH " + MEMBERSHIP_LINES_CTE + """,
cl AS (SELECT detail_id, customer_id, CAST(detail_created_on AS DATE) AS join_day FROM lines
       WHERE detail_created_on >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
r AS (""" + _VALID_RECEIPTS.format(cap=100000) + """ AND created_on >= TIMESTAMPTZ '2016-01-01 00:00:00+00'),
m AS (SELECT cl.*, r.receipt_id, r.created_on,
             MIN(r.created_on) OVER (PARTITION BY cl.detail_id) AS first_at
      FROM cl JOIN r USING (customer_id))
SELECT detail_id, customer_id, join_day, receipt_id, created_on AS first_receipt_at,
       CAST(CAST(created_on AS DATE) - join_day AS INTEGER) AS days_to_first
FROM m WHERE created_on = first_at
"""

RECEIPT_RETENTION_FLAGS_SQL = "WITH " + MEMBERSHIP_LINES_CTE + """,
mc AS (SELECT DISTINCT customer_id FROM lines WHERE detail_created_on >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
r AS (""" + _VALID_RECEIPTS.format(cap=100000) + """ AND created_on >= TIMESTAMPTZ '2016-01-01 00:00:00+00'),
p AS (SELECT customer_id, BOOL_OR(year(CAST(created_on AS DATE)) = 2020) AS y20,
             BOOL_OR(year(CAST(created_on AS DATE)) = 2021) AS y21
      FROM r WHERE customer_id IN (SELECT customer_id FROM mc) GROUP BY customer_id)
SELECT CASE WHEN y20 THEN 'Yes_2020' ELSE 'No_2020' END AS recp2020,
       CASE WHEN y21 AND y20 THEN 'Yes2021_Yes2020' WHEN y21 THEN 'Yes2021_No2020' ELSE 'Only2020' END AS recp2021,
       COUNT(DISTINCT customer_id) AS customers
FROM p WHERE y20 OR y21 GROUP BY ALL
"""

SAME_YEAR_CONVERSION_SQL = "WITH " + MEMBERSHIP_LINES_CTE + """,
j AS (SELECT customer_id, year(MIN(CAST(detail_created_on AS DATE))) AS join_year FROM lines GROUP BY customer_id),
r AS (SELECT DISTINCT customer_id, year(CAST(created_on AS DATE)) AS y FROM (""" + _VALID_RECEIPTS.format(cap=10000) + """))
SELECT CAST(join_year AS INTEGER) AS join_year, COUNT(*) AS joined,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.customer_id = j.customer_id AND r.y = j.join_year)) AS converted,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.customer_id = j.customer_id AND r.y = j.join_year)) / COUNT(*) AS rate
FROM j GROUP BY join_year
"""

CUSTOMER_MEMBERSHIP_STATUS_SQL = "WITH " + MEMBERSHIP_LINES_CTE + """,
c AS (SELECT customer_id, created_on FROM customers WHERE created_by IS NOT NULL AND created_by <> 2620)
SELECT COALESCE(c.customer_id, l.customer_id) AS customer_id, l.detail_id, c.created_on AS cust_created_on,
       l.transaction_date,
       CASE WHEN l.detail_id IS NULL THEN 'Insider' ELSE 'TC' END AS tc_or_insid,
       CASE WHEN CAST(c.created_on AS DATE) = CAST(l.detail_created_on AS DATE) THEN 'StartTC'
            WHEN CAST(c.created_on AS DATE) <> CAST(l.detail_created_on AS DATE) THEN 'StartInsider' END AS tc_when_join,
       CASE WHEN l.from_web THEN 'Web' WHEN NOT l.from_web THEN 'Center' END AS web_cent
FROM c FULL OUTER JOIN lines l ON c.customer_id = l.customer_id
"""


def _loyalty_sql():
    from mallmetrics.plans.traffic import scorecard_pivot_sql
    return "WITH " + MEMBERSHIP_LINES_CTE + """,
mc AS (SELECT DISTINCT customer_id FROM lines),
nc AS (SELECT customer_id, CAST(created_on AS DATE) AS date,
              CASE WHEN customer_id IN (SELECT customer_id FROM mc) THEN 'TC' ELSE 'Insider' END AS tc
       FROM customers WHERE created_by IS NOT NULL AND created_by <> 2620),
g1 AS (SELECT 'All' AS grouping, 'Portfolio' AS group_value, date FROM nm
       UNION ALL SELECT 'WebCent', web_cent, date FROM nm),
g2 AS (SELECT 'All' AS grouping, 'Portfolio' AS group_value, date, customer_id FROM nc
       UNION ALL SELECT 'TCorInsid', tc, date, customer_id FROM nc),
agg AS (
  SELECT 'NewMembers' AS type_name, grouping, group_value, p.period_type, p.date_order, p.period_year,
         COUNT(*) AS gross, MIN(date) AS first_day, MAX(date) AS last_day
  FROM g1 JOIN date_periods p ON date BETWEEN p.start_date AND p.end_date GROUP BY ALL
  UNION ALL
  SELECT 'NewCustomers', grouping, group_value, p.period_type, p.date_order, p.period_year,
         COUNT(DISTINCT customer_id), MIN(date), MAX(date)
  FROM g2 JOIN date_periods p ON date BETWEEN p.start_date AND p.end_date GROUP BY ALL
)
""" + scorecard_pivot_sql("type_name, grouping, group_value")


def _member_month_year_sql():
    from mallmetrics.plans.traffic import month_year_sql
    return month_year_sql("WITH d AS (" + NEW_MEMBERS_DAILY_BY_CHANNEL_SQL +
                          "), src AS (SELECT web_cent, date, new_mem_count FROM d WHERE web_cent IN ('Center', 'Web'))",
                          "new_mem_count", GOAL_YEARS, keys="web_cent", null_poisons=False)


LOYALTY_HEALTH_SCORECARD_SQL = _loyalty_sql()
NEW_MEMBER_MONTH_YEAR_ACTUALS_SQL = _member_month_year_sql()
