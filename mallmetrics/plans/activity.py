"""Member activity: one event log from contacts, membership transactions and
logged receipts; per-year activity mix, first activity, active-member scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import day_spine
from mallmetrics.functions.columns import concat_null_as_empty, right_closed_bucket, ts_in_days, utc_date, utc_ts
from mallmetrics.operators.periods import attach_periods, period_envelope, pivot_orders, select_periods
from mallmetrics.operators.reshape import add_total_row, month_year_table
from mallmetrics.plans.members import ACTIVE_STATUSES, membership_lines
from mallmetrics.sources import read_table
from mallmetrics.sources.tables import day_of

LOG_START = dt.date(2021, 1, 1)
RUNNING_YEAR = 2022
SRC_CONTACT, SRC_TXN, SRC_RECEIPT = "Customer Contact", "Regular transactions", "Logged Receipts"
ACTIVITY_BREAKS = [0, 1, 5, 10, 50, 100]
MATRIX_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]
ACTIVE_WINDOW_MONTHS = 18
ACTIVE_PERIODS = ["Wk", "Lck-MTD", "Lck-YTD"]
# The first month of the trend has a full window of contacts before it.
TREND_FIRST_MONTH, TREND_LAST_MONTH = dt.date(2017, 7, 1), dt.date(2021, 12, 1)


def members_only(rows: DataFrame, spark: SparkSession, tables: str) -> DataFrame:
    """`rows` of customers with a membership line.

    A plain semi join: adaptive execution can split the rows of a customer with very many."""
    return rows.join(membership_lines(spark, tables).select("customer_id"), "customer_id", "left_semi")


def customer_events(spark: SparkSession, tables: str, start: dt.date = LOG_START) -> DataFrame:
    """Contacts, membership transactions and logged receipts of all customers, dated `start` or later."""
    types = read_table(spark, tables, "contact_types")
    contacts = (read_table(spark, tables, "contacts")
                .where((F.col("promo_id") != 0) & (F.col("contact_date") >= utc_ts(start)))
                .dropDuplicates(["contact_id"])
                .join(types, "contact_type_id", "left")
                .select("customer_id", utc_date("contact_date").alias("day"), F.lit(SRC_CONTACT).alias("source"),
                        F.col("indicates_activity").alias("cust_act"),
                        concat_null_as_empty(F.col("type_name"), F.concat(F.lit("-"), F.col("description")))
                        .alias("detail"),
                        F.col("contact_id").alias("event_id")))
    tx = (read_table(spark, tables, "transactions")
          .where(F.col("status").isin(list(ACTIVE_STATUSES)) & (F.col("transaction_date") >= utc_ts(start)))
          .select("transaction_id", "customer_id", "transaction_date"))
    lines = (read_table(spark, tables, "transaction_details")
             .where(F.col("status").isin(list(ACTIVE_STATUSES)))
             .select("transaction_id", "detail_id", "description")
             .join(tx, "transaction_id", "inner")
             .select("customer_id", utc_date("transaction_date").alias("day"), F.lit(SRC_TXN).alias("source"),
                     F.lit(1).alias("cust_act"), F.coalesce("description", F.lit("")).alias("detail"),
                     F.col("detail_id").alias("event_id")))
    receipts = (read_table(spark, tables, "receipts").where(F.col("created_on") >= utc_ts(start))
                .select("customer_id", utc_date("created_on").alias("day"), F.lit(SRC_RECEIPT).alias("source"),
                        F.lit(1).alias("cust_act"),
                        concat_null_as_empty(F.col("tenant_code"), F.lit("-"), F.col("receipt_amount"))
                        .alias("detail"),
                        F.col("receipt_id").alias("event_id")))
    return contacts.unionByName(lines).unionByName(receipts).withColumn("cust_act", F.col("cust_act").cast("int"))


def activity_log(spark: SparkSession, tables: str, start: dt.date = LOG_START) -> DataFrame:
    """Events of members (customers with a membership line) dated `start` or later."""
    return members_only(customer_events(spark, tables, start), spark, tables).select(
        "customer_id", "day", "source", "cust_act", "detail", "event_id")


def active_member_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per (member, cust_act, year): counts by source, active-without-receipts flag, activity bucket."""
    running = day_of(tables, dt.date(RUNNING_YEAR, 1, 1)).year
    log = customer_events(spark, tables, dt.date(running - 1, 1, 1)).withColumn("year", F.year("day")).where(F.col("year") != running)

    def n(src):
        return F.nullif(F.count(F.when(F.col("source") == src, 1)), F.lit(0)).cast("long")

    per = log.groupBy("customer_id", "cust_act", "year").agg(
        n(SRC_CONTACT).alias("cc"), n(SRC_TXN).alias("txn"), n(SRC_RECEIPT).alias("rec"))
    per = members_only(per, spark, tables)
    activ = (F.coalesce("cc", F.lit(0)) + F.coalesce("txn", F.lit(0))).cast("long")
    return per.select(
        "customer_id", "cust_act", F.col("year").cast("int").alias("year"), "cc", "txn", "rec",
        F.when(F.col("rec").isNull() & (F.col("cc").isNotNull() | F.col("txn").isNotNull()), "NoRec_WithAct")
        .otherwise("YesRec").alias("act_no_rec"),
        activ.alias("activ_count"), right_closed_bucket(activ, ACTIVITY_BREAKS).alias("bucket"))


def member_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """How active members are, as three breakdowns of the yearly activity history.

    'flag' and 'bucket' count member-years, 'members' counts distinct members
    with and without receipts."""
    history = active_member_history(spark, tables)
    none = F.lit(None)
    kinds = F.array(
        F.struct(F.lit("flag").alias("breakdown"), F.col("cust_act"), none.cast("string").alias("bucket")),
        F.struct(F.lit("bucket").alias("breakdown"), none.cast("int").alias("cust_act"), F.col("bucket")))
    years = (history.select("act_no_rec", F.inline(kinds))
             .groupBy("breakdown", "cust_act", "act_no_rec", "bucket").agg(F.count(F.lit(1)).alias("n")))
    members = history.groupBy("act_no_rec").agg(F.countDistinct("customer_id").alias("n"))
    return years.unionByName(members.select(F.lit("members").alias("breakdown"), none.cast("int").alias("cust_act"),
                                            "act_no_rec", none.cast("string").alias("bucket"), "n"))


def first_activity_per_customer_year(spark: SparkSession, tables: str, start: dt.date = LOG_START) -> DataFrame:
    """First activity day and number of activities per (member, year), from `start` on."""
    log = customer_events(spark, tables, start).where(F.col("cust_act") == 1)
    first = (log.groupBy("customer_id", F.year("day").cast("int").alias("year"))
             .agg(F.min("day").alias("first_day"), F.count(F.lit(1)).alias("activities")))
    return members_only(first, spark, tables)


def first_activity_month_matrix(spark: SparkSession, tables: str, years: list[int] = MATRIX_YEARS) -> DataFrame:
    """Members by month of first activity of the year; month rows plus a total row."""
    first = first_activity_per_customer_year(spark, tables, dt.date(min(years), 1, 1)).select(
        F.col("first_day").alias("date"), F.lit(1).alias("one"))
    t = month_year_table(first, "date", "one", years, null_poisons=False, goal_column=False)
    t = t.select("month_num", "month_name", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in years])
    return add_total_row(t, [f"y{y}" for y in years])


def activity_events(spark: SparkSession, tables: str, days: tuple | None = None) -> DataFrame:
    """(customer, day) activity events for the active-member count;
    `days` = (first, last) restricts event dates at the scan.

    Repeats are not removed here: the count is of distinct customers per
    period, whose partial aggregation drops them map-side, so a separate
    de-duplication would only add a shuffle of every event."""
    days = (days or (None, None))[:2]
    details = read_table(spark, tables, "transaction_details").select("transaction_id")
    tx = (read_table(spark, tables, "transactions")
          .where(F.col("status").isin(list(ACTIVE_STATUSES)) & F.col("customer_id").isNotNull()
                 & F.col("transaction_date").isNotNull() & ts_in_days("transaction_date", *days))
          .join(details, "transaction_id", "left_semi")
          .select("customer_id", utc_date("transaction_date").alias("day")))
    types = read_table(spark, tables, "contact_types").where(F.col("indicates_activity") == 1)
    contacts = (read_table(spark, tables, "contacts")
                .where(F.col("customer_id").isNotNull() & ts_in_days("contact_date", *days))
                .join(types.select("contact_type_id"), "contact_type_id", "left_semi")
                .select("customer_id", utc_date("contact_date").alias("day")))
    return tx.unionByName(contacts)


def active_members_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active customers in windows reaching 18 months back from each period start."""
    periods = (select_periods(read_table(spark, tables, "date_periods"), ACTIVE_PERIODS)
               .withColumn("start_date", F.add_months("start_date", -ACTIVE_WINDOW_MONTHS)))
    env = period_envelope(periods)
    joined = attach_periods(activity_events(spark, tables, env), periods, "day", envelope=env)
    agg = (joined.groupBy("period_type", "date_order", "period_year")
           .agg(F.countDistinct("customer_id").alias("gross"),
                F.min("day").alias("first_day"), F.max("day").alias("last_day"))
           .withColumns({"grouping": F.lit("actMem"), "group_value": F.lit("actMem")}))
    return pivot_orders(agg, ["grouping", "group_value"])


def active_members_trend(spark: SparkSession, tables: str, first: dt.date = TREND_FIRST_MONTH,
                         last: dt.date = TREND_LAST_MONTH) -> DataFrame:
    """Members active within the last 18 months, for every month, with those gained and lapsed.

    A month with activity keeps its customer active through the 18 months after
    it, so each customer's history is a few stretches; starts and ends of
    stretches are counted by month and summed up, and no event is repeated for
    the months it counts in."""
    number = lambda d: F.year(d) * 12 + F.month(d) - 1
    since = dt.date(first.year + (first.month - 1 - ACTIVE_WINDOW_MONTHS) // 12, (first.month - 1 - ACTIVE_WINDOW_MONTHS) % 12 + 1, 1)
    until = last.replace(day=28) + dt.timedelta(days=4)
    until -= dt.timedelta(days=until.day)
    months = (activity_events(spark, tables, (since, until)).select("customer_id", number("day").alias("active_in")).distinct())
    by_customer = Window.partitionBy("customer_id").orderBy("active_in")
    lapse = lambda month: month + ACTIVE_WINDOW_MONTHS + 1
    stretches = months.select("active_in", F.lag("active_in").over(by_customer).alias("before"), F.lead("active_in").over(by_customer).alias("after"))
    starts = F.when(F.col("before").isNull() | (F.col("active_in") > lapse(F.col("before"))), F.struct(F.col("active_in").alias("in_month"), F.lit(1).alias("change")))
    ends = F.when(F.col("after").isNull() | (F.col("after") > lapse(F.col("active_in"))), F.struct(lapse(F.col("active_in")).alias("in_month"), F.lit(-1).alias("change")))
    changes = (stretches.select(F.explode(F.array(starts, ends)).alias("c")).where("c is not null")
               .groupBy(F.greatest("c.in_month", F.lit(first.year * 12 + first.month - 1)).alias("in_month"))
               .agg(F.count(F.when(F.col("c.change") > 0, 1)).alias("gained"), F.count(F.when(F.col("c.change") < 0, 1)).alias("lapsed")))
    calendar = day_spine(spark, first, last, "month").where(F.dayofmonth("month") == 1)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each month
    gained, lapsed = (F.coalesce(c, F.lit(0)) for c in ("gained", "lapsed"))
    later = F.col("month") > F.lit(first)
    return (calendar.join(changes, number("month") == F.col("in_month"), "left")
            .select("month", F.sum(gained - lapsed).over(so_far).alias("active"), F.when(later, gained).alias("gained"), F.when(later, lapsed).alias("lapsed")))


# Reference SQL (DuckDB, UTC session).
ACTIVITY_LOG_SQL = """
WITH lines AS (
  SELECT t.customer_id FROM transaction_details d JOIN transactions t USING (transaction_id)
  WHERE d.product_id = 1 AND d.deleted_on IS NULL AND d.status IN ('A', 'N') AND t.status IN ('A', 'N')
),
m AS (SELECT DISTINCT customer_id FROM lines),
c AS (SELECT DISTINCT * FROM contacts)
SELECT c.customer_id, CAST(c.contact_date AS DATE) AS day, 'Customer Contact' AS source,
       ct.indicates_activity AS cust_act,
       COALESCE(ct.type_name, '') || COALESCE('-' || ct.description, '') AS detail, c.contact_id AS event_id
FROM c LEFT JOIN contact_types ct USING (contact_type_id)
WHERE c.promo_id <> 0 AND c.contact_date >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
  AND c.customer_id IN (SELECT customer_id FROM m)
UNION ALL
SELECT t.customer_id, CAST(t.transaction_date AS DATE), 'Regular transactions', 1, COALESCE(d.description, ''), d.detail_id
FROM transactions t JOIN transaction_details d USING (transaction_id)
WHERE t.status IN ('A', 'N') AND d.status IN ('A', 'N') AND t.transaction_date >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
  AND t.customer_id IN (SELECT customer_id FROM m)
UNION ALL
SELECT customer_id, CAST(created_on AS DATE), 'Logged Receipts', 1,
       COALESCE(tenant_code, '') || '-' || COALESCE(CAST(receipt_amount AS VARCHAR), ''), receipt_id
FROM receipts
WHERE created_on >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AND customer_id IN (SELECT customer_id FROM m)
"""

ACTIVE_MEMBER_HISTORY_SQL = "WITH l AS (" + ACTIVITY_LOG_SQL + """),
p AS (
  SELECT customer_id, cust_act, CAST(year(day) AS INTEGER) AS year,
         NULLIF(COUNT(*) FILTER (WHERE source = 'Customer Contact'), 0) AS cc,
         NULLIF(COUNT(*) FILTER (WHERE source = 'Regular transactions'), 0) AS txn,
         NULLIF(COUNT(*) FILTER (WHERE source = 'Logged Receipts'), 0) AS rec
  FROM l WHERE year(day) <> 2022 GROUP BY ALL
)
SELECT customer_id, cust_act, year, cc, txn, rec,
       CASE WHEN rec IS NULL AND (cc IS NOT NULL OR txn IS NOT NULL) THEN 'NoRec_WithAct' ELSE 'YesRec' END AS act_no_rec,
       COALESCE(cc, 0) + COALESCE(txn, 0) AS activ_count,
       CASE WHEN COALESCE(cc, 0) + COALESCE(txn, 0) > 100 THEN '(100,Inf]'
            WHEN COALESCE(cc, 0) + COALESCE(txn, 0) > 50 THEN '(50,100]'
            WHEN COALESCE(cc, 0) + COALESCE(txn, 0) > 10 THEN '(10,50]'
            WHEN COALESCE(cc, 0) + COALESCE(txn, 0) > 5 THEN '(5,10]'
            WHEN COALESCE(cc, 0) + COALESCE(txn, 0) > 1 THEN '(1,5]'
            WHEN COALESCE(cc, 0) + COALESCE(txn, 0) > 0 THEN '(0,1]' END AS bucket
FROM p
"""

FIRST_ACTIVITY_PER_CUSTOMER_YEAR_SQL = "WITH l AS (" + ACTIVITY_LOG_SQL + """)
SELECT customer_id, CAST(year(day) AS INTEGER) AS year, MIN(day) AS first_day, COUNT(*) AS activities
FROM l WHERE cust_act = 1 GROUP BY ALL
"""

FIRST_ACTIVITY_MONTH_MATRIX_SQL = "WITH f AS (" + FIRST_ACTIVITY_PER_CUSTOMER_YEAR_SQL.replace("2021-01-01", "2017-01-01") + """),
a AS (PIVOT (SELECT CAST(month(first_day) AS INTEGER) AS month_num, 'y' || year(first_day) AS y FROM f)
      ON y IN ('y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022') USING NULLIF(COUNT(*), 0) GROUP BY month_num),
m AS (SELECT CAST(range AS INTEGER) AS month_num FROM range(1, 13)),
t AS (SELECT m.month_num, strftime(make_date(2000, m.month_num, 1), '%b') AS month_name, a.* EXCLUDE (month_num)
      FROM m LEFT JOIN a USING (month_num))
SELECT * FROM t
UNION ALL SELECT 13, 'Total', SUM(y2017), SUM(y2018), SUM(y2019), SUM(y2020), SUM(y2021), SUM(y2022) FROM t
"""


def _active_sql():
    from mallmetrics.plans.traffic import scorecard_pivot_sql
    return """
WITH e AS (
  SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day FROM transactions
  WHERE status IN ('A', 'N') AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    AND transaction_id IN (SELECT transaction_id FROM transaction_details)
  UNION
  SELECT customer_id, CAST(contact_date AS DATE) FROM contacts
  WHERE customer_id IS NOT NULL
    AND contact_type_id IN (SELECT contact_type_id FROM contact_types WHERE indicates_activity = 1)
),
p AS (SELECT period_type, date_order, period_year, CAST(start_date - INTERVAL 18 MONTH AS DATE) AS s, end_date AS e
      FROM date_periods WHERE period_type IN ('Wk', 'Lck-MTD', 'Lck-YTD')),
agg AS (
  SELECT 'actMem' AS grouping, 'actMem' AS group_value, p.period_type, p.date_order, p.period_year,
         COUNT(DISTINCT customer_id) AS gross, MIN(day) AS first_day, MAX(day) AS last_day
  FROM e JOIN p ON e.day BETWEEN p.s AND p.e GROUP BY ALL
)
""" + scorecard_pivot_sql("grouping, group_value")


ACTIVE_MEMBERS_SCORECARD_SQL = _active_sql()

MEMBER_ACTIVITY_SUMMARY_SQL = f"""
WITH h AS ({ACTIVE_MEMBER_HISTORY_SQL})
SELECT 'flag' AS breakdown, cust_act, act_no_rec, NULL AS bucket, count(*) AS n FROM h GROUP BY 2, 3
UNION ALL SELECT 'bucket', NULL, act_no_rec, bucket, count(*) FROM h GROUP BY 3, 4
UNION ALL SELECT 'members', NULL, act_no_rec, NULL, count(DISTINCT customer_id) FROM h GROUP BY 3
"""

ACTIVE_MEMBERS_TREND_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2017-07-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
events AS (
  SELECT customer_id, CAST(transaction_date AS DATE) AS day FROM transactions t
  WHERE status IN ('A', 'N') AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    AND transaction_id IN (SELECT transaction_id FROM transaction_details)
  UNION ALL
  SELECT customer_id, CAST(contact_date AS DATE) FROM contacts
  WHERE customer_id IS NOT NULL AND contact_type_id IN (SELECT contact_type_id FROM contact_types WHERE indicates_activity = 1)
),
active AS (SELECT DISTINCT month, customer_id FROM months JOIN events
           ON day BETWEEN month - INTERVAL 18 MONTH AND last_day(month)),
sides AS (
  SELECT month, customer_id, 1 AS now, 0 AS before FROM active
  UNION ALL SELECT CAST(month + INTERVAL 1 MONTH AS DATE), customer_id, 0, 1 FROM active WHERE month < DATE '2021-12-01'
),
each AS (SELECT month, customer_id, max(now) AS now, max(before) AS before FROM sides GROUP BY 1, 2)
SELECT m.month, count(CASE WHEN now = 1 THEN 1 END) AS active,
  CASE WHEN m.month > DATE '2017-07-01' THEN count(CASE WHEN now = 1 AND before = 0 THEN 1 END) END AS gained,
  CASE WHEN m.month > DATE '2017-07-01' THEN count(CASE WHEN now = 0 AND before = 1 THEN 1 END) END AS lapsed
FROM months m LEFT JOIN each USING (month) GROUP BY m.month
"""
