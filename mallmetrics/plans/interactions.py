"""Customer interactions: who served a customer when, and about what."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.columns import utc_ts
from mallmetrics.plans.contacts import WIFI_PROMOS
from mallmetrics.sources import read_table

LOG_START, LOG_END = dt.date(2019, 1, 1), dt.date(2022, 1, 25)
KEPT_STATUSES = ("A", "N", "I", "V", "F")
#: Titles of logins that belong to systems and technical staff.
TECHNICAL_TITLES = ("Web Service", "Junior Software Engineer", "PC Tech", "Tier 1 PC Tech", "IT", "Tech", "Software Engineer", "QA TEMP",
                    "Network Admin", "Temp Dev", "QA Contractor")
DAY_MICROS, SECOND_MICROS = 86_400_000_000, 1_000_000


def day_with_time_of(day: str | Column, time: str | Column) -> Column:
    """The UTC day of one timestamp with the UTC time of another, in whole seconds.

    Computed on instants, so the session's time zone has no part in it."""
    day, time = (F.unix_micros(F.col(c) if isinstance(c, str) else c) for c in (day, time))
    seconds = F.floor(F.pmod(time, F.lit(DAY_MICROS)) / SECOND_MICROS) * SECOND_MICROS
    return F.timestamp_micros((day - F.pmod(day, F.lit(DAY_MICROS)) + seconds).cast("long"))


def customer_interaction_log(spark: SparkSession, tables: str, first: dt.date = LOG_START, last: dt.date = LOG_END) -> DataFrame:
    """One row for every transaction line and every wifi opt-in from `first` to the start of `last`, at centers that aren't closed.

    An interaction happened on the day it is booked for, at the time it was
    entered.  Lines, products, promotions and logins that are unknown leave
    their columns null; a login without a title counts as technical.  Opt-ins
    need a known contact type and promotion, and have no staff."""
    window = lambda c: (F.col(c) >= utc_ts(first)) & (F.col(c) < utc_ts(last + dt.timedelta(days=1)))
    closed = read_table(spark, tables, "centers").where("is_closed").select("center_id")
    promos = read_table(spark, tables, "promos").select("promo_id", F.col("description").alias("promo"))
    products = read_table(spark, tables, "products").select(
        "product_id", F.concat("product_name", F.lit("-"), F.coalesce("description", F.lit(""))).alias("product"))
    logins = read_table(spark, tables, "logins").select(
        F.col("login_id").alias("created_by"), F.concat("first_name", F.lit(" "), "last_name").alias("csr_name"), "title")
    kept = F.col("status").isin(list(KEPT_STATUSES))
    headers = (read_table(spark, tables, "transactions").where(kept & window("transaction_date"))
               .select("transaction_id", "customer_id", "center_id", "created_by", day_with_time_of("transaction_date", "created_on").alias("occurred_at")))
    lines = (read_table(spark, tables, "transaction_details").where(kept).select("detail_id", "transaction_id", "product_id", "promo_id", "description")
             .join(headers, "transaction_id").join(promos, "promo_id", "left").join(products, "product_id", "left").join(logins, "created_by", "left"))
    technical = F.col("title").isNull() | F.col("title").isin(list(TECHNICAL_TITLES))
    sales = lines.select(F.lit("Regular transactions").alias("source"), F.col("detail_id").alias("event_id"), "customer_id", "center_id", "occurred_at",
                         "csr_name", "title", F.when(technical, "Web-Tech").otherwise("Human").alias("user_type"),
                         F.coalesce("promo", "description", "product").alias("detail"))
    nobody = F.lit(None).cast("string")
    optins = (read_table(spark, tables, "contacts").where(F.col("promo_id").isin(list(WIFI_PROMOS)) & window("contact_date"))
              .join(read_table(spark, tables, "contact_types").select("contact_type_id"), "contact_type_id", "left_semi")
              .dropDuplicates(["contact_id"]).join(promos, "promo_id")
              .select(F.lit("Customer Contact").alias("source"), F.col("contact_id").alias("event_id"), "customer_id", "center_id",
                      day_with_time_of("contact_date", "created_on").alias("occurred_at"), nobody.alias("csr_name"), nobody.alias("title"),
                      nobody.alias("user_type"), F.coalesce("promo", F.lit("")).alias("detail")))
    return sales.unionByName(optins).where(F.col("occurred_at") <= utc_ts(last)).join(closed, "center_id", "left_anti").select(
        "source", "event_id", "customer_id", "center_id", "occurred_at", "csr_name", "title", "user_type", "detail")


CUSTOMER_INTERACTION_LOG_SQL = """
WITH open AS (SELECT center_id FROM centers WHERE NOT is_closed),
e AS (
  SELECT 'Regular transactions' AS source, d.detail_id AS event_id, t.customer_id, t.center_id,
         date_trunc('day', t.transaction_date) + (date_trunc('second', t.created_on) - date_trunc('day', t.created_on)) AS occurred_at,
         l.first_name || ' ' || l.last_name AS csr_name, l.title,
         CASE WHEN l.title IS NULL OR l.title IN ('Web Service', 'Junior Software Engineer', 'PC Tech', 'Tier 1 PC Tech', 'IT', 'Tech',
              'Software Engineer', 'QA TEMP', 'Network Admin', 'Temp Dev', 'QA Contractor') THEN 'Web-Tech' ELSE 'Human' END AS user_type,
         COALESCE(r.description, d.description, p.product_name || '-' || COALESCE(p.description, '')) AS detail
  FROM transaction_details d JOIN transactions t USING (transaction_id)
  LEFT JOIN promos r ON r.promo_id = d.promo_id LEFT JOIN products p ON p.product_id = d.product_id
  LEFT JOIN logins l ON l.login_id = t.created_by
  WHERE t.status IN ('A', 'N', 'I', 'V', 'F') AND d.status IN ('A', 'N', 'I', 'V', 'F')
  UNION ALL
  SELECT 'Customer Contact', c.contact_id, c.customer_id, c.center_id,
         date_trunc('day', c.contact_date) + (date_trunc('second', c.created_on) - date_trunc('day', c.created_on)), NULL, NULL, NULL, COALESCE(r.description, '')
  FROM (SELECT DISTINCT * FROM contacts) c JOIN contact_types USING (contact_type_id) JOIN promos r ON r.promo_id = c.promo_id
  WHERE c.promo_id IN (7001, 7002)
)
SELECT * FROM e WHERE occurred_at BETWEEN TIMESTAMPTZ '2019-01-01 00:00:00+00' AND TIMESTAMPTZ '2022-01-25 00:00:00+00'
  AND (center_id IS NULL OR center_id IN (SELECT center_id FROM open) OR center_id NOT IN (SELECT center_id FROM centers))
"""
