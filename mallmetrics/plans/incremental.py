"""Daily KPIs kept current from monthly deliveries of new and late rows.

The KPIs are stored by month.  A delivery rebuilds only the months that its rows
fall in, into a folder of its own, and then publishes a small list that says for
every month which folder holds it.  The list is one file and is written last, so
readers see all changes of a delivery or none, and a run that stops half way
leaves the old state as it was.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.columns import ts_in_days, utc_date, utc_ts
from mallmetrics.plans import contacts, members, traffic
from mallmetrics.session import shared_dir
from mallmetrics.sources import read_table
from mallmetrics.sources.sinks import write_table

#: Everything that arrived before is the first load; one delivery follows for every month from then on.
FIRST_DELIVERY = dt.date(2022, 1, 1)
PUBLISHED = "version long, delivery date, month date, folder string"


def counting_rows(spark: SparkSession, tables: str, days: tuple | None = None, wanted: Column | None = None, repeats: bool = False) -> DataFrame:
    """All rows that the three KPIs count: kpi, date, amount, customer_id (for distinct customers), delivery (null: first load).

    `days` = (first, last) restricts their dates at the scan; `wanted` is a
    condition on date and delivery, tested before repeats are sought.  With
    `repeats` they stay, which spares the search."""
    nobody = F.lit(None).cast("long").alias("customer_id")

    def arrived(rows: DataFrame, at: Column, key: list[str]) -> DataFrame:
        rows = rows.withColumn("delivery", F.when(at >= utc_ts(FIRST_DELIVERY), F.trunc(utc_date(at), "month")))
        rows = rows if wanted is None else rows.where(wanted)
        return rows.dropDuplicates(key) if key and not repeats else rows

    readings = arrived(traffic.counted_readings(spark, tables, days=days), F.col("arrived"), traffic.READING_KEY)
    optins = contacts.wifi_optin_rows(read_table(spark, tables, "contacts").where(ts_in_days("contact_date", *(days or (None, None)))),
                                      read_table(spark, tables, "contact_types"), members.closed_centers(spark, tables))
    optins = arrived(optins.withColumn("date", utc_date("contact_date")), F.col("created_on"), ["contact_id"])
    joined = arrived(members.new_member_lines(spark, tables, days), F.greatest("detail_created_on", "transaction_created_on"), [])
    return (readings.select(F.lit("traffic").alias("kpi"), "date", F.col("reading").alias("amount"), nobody, "delivery")
            .unionByName(optins.select(F.lit("wifi").alias("kpi"), "date", F.lit(None).cast("long").alias("amount"), "customer_id", "delivery"))
            .unionByName(joined.select(F.lit("new_members").alias("kpi"), "date", F.lit(1).cast("long").alias("amount"), nobody, "delivery")))


def delivered_months(spark: SparkSession, tables: str) -> dict[dt.date | None, list[dt.date]]:
    """The months that each delivery (None: the first load) brings rows for, in order."""
    months: dict[dt.date | None, list[dt.date]] = {}
    for r in counting_rows(spark, tables, repeats=True).select("delivery", F.trunc("date", "month").alias("month")).distinct().collect():
        months.setdefault(r.delivery, []).append(r.month)
    return {delivery: sorted(found) for delivery, found in months.items()}


def daily_kpis(rows: DataFrame) -> DataFrame:
    """kpi, date, value and the last delivery that brought a row for that date."""
    value = F.when(F.col("kpi") == "wifi", F.countDistinct("customer_id")).otherwise(F.coalesce(F.sum("amount"), F.lit(0)))
    return rows.groupBy("kpi", "date").agg(value.alias("value"), F.max("delivery").alias("last_delivery"))


def published(spark: SparkSession, store: str) -> DataFrame:
    """All lists published in `store`, one version for each delivery; the highest version is the current state."""
    try:
        return spark.read.schema(PUBLISHED).parquet(posixpath.join(store, "published"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return spark.createDataFrame([], PUBLISHED)


def apply_delivery(spark: SparkSession, tables: str, store: str, delivery: dt.date | None,
                   delivered: dict[dt.date | None, list[dt.date]] | None = None) -> list[dt.date]:
    """Bring the KPIs in `store` up to `delivery` (first day of its month; None: the first load) and return the months rebuilt.

    A delivery that was applied before changes nothing.  `delivered` is the
    result of `delivered_months`, if it is known already."""
    lists = published(spark, store).collect()  # a row for each month and delivery
    if any(r.delivery == delivery and r.version is not None for r in lists):
        return []
    months = (delivered_months(spark, tables) if delivered is None else delivered).get(delivery, [])
    version = max((r.version for r in lists), default=0)
    state = {r.month: r.folder for r in lists if r.version == version and r.month}
    if months:
        folder = f"months-{uuid.uuid4().hex[:12]}"
        last = (months[-1].replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        known = F.col("delivery").isNull() if delivery is None else F.col("delivery").isNull() | (F.col("delivery") <= F.lit(delivery))
        rows = counting_rows(spark, tables, (months[0], last), known & F.trunc("date", "month").isin(months))
        write_table(daily_kpis(rows).withColumn("month", F.trunc("date", "month")), posixpath.join(store, folder), ["month"])
        state |= dict.fromkeys(months, folder)
    entries = [(version + 1, delivery, month, folder) for month, folder in sorted(state.items())] or [(version + 1, delivery, None, None)]
    spark.createDataFrame(entries, PUBLISHED).coalesce(1).write.mode("append").parquet(posixpath.join(store, "published"))
    return months


def current_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The daily KPIs as last published in `store`: kpi, date, value, last_delivery."""
    lists = published(spark, store).collect()
    version = max((r.version for r in lists), default=0)
    months: dict[str, list[dt.date]] = {}
    for r in lists:
        if r.version == version and r.month:
            months.setdefault(r.folder, []).append(r.month)
    out = spark.createDataFrame([], "kpi string, date date, value long, last_delivery date")
    for folder, held in sorted(months.items()):
        part = spark.read.schema("kpi string, date date, value long, last_delivery date, month date").parquet(posixpath.join(store, folder))
        out = out.unionByName(part.where(F.col("month").isin(held)).drop("month"))
    return out


def incremental_kpi_refresh(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Apply all deliveries that `store` lacks, in order, and return its daily traffic, wifi customers and new members.

    Without `store` the KPIs go to a new folder under the shared checkpoint folder."""
    store = store or shared_dir(spark, "daily-kpis")
    delivered = delivered_months(spark, tables)
    for delivery in [None, *sorted(d for d in delivered if d)]:
        apply_delivery(spark, tables, store, delivery, delivered)
    return current_kpis(spark, store)


INCREMENTAL_KPI_REFRESH_SQL = "WITH " + members.MEMBERSHIP_LINES_CTE + """,
r AS (
  SELECT DISTINCT 'traffic' AS kpi, CAST(count_date AS DATE) AS date, count_id AS id,
         CASE WHEN center_id = 104 THEN traffic_count // 3 ELSE traffic_count END AS amount, NULL AS customer, COALESCE(modified_on, count_date) AS arrived
  FROM traffic_counts JOIN centers USING (center_id)
  WHERE count_date >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND count_date < TIMESTAMPTZ '2022-01-24 00:00:00+00'
    AND (center_id = 104 OR modified_on IS NOT NULL) AND is_active = 1 AND bldg_group_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'wifi', CAST(contact_date AS DATE), contact_id, NULL, customer_id, created_on FROM contacts
  WHERE promo_id IN (7001, 7002) AND contact_type_id IN (SELECT contact_type_id FROM contact_types)
    AND contact_date >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND contact_date < TIMESTAMPTZ '2022-01-25 00:00:00+00'
    AND (center_id IS NULL OR center_id NOT IN (SELECT center_id FROM centers WHERE is_closed))
  UNION ALL
  SELECT 'new_members', date, detail_id, 1, NULL, GREATEST(detail_created_on, t.created_on) FROM nm JOIN transactions t USING (transaction_id)
)
SELECT kpi, date, CAST(CASE WHEN kpi = 'wifi' THEN COUNT(DISTINCT customer) ELSE COALESCE(SUM(amount), 0) END AS BIGINT) AS value,
       CAST(MAX(date_trunc('month', arrived)) FILTER (WHERE arrived >= TIMESTAMPTZ '2022-01-01 00:00:00+00') AS DATE) AS last_delivery
FROM r GROUP BY kpi, date
"""
