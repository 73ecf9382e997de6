"""Streaming KPI series: the receipts daily funnel and daily wifi opt-ins.

Rows arrive in any order and may arrive late (receipts submitted weeks after
purchase, contacts entered days late); no row is dropped for lateness, so no
watermark is set.  Every metric is a streaming aggregation by day in complete
mode:

* Spark's state store keeps one running row per day (bounded by the
  calendar) and, for distinct customers, the (day, customer) pairs seen so
  far (RocksDB on local disk, checkpointed with the offsets);
* each micro-batch emits the whole daily table (one row per day: a few
  thousand rows for years of data) and the sink replaces one small folder
  with it, so storage stays one row per day however many batches run;
* a batch replayed after a failure re-emits the same table, so nothing is
  counted twice; offsets are committed only after the write, so nothing is
  lost on restart.

Row counts and distinct customers are two queries over the same source (a
query holds one aggregation); the current series joins their daily tables by
day.  Repeated contacts count once (streaming de-duplication on contact_id).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mallmetrics.functions.columns import utc_date
from mallmetrics.plans.contacts import wifi_optin_rows
from mallmetrics.plans.receipts import valid_receipt
from mallmetrics.session import shared_dir
from mallmetrics.sources import read_table
from mallmetrics.sources.tables import stream_table

RECEIPT_COUNTS, RECEIPT_CUSTOMERS = "receipt_counts", "receipt_customers"
WIFI_LOGS, WIFI_CUSTOMERS = "wifi_logs", "wifi_customers"


def daily_sink(path: str):
    """foreachBatch writer: replace the daily table at `path` with the batch's
    complete result.

    One row per day fits one file; the exchange before it leaves the stateful
    aggregation its own tasks."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(path)
    return write


def _start(daily: DataFrame, state_dir: str, checkpoint: str, name: str, trigger_once: bool) -> StreamingQuery:
    w = (daily.writeStream.outputMode("complete").queryName(f"{name}-{os.path.basename(state_dir)}")
         .foreachBatch(daily_sink(os.path.join(state_dir, name)))
         .option("checkpointLocation", os.path.join(checkpoint, name)))
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_daily(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    """A daily table written by `daily_sink` (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(state_dir, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return spark.createDataFrame([], schema)


def _distinct_customers_by_day(rows: DataFrame, alias: str) -> DataFrame:
    return (rows.where(F.col("customer_id").isNotNull()).dropDuplicates(["date", "customer_id"])
            .groupBy("date").agg(F.count(F.lit(1)).alias(alias)))


def start_receipts_funnel(spark: SparkSession, tables: str, state_dir: str, checkpoint: str,
                          trigger_once: bool = False, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two streams (counts and dollars; distinct customers) of the receipts funnel.

    A batch takes all new files unless `max_files_per_trigger` bounds it."""
    r = stream_table(spark, tables, "receipts", max_files_per_trigger).where(valid_receipt())
    r = r.select(utc_date("created_on").alias("date"), utc_date("purchase_date").alias("purchase_day"),
                 "customer_id", "receipt_amount")
    r = r.where(F.trunc("purchase_day", "month") == F.trunc("date", "month"))
    counts = r.groupBy("date").agg(F.count(F.lit(1)).alias("total_logged"),
                                   F.sum("receipt_amount").alias("total_dollars"))
    return [_start(counts, state_dir, checkpoint, RECEIPT_COUNTS, trigger_once),
            _start(_distinct_customers_by_day(r, "uniq_cust"), state_dir, checkpoint, RECEIPT_CUSTOMERS,
                   trigger_once)]


def receipts_funnel_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current daily funnel from the two daily tables."""
    counts = read_daily(spark, state_dir, RECEIPT_COUNTS,
                        "date date, total_logged bigint, total_dollars decimal(29,4)")
    customers = read_daily(spark, state_dir, RECEIPT_CUSTOMERS, "date date, uniq_cust bigint")
    return (counts.join(customers, "date", "full_outer")
            .select("date", F.coalesce("total_logged", F.lit(0)).cast("long").alias("total_logged"),
                    F.coalesce("uniq_cust", F.lit(0)).cast("long").alias("uniq_cust"),
                    F.coalesce("total_dollars", F.lit(0)).cast("decimal(29,4)").alias("total_dollars")))


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def receipts_stream_daily_funnel(spark: SparkSession, tables: str, state_dir: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Consume the receipts stream to its current end and return the daily funnel.

    With the same `state_dir` and `checkpoint`, a rerun resumes from the last
    committed position; by default a fresh pair of folders under the shared
    checkpoint root is used.
    """
    state_dir = state_dir or shared_dir(spark, "receipts-funnel-state")
    checkpoint = checkpoint or shared_dir(spark, "receipts-funnel-checkpoint")
    _await(start_receipts_funnel(spark, tables, state_dir, checkpoint, trigger_once=True))
    return receipts_funnel_state(spark, state_dir)


def start_wifi_optins(spark: SparkSession, tables: str, state_dir: str, checkpoint: str,
                      trigger_once: bool = False, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two streams (opt-ins; distinct customers) of the daily wifi series.

    A batch takes all new files unless `max_files_per_trigger` bounds it."""
    contacts = stream_table(spark, tables, "contacts", max_files_per_trigger)
    closed = read_table(spark, tables, "centers").where(F.col("is_closed")).select("center_id")
    rows = (wifi_optin_rows(contacts, read_table(spark, tables, "contact_types"), closed)
            .select("contact_id", utc_date("contact_date").alias("date"), "customer_id"))
    logs = rows.dropDuplicates(["contact_id"]).groupBy("date").agg(F.count(F.lit(1)).alias("uniq_log"))
    return [_start(logs, state_dir, checkpoint, WIFI_LOGS, trigger_once),
            _start(_distinct_customers_by_day(rows, "distc_cust"), state_dir, checkpoint, WIFI_CUSTOMERS,
                   trigger_once)]


def wifi_optins_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily opt-ins and distinct non-null customers from the two daily tables."""
    logs = read_daily(spark, state_dir, WIFI_LOGS, "date date, uniq_log bigint")
    customers = read_daily(spark, state_dir, WIFI_CUSTOMERS, "date date, distc_cust bigint")
    return (logs.join(customers, "date", "full_outer")
            .select("date", F.coalesce("uniq_log", F.lit(0)).cast("long").alias("uniq_log"),
                    F.coalesce("distc_cust", F.lit(0)).cast("long").alias("distc_cust")))


def contacts_stream_wifi_optins(spark: SparkSession, tables: str, state_dir: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Consume the contacts stream to its current end and return daily wifi opt-ins."""
    state_dir = state_dir or shared_dir(spark, "wifi-optins-state")
    checkpoint = checkpoint or shared_dir(spark, "wifi-optins-checkpoint")
    _await(start_wifi_optins(spark, tables, state_dir, checkpoint, trigger_once=True))
    return wifi_optins_state(spark, state_dir)


def _reference_sql():
    from mallmetrics.plans.contacts import WIFI_DAILY_OPTINS_SQL
    from mallmetrics.plans.receipts import RECEIPTS_DAILY_FUNNEL_SQL
    return (RECEIPTS_DAILY_FUNNEL_SQL,
            "SELECT date, uniq_log, distc_cust FROM (" + WIFI_DAILY_OPTINS_SQL + ") WHERE uniq_log > 0")


# Reference SQL: once the stream is consumed, the results equal the batch series.
RECEIPTS_STREAM_DAILY_FUNNEL_SQL, CONTACTS_STREAM_WIFI_OPTINS_SQL = _reference_sql()
