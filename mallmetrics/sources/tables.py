"""Source readers.

Every table is read with its declared schema: no inference pass over the
data, stable types, and Parquet column pruning / predicate pushdown stay
available to Catalyst.  Tables live in one folder as `<name>.parquet`
(a file or a folder of part files); a `.csv` export with a header is read
the same way when no Parquet copy exists.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import reporting_periods
from mallmetrics.functions.columns import utc_ts
from mallmetrics.schemas import TABLES

# When each growing table's rows became known.
KNOWN_ON = {"traffic_counts": "count_date", "receipts": "created_on", "contacts": "created_on", "customers": "created_on",
            "transactions": "created_on", "transaction_details": "created_on"}


class TablesOn(str):
    """A table folder as it was known at the end of a day.

    Works wherever a folder is expected; readers leave out what came later."""

    def __new__(cls, folder: str, day: dt.date):
        self = super().__new__(cls, folder)
        self.day = day
        return self


def day_of(tables: str, default: dt.date) -> dt.date:
    """The day that `tables` were known on, or `default` for a plain folder."""
    return tables.day if isinstance(tables, TablesOn) else default


def known_rows(df: DataFrame, tables: str, name: str) -> DataFrame:
    """`df` without rows that came after the day of `tables`, if it has one; undated rows stay."""
    if not isinstance(tables, TablesOn):
        return df
    if name in KNOWN_ON:
        came = F.col(KNOWN_ON[name])
        return df.where(came.isNull() | (came < utc_ts(tables.day + dt.timedelta(days=1))))
    if name == "lease_sales":
        return df.where(F.col("date_key") <= int(tables.day.strftime("%Y%m%d")))
    if name == "web_sessions":
        day = F.to_date(F.when(F.col("day_index").rlike(r"^\d+/\d+/\d{4}$"), F.col("day_index")), "M/d/yyyy")
        return df.where(day.isNull() | (day <= F.lit(tables.day)))
    return df


def known_days(df: DataFrame, tables: str, day: str) -> DataFrame:
    """A series without the days of a zero-filled calendar that `tables` can't know yet."""
    return df.where(F.col(day) <= F.lit(tables.day)) if isinstance(tables, TablesOn) else df


def table_path(tables: str, name: str) -> str:
    return posixpath.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read source table `name` from folder `tables` with its declared schema.

    Works for any file system URI Spark can read (local, HDFS, object stores):
    the existence check is Spark's own path resolution."""
    schema = TABLES[name]
    if name == "date_periods" and isinstance(tables, TablesOn):  # the supplied ones are for one report date
        day = spark.range(1).select(F.lit(tables.day).alias("run_day"))
        return reporting_periods(day).select(schema.names)
    try:
        return known_rows(spark.read.schema(schema).parquet(table_path(tables, name)), tables, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return known_rows(spark.read.schema(schema).option("header", True).csv(posixpath.join(tables, f"{name}.csv")), tables, name)


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read source table `name` as a stream of appended files (declared schema).

    A table stored as a folder of part files is watched as that folder; a
    table stored as a single file is watched through its folder with a file
    name filter, so new copies dropped under the same name pattern arrive as
    new micro-batches.  Which of the two it is comes from Spark's listing of
    the table's files, so any file system URI works.
    """
    schema = TABLES[name]
    path = table_path(tables, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = bool(files) and all(f.rstrip("/").endswith("/" + posixpath.basename(path)) for f in files)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path) or ".")
