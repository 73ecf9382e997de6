"""Reading corpus tables and keeping intermediate tables between jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.session import shared_dir


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table `name` in folder `tables`, which may lie in any store that Spark reads."""
    return spark.read.parquet(posixpath.join(tables, f"{name}.parquet"))


def kept_table(df: DataFrame, name: str, folder: str | None = None, file_rows: int = 0) -> DataFrame:
    """`df` written once as Parquet in the shared checkpoint folder (there in `folder`, if given) and read back.

    A file gets at most `file_rows` rows, if given.  Later jobs read the written
    copy instead of recomputing it, and the loss of an executor costs nothing
    that was written."""
    path = folder or shared_dir(df.sparkSession, name)
    df.write.options(compression="zstd", maxRecordsPerFile=file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_kept_table(spark: SparkSession, folder: str) -> None:
    """Free the space of a kept table that nothing reads any more.

    Spark replaces it with a table without rows, which works in every store."""
    spark.createDataFrame([], "emptied boolean").write.mode("overwrite").parquet(folder)


def joined_by_text(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """`rows` with what was `found` for the same doc_id (null included) and text_key."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return rows.join(found, same, how).drop("found_id", "found_key")
