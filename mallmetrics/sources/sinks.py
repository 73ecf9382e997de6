"""Output writers.

Outputs are replaced on rerun (overwrite), never appended, so a job stopped
half way can simply be started again.  Reports go out as CSV with a header and
`NA` for null, like the spreadsheets the business reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as Parquet at `path`, replacing what an earlier run wrote there.

    With `partition_by`, rows are rebalanced on the partition columns first:
    each task writes few files, and adaptive execution splits a partition
    value that holds too much data (a busy month of receipts) over several
    tasks of the advisory size, where a plain repartition would send all of
    it to one task.
    """
    writer = df
    if partition_by:
        writer = df.hint("rebalance", *partition_by)
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a report as CSV with header and `NA` for null, replacing earlier output.

    Reports are small (bounded by groups x periods, not by fact rows), so by
    default they are written as one file.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("nullValue", "NA")
        .option("emptyValue", "").csv(path))
    return path
