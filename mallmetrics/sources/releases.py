"""Publishing several outputs as one set.

Every set is written into a folder of its own.  A manifest row, appended last as
one small file, makes it visible.  So readers see a whole set or the one before,
also when a job stops between two outputs or a new set is being written.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.sources.sinks import write_table

MANIFEST_COLUMNS = "published_ns long, outputs map<string,string>"


def publish_set(outputs: dict[str, DataFrame], folder: str, write: Callable[[DataFrame, str], str] = write_table) -> dict[str, str]:
    """Write all `outputs` below `folder` and make them visible together; returns the path of each."""
    spark = next(iter(outputs.values())).sparkSession
    folder, release = folder.rstrip("/"), uuid.uuid4().hex
    paths = {name: write(df, f"{folder}/data/{release}/{name}") for name, df in outputs.items()}
    row = spark.createDataFrame([(time.time_ns(), paths)], MANIFEST_COLUMNS)
    row.coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    return paths


def published_set(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each output of the newest whole set in `folder`; empty if none was published yet."""
    try:
        manifest = spark.read.schema(MANIFEST_COLUMNS).parquet(f"{folder.rstrip('/')}/manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = manifest.orderBy(F.desc("published_ns")).first()
    return dict(newest.outputs) if newest else {}
