"""Session settings the jobs rely on, and the shared folder for written stages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library is written for: UTC wall clock for
# date extraction, ANSI arithmetic, adaptive execution with skew splitting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming de-duplication keeps every key it has seen (late rows are
    # never dropped, so no watermark evicts them); RocksDB keeps that state on
    # local disk with incremental checkpoints instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "mallmetrics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave `master` unset so the launcher decides; tests pass
    `local[N]`.  The web UI stays off: jobs here are batch and scripted.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    if not shuffle_partitions:
        size_shuffles_for_cluster(spark)
    return spark


# Shuffle sizing when the caller sets no partition count: adaptive execution
# starts every shuffle with SHUFFLE_TASKS_PER_CORE tasks per core of the
# cluster and merges neighbours up to ADVISORY_PARTITION_BYTES, so a shuffle
# of many terabytes is split finely enough to stay out of spill while a small
# one collapses to a few tasks.
SHUFFLE_TASKS_PER_CORE = 4
SPARK_DEFAULT_SHUFFLE_PARTITIONS = "200"
ADVISORY_PARTITION_BYTES = "128m"


def initial_shuffle_partitions(cores: int) -> int:
    """Adaptive starting task count of a shuffle on a cluster with `cores`
    cores: SHUFFLE_TASKS_PER_CORE per core, never below Spark's default."""
    return max(int(SPARK_DEFAULT_SHUFFLE_PARTITIONS), SHUFFLE_TASKS_PER_CORE * int(cores))


def size_shuffles_for_cluster(spark: SparkSession) -> None:
    """Set the adaptive initial shuffle partition count from the cluster's
    cores, unless the session already names one."""
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None):
        return
    if (spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions")
            or spark.conf.get("spark.sql.shuffle.partitions") != SPARK_DEFAULT_SHUFFLE_PARTITIONS):
        return
    initial = initial_shuffle_partitions(spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", ADVISORY_PARTITION_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (`spark.checkpoint.dir` or the context's checkpoint
    directory).  Only a local-mode session (tests, a laptop) without one gets
    a fresh folder of its own; on a cluster a machine-local folder would not
    be readable by other executors, so the setting is required there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage (HDFS, object store): "
                         "checkpointed stages, streaming state and refresh outputs are written there")
    local = tempfile.mkdtemp(prefix="mallmetrics-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and saved under the shared checkpoint folder.

    For small intermediate results that a plan reads several times: later
    reads come from the saved copy (no rescans of the source), and the saved
    copy survives the loss of the executors that computed it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
