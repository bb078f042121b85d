"""Session settings shared by every job, and the scratch area used for
staged writes, stream checkpoints and lineage cuts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: all times are UTC, payload maps keep the last
# of two equal keys, and adaptive execution re-plans joins and skewed shuffles.
# Readings take about 30 times as much memory as in their compressed files. Planned by
# the size of its files, a table of millions of readings would be gathered on the driver
# and broadcast.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.fileCompressionFactor": "30.0",
    # The feature plans carry hundreds of conditional columns; inferring
    # constraints over them costs far more than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
}


# Starting points for a large cluster, applied by build_session only where the
# cluster configuration leaves them unset. Shuffles start wide and adaptive
# execution merges small partitions towards the advisory size, so a stage
# neither spills for lack of partitions nor runs thousands of empty tasks.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2048",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Adaptive execution merges shuffle partitions but never splits them, so the partitions at
# the start bound how small a task's share of a large table can be.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
WIDE = 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def widen_shuffles(spark: SparkSession) -> None:
    """Start shuffles with at least ``WIDE`` partitions, for jobs that make far more rows than they read."""
    if int(spark.conf.get(INITIAL_PARTITIONS, None) or 0) < WIDE:
        spark.conf.set(INITIAL_PARTITIONS, str(WIDE))


def build_session(master: str | None = None, app_name: str = "sitepulse",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    ``checkpoint_dir`` is only applied when the cluster does not already name
    one in ``spark.checkpoint.dir``; on a cluster it must be a shared folder.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        conf = spark.sparkContext.getConf()
        for key, value in CLUSTER_DEFAULTS.items():
            if not conf.contains(key) and not (key == "spark.sql.shuffle.partitions" and shuffle_partitions):
                spark.conf.set(key, value)
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return prepare(spark)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A cluster must name a shared folder. Only a ``local[...]`` session, whose
    executors share the driver's disk, gets a fresh temporary folder when
    none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="sitepulse-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder "
                           "for staged writes and stream checkpoints")
    return root.rstrip("/") if root else None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/sitepulse/{name}-{uuid.uuid4().hex[:12]}"


def deployment_path(spark: SparkSession, source_dir: str) -> str:
    """The folder under the checkpoint root that keeps what one input folder's jobs record."""
    return f"{checkpoint_root(spark)}/sitepulse/deployments/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def cut_lineage(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Used where one result feeds several outputs (decode once, read twice) or a
    long plan should restart from stored data after an executor loss.
    """
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable]:
    """Gives a function like :func:`cut_lineage` whose tables last until the block
    ends: whatever is made of them must be written by then."""
    made: list[str] = []

    def keep(df, name: str):
        made.append(scratch_path(spark, name))
        df.write.mode("error").parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
