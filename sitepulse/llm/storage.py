"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sitepulse import session

# Texts differ widely in length, so batches for Python are bounded by bytes.
ARROW_BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}

# Java never compiles methods of more than 8000 bytes and interprets them, many times slower.
# Within this limit, Spark splits long expressions over several methods instead.
METHOD_LIMIT = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Bound the Arrow batches that this session hands to Python, and the methods that Spark generates."""
    for key, value in (ARROW_BATCH | METHOD_LIMIT).items():
        spark.conf.set(key, value)
    return spark


def _write(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder. What its shuffles left on disk goes as soon as it is written."""
    spark = df.sparkSession
    path, before = session.scratch_path(spark, name), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then restart from the files when an executor is lost, and a
    table used twice is computed once."""
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a function like :func:`stored` whose tables last until the block ends:
    what is made of them must be stored by then. A table that ``replaces`` earlier
    ones of the block ends those at once."""
    made: list[tuple[DataFrame, str]] = []

    def remove(path: str) -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def keep(df: DataFrame, name: str, replaces: Sequence[DataFrame] = ()) -> DataFrame:
        path = _write(df, name)
        table = spark.read.schema(df.schema).parquet(path)
        for old in [m for m in made if any(m[0] is one for one in replaces)]:
            made.remove(old)
            remove(old[1])
        made.append((table, path))
        return table

    try:
        yield keep
    finally:
        for _, path in made:
            remove(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")
