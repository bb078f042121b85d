"""Tables in daily parts that change together and are never seen half-written.

Every change writes the days it touches into new folders,
``{path}/{table}/version=7/day=2025-10-26``, and then lists in
``{path}/index/v000007`` which version holds each day. Readers follow the newest
complete index, so a change that stopped midway leaves no trace, and one that is
repeated after a restart is recognised by its name and not made twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_SCHEMA = T.StructType([T.StructField("change", T.StringType()), T.StructField("day", T.DateType()),
                             T.StructField("version", T.IntegerType())])


class DayTables:
    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, T.StructType]):
        """``schemas`` gives each table's columns; all have a date column ``day``."""
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas
        self._made: dict[tuple, int] = {}
        self._replaced: list[str] = []

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _versions(self) -> tuple[int, int]:
        """The newest complete version and the highest number in use, 0 without any."""
        fs, folder = self._file_system(f"{self.path}/index")
        if not fs.exists(folder):
            return 0, 0
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        numbers = sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())
        done = [n for n in numbers if fs.exists(self._file_system(f"{self.path}/index/v{n:06d}/_SUCCESS")[1])]
        return max(done, default=0), max(numbers, default=0)

    def _index(self) -> tuple[str | None, dict]:
        """The last change's name, and the version of each day: one small row a day."""
        newest, _ = self._versions()
        if not newest:
            return None, {}
        rows = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index/v{newest:06d}").collect()
        return rows[0]["change"], {r["day"]: r["version"] for r in rows if r["day"]}

    def holds(self, change: str) -> bool:
        """Whether ``change`` was the last one to be completed."""
        return self._index()[0] == change

    def read(self, table: str, days: list | None = None) -> DataFrame:
        """The current rows of ``table``, of some days or all."""
        parts = {d: v for d, v in self._index()[1].items() if days is None or d in days}
        schema = T.StructType([*self.schemas[table].fields, T.StructField("version", T.IntegerType())])
        folder = f"{self.path}/{table}"
        fs, at = self._file_system(folder)
        if not parts or not fs.exists(at):
            return self.spark.createDataFrame([], self.schemas[table])
        # The condition is on the folders' names only, so other parts are not opened.
        current = F.concat_ws(" ", "version", "day").isin([f"{v} {d.isoformat()}" for d, v in parts.items()])
        return self.spark.read.schema(schema).parquet(folder).where(current).select(*self.schemas[table].fieldNames())

    def replace(self, change: str, days: list, tables: dict[str, DataFrame]) -> None:
        """Put ``tables`` in place of everything stored for ``days``."""
        _, parts = self._index()
        version = self._versions()[1] + 1
        for name, rows in tables.items():
            (rows.select(*self.schemas[name].fieldNames()).write.mode("overwrite").partitionBy("day")
             .parquet(f"{self.path}/{name}/version={version}"))
        old = [f"{self.path}/{name}/version={parts[d]}/day={d.isoformat()}" for d in days
               if self._made.get(d) == parts.get(d, 0) for name in tables]
        parts |= dict.fromkeys(days, version)
        self._made |= dict.fromkeys(days, version)
        rows = [(change, d, v) for d, v in parts.items()] or [(change, None, None)]
        self.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1).write.parquet(f"{self.path}/index/v{version:06d}")
        # Parts that this object wrote go once two newer indexes no longer need them.
        for folder in self._replaced:
            fs, at = self._file_system(folder)
            fs.delete(at, True)
        self._replaced = old
