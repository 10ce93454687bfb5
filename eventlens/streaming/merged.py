"""Result tables with one current row per key, into which a stream merges its micro-batches.

Each micro-batch writes a new version of the table, ``<table>/version=<batch id>``, from the version before it
and its own rows. A micro-batch that runs again after a failure starts from that same earlier version, so
nothing is lost or counted twice, and readers always find a whole version. As every version is the whole table,
large tables call for few, large micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 1 in the rows of the micro-batch, 0 in those already stored.
NEW = "_new"


def newest_row(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping the micro-batch's row of a key, or the stored one if it has none."""
    def merge(rows: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if c != NEW]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*kept), NEW).alias("_row")).select("_row.*")

    return merge


def _folder(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def versions(spark: SparkSession, table: str) -> list[int]:
    """The complete versions of a table, oldest first."""
    system, where = _folder(spark, table)
    if not system.exists(where):
        return []
    names = [entry.getPath().getName() for entry in system.listStatus(where)]
    return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version=")
                  and system.exists(_folder(spark, f"{table}/{name}/_SUCCESS")[1]))


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a table."""
    return spark.read.parquet(f"{table}/version={versions(spark, table)[-1]}")


class MergedTable:
    """A table of one run and its restarts from the same checkpoint.

    ``merge`` makes one row per key out of stored and new rows, told apart by the column ``_new``. The result
    must not depend on how rows are divided into micro-batches, as with sums, minima and maxima.
    """

    def __init__(self, table: str, merge: Callable[[DataFrame], DataFrame]):
        self.table, self.merge = table.rstrip("/"), merge
        self._made: list[int] = []

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch; older versions that this run made itself are removed, but for the last two."""
        spark = changes.sparkSession
        rows = changes.withColumn(NEW, F.lit(1))
        if earlier := [v for v in versions(spark, self.table) if v < batch_id]:
            stored = spark.read.schema(changes.schema).parquet(f"{self.table}/version={earlier[-1]}")
            rows = rows.unionByName(stored.withColumn(NEW, F.lit(0)))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.table}/version={batch_id}")
        self._made.append(batch_id)
        while len(self._made) > 2:
            system, where = _folder(spark, f"{self.table}/version={self._made.pop(0)}")
            system.delete(where, True)
