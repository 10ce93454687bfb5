"""Running streaming jobs to completion with exactly-once output.

* ``run_to_table`` writes a result stream to a Parquet folder with Spark's file sink, whose commit
  log makes a restarted query neither lose nor repeat rows.
* ``run_batches`` hands every micro-batch to a function; ``BatchTables`` writes each micro-batch to
  ``<table>/batch=<id>``, overwriting that folder, so a micro-batch re-run after a failure
  replaces its own output instead of duplicating it.
* ``eventlens.streaming.merged`` merges every micro-batch into a table with one row per key.
* ``with_watermark`` shows a handler the watermark of its micro-batch.

Progress and state live in the checkpoint folder given by the caller, which must be on storage all
executors share.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "batch"
#: Most partitions that a new stream's state is divided into, unless the cluster has over half as many cores.
STATE_PARTITIONS = 64


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with a bounded number of state partitions; a restarted one keeps the number in its checkpoint.

    Every task of a stateful query reports a metric for each state partition, so what reaches Spark's driver grows
    with the square of their number, and each partition costs a commit per micro-batch however few rows it has.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    most = max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    # The query runs in a copy of the session made when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), most))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def _finish(query):
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def rows_dropped_as_late(query) -> int:
    """Rows the query's stateful operators dropped for arriving behind the watermark."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress for op in progress.get("stateOperators", []))


def run_to_table(result: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                 available_now: bool = True, name: str | None = None):
    """Process all available input into a Parquet table and stop (restartable from ``checkpoint``).
    Returns the finished query, whose progress reports, for example, rows dropped as late."""
    writer = (result.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _finish(_start(writer, result.sparkSession))


def run_batches(result: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True):
    """Process all available input, handing each micro-batch to ``handler(df, batch_id)``.

    With ``available_now=False`` the job goes on with new input until its query is stopped.
    """
    writer = (result.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _finish(_start(writer, result.sparkSession))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of ``table`` (idempotent per batch id)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COL}={batch_id}")


class BatchTables:
    """A foreachBatch handler routing each micro-batch to several tables.

    ``routes`` maps a table path to a function selecting that table's rows from the micro-batch.
    The micro-batch is cached while it is written to every table, then released.
    """

    def __init__(self, routes: Mapping[str, Callable[[DataFrame], DataFrame]]):
        self.routes = dict(routes)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for table, select in self.routes.items():
                write_batch(select(df), table, batch_id)
        finally:
            df.unpersist()


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch`` to ``table``, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table)
    return df.drop(BATCH_COL) if BATCH_COL in df.columns else df


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> datetime | None:
    """The watermark (UTC) that a micro-batch runs under, from the log of planned batches in the checkpoint; None before the first."""
    lines = spark.read.text(f"{checkpoint.rstrip('/')}/offsets/{batch_id}")
    found = lines.select(F.get_json_object("value", "$.batchWatermarkMs").cast("long").alias("ms")).where("ms > 0").first()
    return datetime(1970, 1, 1) + timedelta(milliseconds=found.ms) if found else None


def with_watermark(handler: Callable[[DataFrame, int, datetime | None], None], checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A handler for ``run_batches`` that also passes on the watermark; ``checkpoint`` is that of the same run."""
    return lambda df, batch_id: handler(df, batch_id, batch_watermark(df.sparkSession, checkpoint, batch_id))
