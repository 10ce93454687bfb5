"""Readers for the raw feeds, batch and streaming, with declared schemas.

Each feed is a Parquet dataset ``<data_dir>/<name>.parquet``. Readers only declare the schema;
column pruning and filter pushdown into the scan are left to Catalyst, so a job that needs two
columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import prepare
from eventlens.sources.schemas import FEEDS


def from_rows(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A bounded input from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed as a batch DataFrame with its declared schema.

    The session zone is pinned to UTC first: days, rendered times and collected timestamps of
    every job are UTC.
    """
    prepare(spark)
    return spark.read.schema(FEEDS[name]).parquet(feed_path(data_dir, name))


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files holding one feed as a stream, oldest files first."""
    prepare(spark)
    reader = spark.readStream.schema(FEEDS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def seconds_ts(col: str | Column) -> Column:
    """Epoch seconds to a UTC timestamp (NULL stays NULL)."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def millis_ts(col: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp (NULL stays NULL)."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def with_ts_seconds(df: DataFrame, src: str = "epoch_s", dst: str = "ts") -> DataFrame:
    return df.withColumn(dst, seconds_ts(src))


def with_ts_millis(df: DataFrame, src: str = "epoch_ms", dst: str = "ts") -> DataFrame:
    return df.withColumn(dst, millis_ts(src))
