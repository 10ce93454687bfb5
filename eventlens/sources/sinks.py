"""Sinks: result tables, routed outputs and a console printer."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write a result as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, path: str | None, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result as a table and return it as read from there, so that it is computed once.

    Without a ``path`` the table gets a new folder under the session's checkpoint folder, named after ``name``.
    """
    path = write_table(df, path or scratch_path(df.sparkSession, name), partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def split_outputs(df: DataFrame, tag: str, values: list[str]) -> dict[str, DataFrame]:
    """Route rows to one DataFrame per tag value (each a filter of the same plan)."""
    return {value: df.where(F.col(tag) == value) for value in values}


def write_routed(df: DataFrame, tag: str, path: str, mode: str = "overwrite") -> str:
    """Write rows routed by ``tag`` in one pass, as a table partitioned by the tag.

    Each tag value becomes its own output folder ``<path>/<tag>=<value>``, readable alone; the job
    runs once however many outputs there are.
    """
    df.write.mode(mode).partitionBy(tag).parquet(path)
    return path


def write_console(df: DataFrame, label: str | None = None, rows: int | None = None, checkpoint: str | None = None,
                  output_mode: str = "append"):
    """Print a result, all of it unless ``rows`` is given, with an optional label column. The whole result is printed a row a line as
    it arrives, one partition at a time, so its columns aren't aligned. A stream is started on Spark's console sink and its query
    handle is returned."""
    labelled = df.select(F.lit(label).alias("label"), "*") if label else df
    if not df.isStreaming:
        if rows is not None:
            labelled.show(rows, truncate=False)
            return None
        names = labelled.columns
        cells = [F.coalesce(F.col(f"c{k}").cast("string"), F.lit("NULL")) for k in range(len(names))]
        lines = labelled.toDF(*(f"c{k}" for k in range(len(names)))).select(F.concat(F.lit("|"), F.concat_ws("|", *cells), F.lit("|")).alias("line"))
        for line in chain([f"|{'|'.join(names)}|"], (r.line for r in lines.toLocalIterator())):
            print(line)
        return None
    writer = labelled.writeStream.format("console").outputMode(output_mode).option("truncate", "false").option("numRows", 2 ** 31 - 1 if rows is None else rows)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
