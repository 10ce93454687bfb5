"""Token counts of the documents in flat token files.

A token file is nothing but token ids of equal width, each document followed by a separator id; it has
no index. Tasks search blocks of it for separators. A document can start blocks before the one it ends
in, so a running scan over the blocks' last separators and counts gives each block what it has to know
of those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import BLOCK_BYTES, file_blocks, read_at
from eventlens.session import materialize, ship_package


def separators(files: DataFrame, folder: str, separator: int, width: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block, ends``: the positions, in tokens, at which documents end in each block."""
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size_of_file, block, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(read_at(folder, file, start, size // width * width), kind)
                ends = np.flatnonzero(tokens == separator) + start // width
                if start + size == size_of_file and len(tokens) and tokens[-1] != separator:
                    ends = np.append(ends, start // width + len(tokens))  # the file ends without a separator
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block]), pa.array([ends.tolist()], pa.list_(pa.int64()))], names=["file", "block", "ends"])

    ship_package(files.sparkSession)
    return file_blocks(files.withColumn("bytes", F.expr(f"bytes - bytes % {width}")), block_bytes // width * width).mapInArrow(search, "file string, block long, ends array<long>")


def token_counts(files: DataFrame, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, n_tokens`` for every document, numbered from 0 in each file.

    ``files`` has ``file, bytes`` rows. Two separators in a row enclose an empty document; tokens after
    the last separator are a document; an empty file has none. A trailing part of a token is ignored.
    """
    found = materialize(separators(files, folder, separator, width, block_bytes))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = found.select("file", "block", F.size("ends").alias("n"), F.element_at(F.expr("nullif(ends, array())"), -1).alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    starts = F.concat(F.array("end_before"), F.expr("slice(ends, 1, size(ends) - 1)"))
    sizes = F.zip_with("ends", starts, lambda end, start: end - start - 1)
    return (found.filter("size(ends) > 0").join(known, ["file", "block"])
            .select("file", "documents", F.posexplode(sizes).alias("k", "n_tokens"))
            .select("file", (F.col("documents") + F.col("k")).alias("document"), "n_tokens"))
