"""Files of bytes on storage that all tasks share: written whole, listed, and read in blocks."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession

#: Bytes that one task reads of a file at a time.
BLOCK_BYTES = 8 << 20


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    return fs.FileSystem.from_uri(uri if urlparse(uri).scheme else f"file://{uri}")


class NewFile:
    """A file under a name of its own; a task that fails or runs twice leaves no half or doubled file in
    use, as only names that successful tasks report are read."""

    def __init__(self, folder: str, suffix: str):
        system, path = located(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self._out = system.open_output_stream(f"{path}/{self.name}", compression=None)

    def write(self, data: bytes) -> None:
        self._out.write(data)

    def tell(self) -> int:
        return self._out.tell()

    def close(self) -> None:
        self._out.close()


def read_at(folder: str, name: str, start: int, size: int) -> bytes:
    """Up to ``size`` bytes from ``start``; fewer at the end of the file."""
    system, path = located(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        return file.read_at(max(0, min(size, file.size() - start)), start)


def file_blocks(files: DataFrame, most: int = BLOCK_BYTES) -> DataFrame:
    """``file, bytes, block, start, size`` of every block of ``file, bytes`` rows, dealt out evenly."""
    return (files.filter("bytes > 0")
            .selectExpr("file", "bytes", f"explode(sequence(0L, (bytes - 1) div {most})) AS block")
            .selectExpr("file", "bytes", "block", f"block * {most} AS start", f"least({most}L, bytes - block * {most}) AS size")
            .repartition("file", "block"))


def listed(spark: SparkSession, folder: str) -> DataFrame:
    """``file, bytes`` of the files in a folder."""
    system, path = located(folder)
    found = system.get_file_info(fs.FileSelector(path))
    return spark.createDataFrame([(f.base_name, f.size) for f in found if f.is_file], "file string, bytes long")
