"""A user-written, partitioned connector for raw call lines.

``call_lines`` is a Python data source over a folder (or file) of Parquet
files holding ``seq bigint, line string``, also in subfolders. Files are split
by size, and each task opens its file and reads its share of the row groups,
returning Arrow batches. As a stream, the offset is the set of files consumed,
so a restarted query continues with the files that it has not read, whatever
their names.

The connector yields raw lines; :func:`read_call_lines` turns them into typed
calls with the JVM-side parser, so no parsing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

LINE_SCHEMA = "seq bigint, line string"


def _filesystem(path: str):
    """A pyarrow file system for ``path`` (local, HDFS or object store URI)."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _list_files(path: str) -> dict[str, int]:
    """Parquet files under ``path`` with their sizes (the path itself if it is a file)."""
    from pyarrow import fs

    filesystem, root = _filesystem(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.File:
        return {path: info.size}
    found = {}
    for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        name = entry.path[len(root):].lstrip("/")
        hidden = any(part.startswith((".", "_")) for part in name.split("/"))
        if entry.type == fs.FileType.File and name.endswith(".parquet") and not hidden:
            found[f"{path.rstrip('/')}/{name}"] = entry.size
    return dict(sorted(found.items()))


def _open(path: str):
    import pyarrow.parquet as pq

    filesystem, real = _filesystem(path)
    return pq.ParquetFile(filesystem.open_input_file(real))


# Bytes of a file that one task reads.
SHARE_BYTES = 128 << 20


class _Share(InputPartition):
    """Every ``of``-th row group of a file, from number ``first``."""

    def __init__(self, file: str, first: int, of: int):
        super().__init__((file, first, of))
        self.file, self.first, self.of = file, first, of


def _shares(files: dict[str, int]) -> list[_Share]:
    counts = {file: size // SHARE_BYTES + 1 for file, size in files.items()}
    return [_Share(file, first, count) for file, count in counts.items() for first in range(count)]


def _read_share(share: _Share | None):
    if share is None:  # an empty folder has no shares, and Spark then runs one empty task
        return
    file = _open(share.file)
    for group in range(share.first, file.num_row_groups, share.of):
        yield from file.read_row_group(group, columns=["seq", "line"]).to_batches()


class _BatchReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        return _shares(_list_files(self.path))

    def read(self, partition):
        yield from _read_share(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": list(_list_files(self.path))}

    def partitions(self, start: dict, end: dict):
        new = set(end["files"]) - set(start["files"])
        return _shares({file: size for file, size in _list_files(self.path).items() if file in new})

    def read(self, partition):
        yield from _read_share(partition)

    def commit(self, end: dict) -> None:
        return None


class CallLinesSource(DataSource):
    """Data source ``call_lines``: option ``path`` names a Parquet file or folder."""

    @classmethod
    def name(cls) -> str:
        return "call_lines"

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options["path"])

    def streamReader(self, schema):
        return _StreamReader(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(CallLinesSource)


def read_call_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Typed calls from the connector: lines that parse, keyed by ``seq``."""
    from eventide.operators.parse import valid_calls

    register(spark)
    reader = spark.readStream if streaming else spark.read
    lines = reader.format(CallLinesSource.name()).option("path", path).load()
    return valid_calls(lines)
