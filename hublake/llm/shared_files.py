"""Plain files on storage that all executors share, for formats that Spark doesn't write."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hublake.session import local_path, scratch_folder


def open_file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    plain = local_path(folder)
    if "://" in plain:
        return pafs.FileSystem.from_uri(plain)
    return pafs.LocalFileSystem(), plain


def open_for_reading(folder: str, name: str) -> pa.NativeFile:
    """The file, memory-mapped where the folder is mounted, else read by ranges."""
    fs, path = open_file_system(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return fs.open_input_file(f"{path}/{name}")


def write_by_value(rows: DataFrame, column: str, purpose: str) -> str:
    """Write the rows of each value of ``column`` to a folder of its own, where tasks look them up."""
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.repartition(column).write.partitionBy(column).parquet(folder)
    return folder


def read_by_value(folder: str, column: str, value: int, columns: list[str]) -> pa.Table | None:
    """The rows that ``write_by_value`` wrote for one value, inside a task; None without any."""
    fs, path = open_file_system(f"{folder}/{column}={value}")
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return None
    return pads.dataset(path, filesystem=fs, format="parquet").to_table(columns=columns)


def read_files_of_value(folder: str, column: str, value: int) -> Iterator[pa.Table]:
    """The rows written for one value of a partition column, inside a task, one file at a time."""
    fs, path = open_file_system(f"{folder}/{column}={value}")
    for info in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)):
        if info.base_name.endswith(".parquet"):
            with fs.open_input_file(info.path) as file:
                yield pq.ParquetFile(file).read()
