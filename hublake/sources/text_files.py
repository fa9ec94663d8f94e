"""Writing whole texts as files of their own."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.session import local_path, ship_package


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    plain = local_path(folder)
    return pafs.FileSystem.from_uri(plain) if "://" in plain else (pafs.LocalFileSystem(), plain)


def write_text_files(texts: DataFrame, folder: str) -> int:
    """Write each ``content`` as a UTF-8 file named ``file_name`` in ``folder``; return how many.

    A null content gives an empty file. A file appears under its name only when it
    is complete, and writing it again leaves the same file.
    """
    ship_package(texts.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = file_system(folder)
        fs.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                with fs.open_output_stream(f"{root}/.{name}.part") as out:
                    out.write((content or "").encode())
                fs.move(f"{root}/.{name}.part", f"{root}/{name}")
            yield pd.DataFrame({"written": [len(batch)]})

    done = texts.select("file_name", "content").mapInPandas(write, "written long")
    return done.agg(F.sum("written")).first()[0] or 0
