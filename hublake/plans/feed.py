"""Writing a shipment feed as one headered CSV file per day."""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.operators.synthetic import feed_day_number, file_header
from hublake.session import local_path, ship_package

WRITTEN_SCHEMA = "file_name string, lines long"


def _file_system(folder: str):
    import pyarrow.fs as pafs
    if "://" in folder and not folder.startswith("file:"):
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), local_path(folder)


def _csv_text(frame: pd.DataFrame, header: bool) -> bytes:
    return frame.to_csv(index=False, header=header, lineterminator="\n").encode("utf-8")


def _write_days(folder: str):
    """Per-partition writer: rows arrive sorted by (file_name, line_no)."""

    def write(batches):
        fs, root = _file_system(folder)
        fs.create_dir(root, recursive=True)
        done = []
        state = {"name": None, "stream": None, "tmp": None, "lines": 0, "cols": None}

        def close():
            if state["stream"] is None:
                return
            state["stream"].close()
            fs.move(state["tmp"], f"{root}/{state['name']}")
            done.append((state["name"], state["lines"]))
            state.update(name=None, stream=None, tmp=None, lines=0, cols=None)

        for pdf in batches:
            for name, rows in pdf.groupby("file_name", sort=False):
                if name != state["name"]:
                    close()
                    cols = list(rows["header"].iloc[0])
                    # A task attempt writes under its own temporary name and
                    # renames when the file is complete, so a retried or
                    # speculative attempt never leaves a half-written .csv.
                    tmp = f"{root}/{name}.tmp-{uuid.uuid4().hex[:8]}"
                    state.update(name=name, stream=fs.open_output_stream(tmp), tmp=tmp,
                                 lines=0, cols=cols)
                    state["stream"].write(_csv_text(pd.DataFrame(columns=cols), True))
                state["stream"].write(_csv_text(rows[state["cols"]], False))
                state["lines"] += len(rows)
        close()
        yield pd.DataFrame(done, columns=["file_name", "lines"])

    return write


def write_feed_csv(feed: DataFrame, folder: str, first_day: dt.date = dt.date(2026, 7, 1),
                   partitions: int | None = None) -> DataFrame:
    """Write one headered CSV per day into ``folder``; return (file_name, lines).

    Rows are hash-partitioned by file and sorted by line, then each task
    streams its files batch by batch, so a day never has to fit in memory.
    The small result (one row per file) is checkpointed so the files are
    written exactly once even if the result is read again.
    """
    spark = feed.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = (feed.withColumn("header", file_header(feed_day_number(F.col("file_name"),
                                                                       first_day)))
                .withColumn("weight_kg", F.format_number("weight_kg", 2))
                .withColumn("weight_kg", F.regexp_replace("weight_kg", ",", ""))
                .withColumn("shipping_cost", F.regexp_replace(
                    F.format_number("shipping_cost", 2), ",", ""))
                .withColumn("exception_flag", F.when(F.col("exception_flag"), F.lit("True"))
                            .when(~F.col("exception_flag"), F.lit("False")))
                .repartition(n, "file_name")
                .sortWithinPartitions("file_name", "line_no"))
    return prepared.mapInPandas(_write_days(folder), WRITTEN_SCHEMA).checkpoint(eager=True)
