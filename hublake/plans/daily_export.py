"""Export of the fact as one CSV file per ship day, for tools that read files.

An export is a set of files that belong together: a day whose rows are gone must have no
file. So every run writes its files into a new folder of its own below the target, and
then names that folder in the target's ``_current`` file. Readers see the old set or
the new one, never a mixture, and no earlier file has to be removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hublake.schemas import FACT_COLUMNS, FACT_SCHEMA
from hublake.session import ship_package
from hublake.sources.text_files import file_system

CURRENT = "_current"


def daily_file_name(day: Column) -> Column:
    """``shipments_YYYY_MM_DD.csv``, or ``shipments_undated.csv`` for a null day."""
    return F.concat(F.lit("shipments_"), F.coalesce(F.date_format(day, "yyyy_MM_dd"), F.lit("undated")),
                    F.lit(".csv"))


def csv_record(columns: list[str]) -> Column:
    """The row as one CSV record: values in quotes, with quotes doubled, and nulls as nothing at all."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
              for c in columns]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def write_daily_csv(shipments: DataFrame, folder: str) -> str:
    """Write ``shipments`` as one headered file per ship day; return the folder that holds the files.

    Records are made before the shuffle. Then each day is one stream of bytes, written
    batch by batch, so its size is bounded by no executor's memory. A file gets its name
    when it is complete. Without rows the export is an empty folder.
    """
    ship_package(shipments.sparkSession)
    export = f"export-{uuid.uuid4().hex[:12]}"
    header = ",".join(FACT_COLUMNS) + "\n"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(f"{folder}/{export}")
        name = out = None
        part = f"{root}/.{uuid.uuid4().hex}.part"
        files = 0
        for batch in batches:
            for file_name, record in zip(batch["file_name"].to_pylist(), batch["record"].to_pylist()):
                if file_name != name:
                    if out is not None:
                        out.close()
                        fs.move(part, f"{root}/{name}")
                    name, out = file_name, fs.open_output_stream(part)
                    out.write(header.encode())
                    files += 1
                out.write(f"{record}\n".encode())
        if out is not None:
            out.close()
            fs.move(part, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    fs, root = file_system(folder)
    fs.create_dir(f"{root}/{export}", recursive=True)
    records = shipments.select(daily_file_name(F.col("date_key")).alias("file_name"),
                               csv_record(FACT_COLUMNS).alias("record"))
    (records.repartition("file_name").sortWithinPartitions("file_name")
     .mapInArrow(write, "files long").agg(F.sum("files")).collect())
    with fs.open_output_stream(f"{root}/{CURRENT}") as out:
        out.write(export.encode())
    return f"{folder}/{export}"


def read_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the current export in ``folder``, each with the name of its file."""
    fs, root = file_system(folder)
    with fs.open_input_stream(f"{root}/{CURRENT}") as current:
        export = current.read().decode()
    # A null is an empty field without quotes; the reader needs some text for it that no value has.
    texts = spark.read.csv(
        f"{folder}/{export}", schema=", ".join(f"{c} string" for c in FACT_COLUMNS), header=True, multiLine=True,
        lineSep="\n", quote='"', escape='"', charToEscapeQuoteEscaping='"', emptyValue="", nullValue=uuid.uuid4().hex)
    return texts.select(F.col("_metadata.file_name").alias("file_name"),
                        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA])
