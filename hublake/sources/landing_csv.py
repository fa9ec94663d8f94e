"""Reading a landing folder of headered CSV files.

Files are read as plain lines, which Spark splits however large a file is, and
every file keeps its own header, so reordered or missing columns don't shift values:

1. One scan tells, per split of a file, how many lines it has, whether any has an
   odd number of quotes, and the file's first line.
2. Where no line has one, every line is a record. It is numbered by its place in
   the split and the lines of earlier splits, without a shuffle.
3. In the other files a quoted field holds a line break. There, running counts of
   quotes tell which lines continue a record, and those are joined again.

Quotes may only stand around a field, doubled inside it. Files are known by their
names as the folder shows them, also with spaces, ``+`` or ``%``.

File paths and the names of files with quoted line breaks reach the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hublake.functions.ordering import with_running_total
from hublake.schemas import LANDING_COLUMNS, LANDING_FILE_SCHEMA, LANDING_LINE_SCHEMA
from hublake.session import write_once
from hublake.sources.tables import MALFORMED, LandingSource

# A separator, then a quoted field or any other text without separators.
_FIELD = r',(?:"(?:[^"]++|"")*+")?[^,]*+'
_GLOB_CHARACTERS = re.compile(r"([\[\]{}*?\\])")


def file_name_of_scan() -> Column:
    """Name of the file a scanned row comes from; Spark gives it URL-encoded, but for plus signs."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def file_name_of_path(path: Column) -> Column:
    """Name at the end of a path as the ``binaryFile`` source gives it."""
    return F.substring_index(path, "/", -1)


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file directly in ``folder``: path, file_name, landed_at, size_bytes."""
    return spark.read.format("binaryFile").load(folder).select(
        "path", file_name_of_path(F.col("path")).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("length").alias("size_bytes"))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of the files, as written but for their line feed, with their place."""
    literal = [_GLOB_CHARACTERS.sub(r"\\\1", p) for p in paths]
    return spark.read.option("lineSep", "\n").text(literal).select(
        file_name_of_scan().alias("source_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("_text"))


def _is_blank(text: Column) -> Column:
    return text.isin("", "\r")


def _odd_quotes(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2


def number_lines(rows: DataFrame) -> DataFrame:
    """Turn (source_file, _split, _row) into a 1-based ``line_no`` per file."""
    splits = rows.groupBy("source_file", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("source_file").orderBy("_split")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (rows.join(splits, ["source_file", "_split"])
            .withColumn("line_no", (F.col("_offset") + F.col("_row") - F.col("_first") + 1)
                        .cast("int"))
            .drop("_split", "_row", "_first", "_n", "_offset"))


def _joined_records(lines: DataFrame) -> DataFrame:
    """Records of files whose quoted fields hold line breaks: source_file, record_no from 0, text."""
    marked = with_running_total(lines.withColumn("_odd", _odd_quotes(F.col("_text"))),
                                "source_file", "_split", "_row", F.col("_odd"), "_quotes")
    inside = F.col("_quotes") % 2 == 1
    marked = marked.filter(inside | ~_is_blank(F.col("_text"))).withColumn("_starts", F.when(inside, 0).otherwise(1))
    numbered = with_running_total(marked, "source_file", "_split", "_row", F.col("_starts"), "_before")
    parts = F.array_sort(F.collect_list(F.struct("_split", "_row", "_text")))
    return (numbered.groupBy("source_file", (F.col("_before") + F.col("_starts") - 1).alias("record_no"))
            .agg(F.array_join(F.transform(parts, lambda p: p["_text"]), "\n").alias("_text")))


def split_fields(record: Column) -> Column:
    """Fields of a record: outer quotes go, doubled ones mean one, all else stays as written."""
    ended = F.when(record.endswith("\r"), F.left(record, F.length(record) - 1)).otherwise(record)
    found = F.regexp_extract_all(F.concat(F.lit(","), ended), F.lit(_FIELD), F.lit(0))

    def plain(field: Column) -> Column:
        text = F.substring(field, 2, 1 << 30)
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        inner = F.replace(text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(text)
    return F.transform(found, plain)


def _records(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records after the header (source_file, line_no, _text), and each file's header fields."""
    lines = _read_lines(spark, paths)
    text = F.when(~_is_blank(F.col("_text")), F.col("_text"))
    splits = write_once(lines.groupBy("source_file", "_split").agg(
        F.max(_odd_quotes(F.col("_text"))).alias("_odd"),
        F.min_by(text, F.when(text.isNotNull(), F.col("_row"))).alias("_first_text")), "landing-splits")
    per_file = splits.groupBy("source_file").agg(
        F.max("_odd").alias("_odd"),
        F.min_by("_first_text", F.when(F.col("_first_text").isNotNull(), F.col("_split"))).alias("_text"))
    broken = {r["source_file"] for r in per_file.filter("_odd = 1").select("source_file").collect()}

    headers = per_file.filter("_odd = 0 and _text is not null").select("source_file", "_text")
    rest = [p for p in paths if p.rsplit("/", 1)[-1] not in broken]
    parts = []
    if rest:
        parts.append(number_lines(_read_lines(spark, rest).filter(~_is_blank(F.col("_text"))).select(
            "source_file", "_split", F.monotonically_increasing_id().alias("_row"), "_text"))
            .withColumn("line_no", F.col("line_no") - 1))
    if broken:
        joined = write_once(_joined_records(_read_lines(
            spark, [p for p in paths if p.rsplit("/", 1)[-1] in broken])), "landing-records")
        headers = headers.unionByName(joined.filter("record_no = 0").select("source_file", "_text"))
        parts.append(joined.select("source_file", F.col("record_no").cast("int").alias("line_no"), "_text"))
    records = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (records.filter("line_no > 0"),
            headers.select("source_file", split_fields(F.col("_text")).alias("header")))


def landing_from_file_list(spark: SparkSession, listing: DataFrame,
                           name_filter: Column | None = None) -> LandingSource:
    """Landing source over listed files (path, file_name, landed_at, size_bytes).

    ``name_filter``, a condition on file_name, limits which files are opened; others
    are listed without a header. A line with more fields than its file's header is
    malformed: its values are null and ``malformed`` holds its text. Empty fields and
    those missing at a line's end are null, and so are columns that the header lacks.
    """
    read = listing if name_filter is None else listing.filter(name_filter)
    paths = [r["path"] for r in read.select("path").distinct().collect()]
    columns = [f.name for f in LANDING_FILE_SCHEMA.fields]
    if not paths:
        return LandingSource(
            files=listing.withColumn("header", F.array().cast("array<string>")).select(*columns),
            lines=spark.createDataFrame([], LANDING_LINE_SCHEMA).withColumn(MALFORMED, F.lit(None).cast("string")))
    records, headers = _records(spark, paths)
    # Place of every landing column in its file's header, one row per file.
    places = headers.select("source_file", F.size("header").alias("_width"), *[
        F.array_position("header", F.lit(c)).cast("int").alias(f"_at_{c}") for c in LANDING_COLUMNS])
    parsed = (records.withColumn("_fields", split_fields(F.col("_text"))).join(places, "source_file")
              .withColumn("_extra", F.size("_fields") > F.col("_width")))
    lines = parsed.select(
        *[F.when(~F.col("_extra") & (F.col(f"_at_{c}") > 0),
                 F.nullif(F.get("_fields", F.col(f"_at_{c}") - 1), F.lit(""))).alias(c) for c in LANDING_COLUMNS],
        "source_file", "line_no", F.when(F.col("_extra"), F.col("_text")).alias(MALFORMED))
    files = (listing.join(headers.withColumnRenamed("source_file", "file_name"), "file_name", "left")
             .withColumn("header", F.coalesce("header", F.array().cast("array<string>"))))
    return LandingSource(files=files.select(*columns), lines=lines)


def landing_from_csv_folder(spark: SparkSession, folder: str, name_filter: Column | None = None,
                            loaded: DataFrame | None = None) -> LandingSource:
    """Landing source over the files directly in ``folder``.

    Files named in ``loaded`` (file_name), such as the load ledger, are left out
    before any of them is opened.
    """
    listing = list_landing_files(spark, folder)
    if loaded is not None:
        listing = listing.join(loaded.select("file_name"), "file_name", "left_anti")
    return landing_from_file_list(spark, listing, name_filter)
