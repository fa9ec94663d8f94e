"""WARC archives with an index: pages are written once and read by byte ranges.

Each task writes one archive of gzip members, a record each, and reports where every
record lies. That index is a table of its own. Readers select from it first, sort
what they want by file and offset, and fetch neighbouring records in one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.llm.shared_files import open_file_system, open_for_reading
from hublake.llm.staging import stage
from hublake.session import scratch_folder, ship_package

# Shorter payloads are stored each time: a revisit record would save nothing.
MIN_SHARED_BYTES = 1000
# Reads join records with smaller gaps than this, up to a size.
MAX_GAP = 1 << 16
MAX_READ = 1 << 23
# Bytes of archives that one task reads.
TASK_BYTES = 1 << 25
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
INDEX_SCHEMA = "page_id long, file string, offset long, length long, url string, digest string"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to``, a revisit record without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _name(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)
    fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(level=3, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def parse(member: bytes) -> dict:
    """A record's page_id, url, type, refers_to and payload facts, and the payload of a response."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    stored = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    digest = hashlib.sha1(payload).hexdigest() if response else stored
    if digest != stored:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": _number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("WARC-Refers-To")),
            "payload_bytes": len(payload) if response else int(_fields(http)["Content-Length"]),
            "payload_digest": digest, "payload": payload if response else None}


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write every row of ``pages`` (page_id, url, html); return the folder and the stored index.

    Of records with equal payloads of at least ``MIN_SHARED_BYTES``, the one with the
    largest page_id holds the payload; the others refer to it. Rows that repeat that
    page_id hold it too. A null html is an empty payload, a null url is left out, and a
    null page_id stays null. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    folder = scratch_folder(spark, "warc")
    fs, path = open_file_system(folder)
    fs.create_dir(path, recursive=True)
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    facts = pages.select(F.col("page_id").cast("long"), "url", body.alias("payload"), F.sha1(body).alias("digest"))
    # Written first, so that the planner knows their size: while they are small they go to
    # the pages, and no payload is shuffled to find copies.
    holders = stage(facts.filter(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
                    .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                    "warc-copies")
    linked = facts.join(holders, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))).drop("holder")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_file_system(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or fs.open_output_stream(f"{path}/{name}", compression=None)
            index = []
            for row in batch.to_pylist():
                member = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                out.write(member)
                index.append({"page_id": row["page_id"], "file": name, "offset": at, "length": len(member),
                              "url": row["url"], "digest": row["digest"]})
                at += len(member)
            yield pa.RecordBatch.from_pylist(index, schema=pa.schema([
                ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string())]))
        if out is not None:
            out.close()

    ship_package(spark)
    return folder, stage(linked.mapInArrow(run, INDEX_SCHEMA), "warc-index")


def _ranges(rows: Iterator[dict]) -> Iterator[tuple[str, list[dict]]]:
    """Rows sorted by file and offset, joined into lists that one read covers."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"]
                    or row["offset"] - run[-1]["offset"] - run[-1]["length"] > MAX_GAP
                    or row["offset"] + row["length"] - run[0]["offset"] > MAX_READ):
            yield run[0]["file"], run
            run = []
        run.append(row)
    if run:
        yield run[0]["file"], run


def read_records(folder: str, selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that rows of ``selected`` (file, offset, length of the index) point at.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest and,
    unless left out, the payload, which is null for revisits. Payloads are checked
    against their digests. Each task reads about ``TASK_BYTES`` of the archives.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
              ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    if with_payload:
        fields.append(("payload", pa.binary()))
        schema += ", payload binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, rows in _ranges(row for batch in batches for row in batch.to_pylist()):
            start, last = rows[0]["offset"], rows[-1]
            with open_for_reading(folder, file) as archive:
                data = archive.read_at(last["offset"] + last["length"] - start, start)
            found = [parse(data[r["offset"] - start:r["offset"] - start + r["length"]]) for r in rows]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(fields))

    ship_package(selected.sparkSession)
    # The index is small, so the number of tasks follows the bytes that it points at.
    size = selected.agg(F.sum("length")).first()[0] or 0
    return (selected.select("file", "offset", "length").repartitionByRange(1 + size // TASK_BYTES, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(run, schema))
