"""Fill-in-the-middle rearrangement of documents, in pieces of bounded size.

Each text is cut at two places into prefix, middle and suffix, and put together with
marks in another order, so that a model learns to write the middle last. Texts
travel as pieces of a few thousand characters that carry their document's row and
their place in the output. Partitioned by row and sorted by place, they stream
through one task in output order. Sorted again by where they came from, within the
same partitions, they stream as the original text. So no text has to be held whole
after it is cut, and digests of both are built up piece by piece.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Characters in a piece.
PIECE = 4096
# Order of the parts in the original text, by the mark before them.
_PARTS = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}

_DOCUMENT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"row long, place int, piece binary, {_DOCUMENT}"


def cut_points(doc_id: int | None, text: str, seed: int, plain_percent: int, suffix_first_percent: int
               ) -> tuple[str, int, int]:
    """Form of a document and where its middle starts and ends, drawn from its id.

    A text stays plain if it is empty, has a mark in it, or is drawn to.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, plain, order = struct.unpack(">4I", digest[:16])
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return PLAIN, 0, 0
    start, end = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    return SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST, start, end


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_DOCUMENT_FIELDS = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                    ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_PIECE_SCHEMA = pa.schema([("row", pa.int64()), ("place", pa.int32()), ("piece", pa.binary()), *_DOCUMENT_FIELDS])
_PART_SCHEMA = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), ("piece", pa.binary()),
                          *_DOCUMENT_FIELDS, ("output_sha256", pa.string())])
_NO_DOCUMENT = (None,) * len(_DOCUMENT_FIELDS)
# Rows sent on at a time.
_ROWS = 2000


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield _table(held, schema)
            held = []
    yield _table(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rearranged_pieces(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
                      suffix_first_percent: int = 20) -> DataFrame:
    """Pieces of all rearranged texts, each document's together and in output order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Place 0 of each
    row holds the document: ``doc_id``, ``n`` (characters), ``form`` and, unless that is
    plain, ``prefix_chars`` and ``middle_chars``. Later places hold ``piece``, UTF-8 text.

    A null text is empty, and a null doc_id counts as no digits where the cuts are drawn.
    Repeated rows are documents of their own, cut alike.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for row, doc_id, text in _rows(batches):
                text = text or ""
                form, start, end = cut_points(doc_id, text, seed, plain_percent, suffix_first_percent)
                sizes = (None, None) if form == PLAIN else (start, end - start)
                yield row, 0, None, doc_id, len(text), form, *sizes
                prefix, middle, suffix = (PREFIX, 0, start), (MIDDLE, start, end), (SUFFIX, end, len(text))
                order = {PLAIN: [("", 0, len(text))], PREFIX_FIRST: [prefix, suffix, middle],
                         SUFFIX_FIRST: [suffix, prefix, middle]}[form]
                place = 0
                for mark, a, b in order:
                    for piece in (mark, *(text[i:min(i + PIECE, b)] for i in range(a, b, PIECE))):
                        if piece:
                            place += 1
                            yield row, place, piece.encode(), *_NO_DOCUMENT
        return _batched(pieces(), _PIECE_SCHEMA)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(cut, _PIECES).repartition("row").sortWithinPartitions("row", "place")


def rearranged_texts(pieces: DataFrame) -> DataFrame:
    """The rearranged documents themselves, one row each, with their ``text``."""
    parts = F.array_sort(F.collect_list(F.when(F.col("place") > 0, F.struct("place", "piece"))))
    text = F.array_join(F.transform(parts, lambda p: p["piece"].cast("string")), "")
    columns = [name for name, _ in _DOCUMENT_FIELDS]
    return (pieces.groupBy("row").agg(*[F.max(c).alias(c) for c in columns], text.alias("text"))
            .select(*columns, "text"))


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every rearranged text and of the original rebuilt from it.

    The original comes from the output and its form alone: marks tell which part
    follows, and parts sorted back into their first order give the text.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            document, output, part = None, hashlib.sha256(), 0
            for row, place, piece, *found in _rows(batches):
                if place == 0:
                    if document:
                        yield *document, output.hexdigest()
                    document, output, part = (row, len(_PARTS), 0, None, *found), hashlib.sha256(), 0
                    plain = found[2] == PLAIN
                    continue
                output.update(piece)
                if not plain and piece in _PARTS:
                    part = _PARTS[piece]
                else:
                    yield row, part, place, piece, *_NO_DOCUMENT, None
            if document:
                yield *document, output.hexdigest()
        return _batched(parts(), _PART_SCHEMA)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            text = hashlib.sha256()
            for _, part, _, piece, *document in _rows(batches):
                if part < len(_PARTS):
                    text.update(piece)
                else:
                    yield *document, text.hexdigest()
                    text = hashlib.sha256()
        return _batched(documents(), pa.schema(
            [*_DOCUMENT_FIELDS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())]))

    parts = pieces.mapInArrow(
        assemble, f"row long, part int, place int, piece binary, {_DOCUMENT}, output_sha256 string")
    # A document's pieces are in one partition already.
    return parts.sortWithinPartitions("row", "part", "place").mapInArrow(
        restore, f"{_DOCUMENT}, output_sha256 string, restored_sha256 string")
