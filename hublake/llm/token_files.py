"""Token ids as flat binary files with document offsets.

Documents are sorted by id across range partitions. Each task writes the ids of its
documents one after another, as unsigned integers, into one file, beside their
64-bit start offsets and document ids. The manifest lists the files in order; a
prefix sum over their token counts gives each file's base, so a document's place in
the whole corpus is base plus offset and no task waits for another.

Files of one part, all little-endian:

- ``<name>.ids``: 16-bit ids, or 32-bit ones if the vocabulary needs them;
- ``<name>.offsets``: the start of every document in the part, then the end;
- ``<name>.docs``: document ids as signed 64-bit integers; the smallest one is null.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hublake.llm.shared_files import open_file_system, open_for_reading
from hublake.llm.staging import stage
from hublake.session import scratch_folder, ship_package

NULL_ID = np.iinfo(np.int64).min
# Chunks of text whose ids one process remembers.
REMEMBERED = 1_500_000
# Documents encoded at a time.
_AT_ONCE = 128
_READ_TOKENS = 1 << 22
# White space in front of a space that no word follows: only there does a split at spaces change ids.
_LOOSE_SPACE = re.compile(r"\s (?!\S)")


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct chunk once.

    Such tokenizers never join a word with the one before it, so ids of the chunks
    between spaces are those of the whole text. Texts with loose spaces are encoded
    whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_end, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}  # ids of a chunk with the space before it
        self.earlier: dict[str, bytes] = {}  # those known before; chunks still in use move on from here

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype=self.dtype).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks together, a line each: a line's end is a token of its own before a space."""
        plain, spaced = [], []
        for c in chunks:
            (plain if c.split() == [c] else spaced).append(c)
        if plain:
            packed, = self._whole([" " + "\n ".join(plain) + "\n"])
            ends = np.flatnonzero(np.frombuffer(packed, self.dtype) == self.line_end)
            width = self.dtype.itemsize
            starts = np.concatenate(([0], ends[:-1] + 1)) * width
            self.known.update((c, packed[a:b]) for c, a, b in
                              zip(plain, starts.tolist(), (ends * width).tolist(), strict=True))
        self.known.update(zip(spaced, self._whole([" " + c for c in spaced])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, packed as ``dtype``."""
        split = [None if _LOOSE_SPACE.search(text) else text.split(" ") for text in texts]
        firsts = self._whole([text if chunks is None else chunks.pop(0) for text, chunks in zip(texts, split)])
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        new = set().union(*filter(None, split)).difference(self.known)
        again = [c for c in new if c in self.earlier]
        self.known.update(zip(again, map(self.earlier.__getitem__, again)))
        self._learn(list(new.difference(again)))
        return [first + b"".join(map(self.known.__getitem__, chunks or ())) for first, chunks in zip(firsts, split)]


_ENCODERS: dict[str, ChunkEncoder] = {}


def _encoder(definition: str) -> ChunkEncoder:
    """This process's encoder, kept for its next tasks."""
    if definition not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _ENCODERS.clear()
        _ENCODERS[definition] = ChunkEncoder(definition)
    return _ENCODERS[definition]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> tuple[str, list[dict]]:
    """Encode all texts of ``docs`` (doc_id, text); return the folder and its manifest.

    Each document's ids end with ``end_id``. A null text counts as empty and gives
    that id alone. Documents stand in ascending order of doc_id, nulls first, and rows
    with equal ids by text. An empty table gives an empty manifest.

    A manifest entry has ``name``, ``n_docs``, ``n_tokens`` and ``base``, the number of
    ids in all files before it. Files of tasks that were repeated are not listed.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "token-files")
    fs, path = open_file_system(folder)
    fs.create_dir(path, recursive=True)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        fs, path = open_file_system(folder)
        lengths, ids = [], []
        out = None
        for batch in batches:
            out = out or fs.open_output_stream(f"{path}/{name}.ids")
            for start in range(0, batch.num_rows, _AT_ONCE):
                texts = batch.column("text").slice(start, _AT_ONCE).to_pylist()
                for packed in encoder.encode([t or "" for t in texts]):
                    out.write(packed + end)
                    lengths.append((len(packed) + len(end)) // encoder.dtype.itemsize)
            ids.append(batch.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype("<u8")
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
            with fs.open_output_stream(f"{path}/{name}.{kind}") as side:
                side.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "name": name, "n_docs": len(lengths), "n_tokens": int(offsets[-1]),
            "width": encoder.dtype.itemsize}])

    ship_package(spark)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    written = stage(ordered.mapInArrow(
        run, "part long, name string, n_docs long, n_tokens long, width long"), "token-manifest")
    parts = [row.asDict() for row in written.orderBy("part").collect()]  # one row per file
    bases = accumulate((p["n_tokens"] for p in parts), initial=0)
    return folder, [p | {"base": base} for p, base in zip(parts, bases)]


def read_token_files(spark, folder: str, manifest: list[dict]) -> DataFrame:
    """One row per document, from the files alone: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over the ids
    as little-endian 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not manifest:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            def values(kind: str, dtype: str, name: str = part["name"]) -> np.ndarray:
                return np.frombuffer(open_for_reading(folder, f"{name}.{kind}").read_buffer(), dtype)

            offsets, docs = values("offsets", "<u8").astype(np.int64), values("docs", "<i8")
            width = part["width"]
            with open_for_reading(folder, f"{part['name']}.ids") as ids:
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _READ_TOKENS)) - 1)
                    block = np.frombuffer(ids.read_at((offsets[last] - offsets[first]) * width,
                                                      offsets[first] * width), f"<u{width}")
                    at = offsets[first:last + 1] - offsets[first]
                    sums = [zlib.crc32(block[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:])]
                    names = docs[first:last]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names, mask=names == NULL_ID), pa.array(offsets[first:last] + part["base"]),
                        pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    first = last

    rows = [(p["name"], p["base"], p["width"]) for p in manifest]
    files = spark.createDataFrame(rows, "name string, base long, width long").repartition(len(rows))
    return files.mapInArrow(run, schema)
