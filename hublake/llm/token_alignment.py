"""Aligning the tokens that two tokenizers make of the same text, with corpus-wide counts.

Both tokenizers cover the same bytes. Where a token of each ends at the same byte, the
two are linked, and all such places cut the tokens into groups. Neither tokenizer
joins a word with the one before it, so each distinct chunk between single spaces is
encoded and aligned once per process and its result used again.

Counts come from two passes. The first gathers the distinct pairs of linked ids and
gives them numbers by a minimal perfect hash, a share of the pairs at a time. Counts
are then dense vectors indexed by that number, summed in a tree. The second pass
looks the counts up; stored keys tell whether a number really belongs to a pair.
Encoding takes most of the time, so the first pass stores the alignments, those of a
chunk once for many texts, and the second one reads them.
"""

from __future__ import annotations

import gc
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hublake.llm.perfect_hash import PerfectHash
from hublake.llm.shared_files import open_file_system, open_for_reading, read_by_value, write_by_value
from hublake.llm.staging import stage
from hublake.session import scratch_folder, ship_package

# Chunks whose alignment one process remembers, and their longest.
REMEMBERED = 400_000
_SHORT = 64
# Chunks encoded together.
_TOGETHER = 2000
# How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = b"<|endoftext|>"
# Distinct pairs in one hash table.
PAIRS_PER_TABLE = 2_000_000
# Texts aligned at a time, by characters.
_CHARS = 1 << 21
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level vocabulary.

    Such vocabularies write printable bytes as the character of that number and the
    others, in order, as the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    size = tokenizer.get_vocab_size()
    return [bytes(value[c] for c in tokenizer.id_to_token(i)) if i < size else b"" for i in range(size)]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece: UTF-8 with spaces for U+2581, or the one byte it names."""
    found = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        byte = _BYTE_PIECE.fullmatch(piece)
        found.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    return found


class _Vocabulary:
    """Bytes of all ids of one tokenizer, for whole arrays of ids."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.content = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = [str(i) for i in range(len(tokens))]

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.content[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)]


class Aligner:
    """Aligns chunks of text; a chunk counts with the space before it.

    A chunk's result is (number of tokens of each kind, linked pairs as packed 64-bit
    numbers, groups as text), or None where tokens don't give back
    the chunk's bytes. A pair is the first tokenizer's id times 2 ** 32 plus the second's.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        tokens = byte_level_tokens(Tokenizer.from_str(definition))
        self.first = tiktoken.Encoding(  # the same merges, as ranks; it has no special tokens
            "aligned", pat_str=BYTE_LEVEL_PATTERN, special_tokens={},
            mergeable_ranks={t: i for i, t in enumerate(tokens) if t != SPECIAL})
        self.second = SentencePieceProcessor(model_proto=model)
        self.a, self.b = _Vocabulary(tokens), _Vocabulary(piece_tokens(self.second))
        self.known: dict[str, tuple | None] = {}
        self.earlier: dict[str, tuple | None] = {}  # those known before; chunks still in use move on from here

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks and their number for each, by both tokenizers."""
        # Chunks go together, a line each: a line's end is a token of its own before a space.
        plain = all(c.split() == [c] for c in chunks)
        if plain:
            lines = "\n ".join(chunks) + "\n"
            a, b = self.first.encode_to_numpy(" " + lines).astype(np.int64), np.array(self.second.encode(lines))
            found = []
            for ids, end in ((a, self.first.encode_single_token("\n")), (b, self.second.piece_to_id("<0x0A>"))):
                ends = np.flatnonzero(ids == end)
                found += [ids[ids != end], np.diff(ends, prepend=-1) - 1]
            return tuple(found)
        first = [self.first.encode_ordinary(" " + c) for c in chunks]
        second = self.second.encode(chunks, num_threads=1)
        return tuple(np.fromiter(values, np.int64) for ids in (first, second)
                     for values in (chain.from_iterable(ids), map(len, ids)))

    def _align(self, chunks: list[str]) -> Iterator[tuple | None]:
        a, n_a, b, n_b = self._encode(chunks)
        raw = [b" " + c.encode() for c in chunks]
        sizes = np.array([len(r) for r in raw])
        whole = np.ones(len(chunks), bool)
        for ids, count, tokens in ((a, n_a, self.a), (b, n_b, self.b)):
            whole &= _sums(tokens.sizes[ids], count) == sizes
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        n_a, n_b, sizes = n_a[whole], n_b[whole], sizes[whole]
        text = np.frombuffer(b"".join([r for r, w in zip(raw, whole.tolist()) if w]), np.uint8)
        wrong = (self.a.bytes_of(a) != text) | (self.b.bytes_of(b) != text)
        same = _sums(wrong, sizes) == 0

        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        pairs = (a[last_a].astype(np.uint64) << np.uint64(32) | b[last_b].astype(np.uint64)).tobytes()
        # Every chunk ends where both have a token's end.
        edges = np.searchsorted(ends_a[last_a], np.cumsum(sizes), "right").tolist()
        groups = self._groups(a, b, last_a, last_b)
        found = zip(same.tolist(), n_a.tolist(), n_b.tolist(), [0, *edges], edges)
        for w in whole.tolist():
            if not w:
                yield None
                continue
            same_bytes, count_a, count_b, start, end = next(found)
            yield (count_a, count_b, pairs[8 * start:8 * end],
                   ";".join(groups[start:end])) if same_bytes else None

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        names = []
        for ids, last, known in ((a, last_a, self.a.names), (b, last_b, self.b.names)):
            text = [known[i] for i in ids.tolist()]
            ends = (last + 1).tolist()
            names.append([text[i] if j - i == 1 else ",".join(text[i:j]) for i, j in zip([0, *ends], ends)])
        return [f"{x}|{y}" for x, y in zip(*names)]

    def align(self, chunks: set[str]) -> dict[str, tuple | None]:
        """Results of all ``chunks``, and of others known before."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        new = chunks.difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update((c, self.earlier[c]) for c in again)
        odd, plain = [], []
        for c in new.difference(again):
            (plain if len(c) <= _SHORT and c.split() == [c] else odd).append(c)
        for start in range(0, len(plain), _TOGETHER):
            part = plain[start:start + _TOGETHER]
            self.known.update(zip(part, self._align(part)))
        found = dict(zip(odd, self._align(odd))) if odd else {}
        return self.known | found if found else self.known


_ALIGNERS: dict[str, Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """This process's aligner, kept for its next tasks."""
    name = hashlib.sha256(definition.encode() + model).hexdigest()
    if name not in _ALIGNERS:
        gc.disable()  # results are in no cycles, and looking for some takes a tenth of the time
        _ALIGNERS.clear()
        _ALIGNERS[name] = Aligner(definition, model)
    return _ALIGNERS[name]


@dataclass
class AlignedTexts:
    """Alignment of several texts: what every distinct chunk gives, and each text's chunks."""

    sizes: np.ndarray    # chunks of each text
    places: np.ndarray   # number of each of these among the distinct chunks
    n_a: np.ndarray      # for each distinct chunk: tokens of each kind, and links
    n_b: np.ndarray
    n_links: np.ndarray
    links: np.ndarray    # linked pairs of all distinct chunks
    chunk_groups: list[str]

    @classmethod
    def of(cls, aligner: Aligner, texts: list[str | None]) -> AlignedTexts:
        split = [t.split(" ") if t else [] for t in texts]
        distinct = set().union(*split)
        loose = {c for c in distinct if not c or c[0].isspace() or c[-1].isspace()}
        if loose:  # only a single space between two words parts chunks
            split = [s if loose.isdisjoint(s) else _BETWEEN_WORDS.split(t) for s, t in zip(split, texts)]
            distinct = set().union(*split)
        known = aligner.align(distinct)
        # Texts with a chunk that doesn't come back whole have no tokens.
        broken = {c for c in distinct if known[c] is None}
        chunks = [[] if broken and not broken.isdisjoint(s) else s for s in split]
        names = list(distinct.difference(broken))
        results = [known[c] for c in names]
        number = dict(zip(names, range(len(names))))
        links = [r[2] for r in results]
        return cls(np.array([len(s) for s in chunks], "<i4"),
                   np.fromiter(map(number.__getitem__, chain.from_iterable(chunks)), "<i4"),
                   np.array([r[0] for r in results], "<i4"), np.array([r[1] for r in results], "<i4"),
                   np.array([len(p) // 8 for p in links], "<i4"), np.frombuffer(b"".join(links), "<u8"),
                   [r[3] for r in results])

    def packed(self) -> dict[str, bytes | list[str]]:
        """The fields as values of a row."""
        return {name: getattr(self, name).tobytes() for name in _PACKED} | {"chunk_groups": self.chunk_groups}

    @classmethod
    def unpacked(cls, row: dict) -> AlignedTexts:
        return cls(*(np.frombuffer(row[name], kind) for name, kind in _PACKED.items()), row["chunk_groups"])

    def per_link(self, values: np.ndarray) -> np.ndarray:
        """Sums of ``values``, one a link, for each chunk."""
        return _sums(values, self.n_links)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of ``values``, one a distinct chunk, for each text."""
        return _sums(values[self.places], self.sizes)

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs and how often each is linked in these texts."""
        times = np.repeat(np.bincount(self.places, minlength=len(self.n_links)), self.n_links)
        return _summed(self.links, times)

    def groups(self) -> Iterator[str]:
        ends = np.cumsum(self.sizes, dtype=np.int64).tolist()
        for start, end in zip([0, *ends], ends):
            yield ";".join(map(self.chunk_groups.__getitem__, self.places[start:end].tolist()))


# How the arrays of aligned texts are stored.
_PACKED = {"sizes": "<i4", "places": "<i4", "n_a": "<i4", "n_b": "<i4", "n_links": "<i4", "links": "<u8"}


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    at = np.cumsum(sizes)
    return ends[at] - ends[at - sizes] if len(sizes) else np.zeros(0, np.int64)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, times, len(distinct)).astype(np.int64)


def _aligned(aligner: Aligner, batch: pa.RecordBatch) -> Iterator[tuple[int, AlignedTexts]]:
    """Texts of a batch, about ``_CHARS`` at a time, with the row of the first."""
    held, chars, start = [], 0, 0
    for row, text in enumerate(batch.column("text").to_pylist()):
        held.append(text)
        chars += len(text or "")
        if chars >= _CHARS:
            yield start, AlignedTexts.of(aligner, held)
            held, chars, start = [], 0, row + 1
    if held:
        yield start, AlignedTexts.of(aligner, held)


def _share(pairs: np.ndarray, shares: int) -> np.ndarray:
    mixed = pairs * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)


def _arrays(column: pa.ChunkedArray | pa.Array, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype) for b in column.to_pylist()]


def _tables_needed(counted: DataFrame) -> int:
    """Number of hash tables, from the distinct pairs among one in 256."""
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _arrays(batch.column("pairs"), "<u8"):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[_share(pairs, 256) == 0].view(np.int64))], ["pair"])

    return 256 * counted.select("pairs").mapInArrow(thin, "pair long").distinct().count() // PAIRS_PER_TABLE + 1


def _count_tables(counted: DataFrame, shares: int, lanes: int) -> tuple[str, str]:
    """Write every share's pair numbers and the counts by number; return both folders.

    ``counted`` has the pairs of each batch and their counts. Batches are merged in
    ``lanes``, then lanes, so no task meets all of them at once.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for batch_no, pairs, times in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, times = np.frombuffer(pairs, np.uint64), np.frombuffer(times, np.int64)
                share = _share(pairs, shares)
                for s in np.unique(share).tolist():
                    rows.append((s, batch_no % lanes, pairs[share == s].tobytes(), times[share == s].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t)
                 for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                ["share", "lane", "pairs", "times"])

    def distinct(table: pa.Table) -> pa.Table:
        pairs = np.unique(np.concatenate(_arrays(table.column("pairs"), "<u8")))
        return pa.table({"share": table.column("share")[:1], "pairs": pa.array([pairs.tobytes()], pa.binary())})

    def number(table: pa.Table) -> pa.Table:
        pairs = np.unique(np.concatenate(_arrays(table.column("pairs"), "<u8")))
        table_of = PerfectHash.of(pairs)
        keys = np.zeros_like(pairs)
        keys[table_of.numbers(pairs)] = pairs
        packed = {"sizes": table_of.sizes, "bits": table_of.bits, "keys": keys}
        return pa.table({"share": table.column("share")[:1]} | {
            name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()})

    def vector(table: pa.Table) -> pa.Table:
        share = table.column("share")[:1]
        table_of, keys = read_hash(numbered, share[0].as_py())
        counts = np.zeros(len(keys), np.int64)
        for pairs, times in zip(_arrays(table.column("pairs"), "<u8"), _arrays(table.column("times"), "<i8")):
            counts[table_of.numbers(pairs)] += times
        return pa.table({"share": share, "counts": pa.array([counts.tobytes()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(_arrays(table.column("counts"), "<i8"))
        return pa.table({"share": table.column("share")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    dealt = stage(counted.mapInArrow(deal, "share long, lane long, pairs binary, times binary"), "linked-pairs")
    numbered = write_by_value(
        dealt.groupBy("share", "lane").applyInArrow(distinct, "share long, pairs binary")
        .groupBy("share").applyInArrow(number, "share long, sizes binary, bits binary, keys binary"),
        "share", "pair-numbers")
    counts = write_by_value(
        dealt.groupBy("share", "lane").applyInArrow(vector, "share long, counts binary")
        .groupBy("share").applyInArrow(add, "share long, counts binary"), "share", "pair-counts")
    return numbered, counts


def read_hash(folder: str, share: int) -> tuple[PerfectHash, np.ndarray]:
    """A share's perfect hash and the pair of every number."""
    row = read_by_value(folder, "share", share, ["sizes", "bits", "keys"]).to_pylist()[0]
    return (PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], "<u8")),
            np.frombuffer(row["keys"], "<u8"))


class PairCounts:
    """Looks up how often pairs are linked; keeps the tables used last."""

    TABLES = 4

    def __init__(self, numbered: str, counts: str, shares: int) -> None:
        self.numbered, self.counts, self.shares = numbered, counts, shares
        self.tables: dict[int, tuple] = {}

    def _table(self, share: int) -> tuple:
        if share not in self.tables:
            while len(self.tables) >= self.TABLES:
                self.tables.pop(next(iter(self.tables)))
            counts = read_by_value(self.counts, "share", share, ["counts"]).to_pylist()[0]["counts"]
            self.tables[share] = *read_hash(self.numbered, share), np.frombuffer(counts, np.int64)
        return self.tables[share]

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Count of each pair; 0 for one that was never linked."""
        found = np.zeros(len(pairs), np.int64)
        share = _share(pairs, self.shares)
        for s in np.unique(share).tolist():
            here = np.flatnonzero(share == s)
            table_of, keys, counts = self._table(s)
            number = table_of.numbers(pairs[here])
            right = (number >= 0) & (keys[number] == pairs[here])
            found[here[right]] = counts[number[right]]
        return found


def highest_counts(spark, numbered: str, counts: str) -> np.ndarray:
    """The highest count of every second id, by id. Its length is bounded by the vocabulary."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for share, values in zip(*(c.to_pylist() for c in batch.columns)):
                _, keys = read_hash(numbered, share)
                second = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
                best = np.zeros(int(second.max()) + 1, np.int64)
                np.maximum.at(best, second, np.frombuffer(values, np.int64))
                ids = np.flatnonzero(best)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best[ids])], ["id", "best"])

    stored = spark.read.schema("counts binary, share long").parquet(counts).select("share", "counts")
    rows = (stored.mapInArrow(highest, "id long, best long").groupBy("id").agg(F.max("best").alias("best"))
            .toPandas())
    best = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    best[rows["id"].to_numpy(np.int64)] = rows["best"]
    return best


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` (doc_id, text) and count its links.

    The first tokenizer is a byte-level one that sees a space before the text; the
    second a SentencePiece model, which adds that space itself. Special tokens are
    plain text to both.

    Returned are, for every row, ``doc_id``; ``n_a`` and ``n_b``, the tokens of each;
    ``n_groups``; ``n_links``; ``n_best``, the links whose pair is the most frequent of
    all with that second id (ties count); ``count_sum``, the sum of the links' counts
    over all documents; and ``groups``, the aligned ids as in ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose tokens don't give its bytes back, has no
    tokens: zeros and empty groups. Other columns are ignored, and repeated rows are
    documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        tokenizers = spark.sparkContext.broadcast((a.read(), b.read()))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    folder = scratch_folder(spark, "alignments")
    fs, path = open_file_system(folder)
    fs.create_dir(path, recursive=True)
    stored = pa.schema([("doc_ids", pa.list_(pa.int64())), *((name, pa.binary()) for name in _PACKED),
                        ("chunk_groups", pa.list_(pa.string()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store the alignments of a batch in a file, some texts at a time; return its name and the pairs."""
        aligner = _aligner(*tokenizers.value)
        fs, path = open_file_system(folder)
        for batch in batches:
            if not batch.num_rows:
                continue
            name, found = uuid.uuid4().hex, []
            with (fs.open_output_stream(f"{path}/{name}") as out,
                  pq.ParquetWriter(out, stored, compression="zstd", use_dictionary=False) as writer):
                for start, part in _aligned(aligner, batch):
                    found.append(part.counted())
                    ids = batch.column("doc_id").slice(start, len(part.sizes)).to_pylist()
                    writer.write_table(pa.Table.from_pylist([{"doc_ids": ids} | part.packed()], stored))
            pairs, times = _summed(*(np.concatenate(arrays) for arrays in zip(*found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([pairs.tobytes()], pa.binary()), pa.array([times.tobytes()], pa.binary())],
                ["file", "pairs", "times"])

    aligned = stage(texts.mapInArrow(align, "file string, pairs binary, times binary"), "batch-pairs")
    counted = aligned.select(F.xxhash64("pairs").bitwiseAND(F.lit((1 << 62) - 1)).alias("batch"), "pairs", "times")
    shares = _tables_needed(counted)
    lanes = max(1, math.isqrt(counted.count()))
    numbered, counts = _count_tables(counted, shares, lanes)
    best = spark.sparkContext.broadcast(highest_counts(spark, numbered, counts))

    def looked_up(known: PairCounts, doc_ids: list[int | None], part: AlignedTexts) -> pa.RecordBatch:
        count = known.of(part.links)
        top = best.value[(part.links & np.uint64(0xFFFFFFFF)).astype(np.int64)] == count
        links = part.per_text(part.n_links)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(part.per_text(part.n_a)), pa.array(part.per_text(part.n_b)),
             pa.array(links), pa.array(links), pa.array(part.per_text(part.per_link(top))),
             pa.array(part.per_text(part.per_link(count))), pa.array(part.groups(), pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _ALIGNERS.clear()  # nothing is left to align, and the counts need room
        known = PairCounts(numbered, counts, shares)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            with open_for_reading(folder, name) as file:
                parts = pq.ParquetFile(file)
                for number in range(parts.num_row_groups):
                    values, = parts.read_row_group(number).to_pylist()
                    yield looked_up(known, values["doc_ids"], AlignedTexts.unpacked(values))

    files = aligned.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                 "n_best long, count_sum long, groups string")
