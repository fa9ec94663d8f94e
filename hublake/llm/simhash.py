"""Near duplicates by SimHash with deletion-variant signatures.

Two fingerprints at most four bits apart, cut into three segments, differ by at
most one bit in one of them. So each fingerprint is indexed under its segments
with one bit left out, once for every bit. Fingerprints that share such a variant
meet in an equality join and are verified. Copies share a fingerprint and enter
the index once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublake.llm.components import connected_components
from hublake.llm.staging import stage
from hublake.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Fingerprints under one variant that a task compares at a time; more are compared by pairs of chunks.
CHUNK = 1 << 15
_ALL_PAIRS = 8
_BITS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles; zero for a text without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        spans = [(0, len(joined))]
    else:
        ends = np.cumsum([len(w) + 1 for w in found])
        starts = np.concatenate(([0], ends[:-1]))
        spans = zip(starts[: len(found) - words + 1].tolist(), (ends[words - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _BITS_AT_ONCE):
        part = hashes[i:i + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``fp``, the fingerprint as a signed long, and the numbers ``ids`` for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, words) for t in
                              (x.as_py() for x in batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in ids), pa.array(marks.view(np.int64))], [*ids, "fp"])

    ship_package(docs.sparkSession)
    return docs.select(*(F.col(i).cast("long") for i in ids), F.col("text").cast("binary")).mapInArrow(
        run, ", ".join(f"{i} long" for i in (*ids, "fp")))


def _variants(fp: Column) -> Column:
    """The 64 index keys: a segment without one of its bits, under that bit's number."""
    keys = []
    for first, width in SEGMENTS:
        segment = F.shiftrightunsigned(fp, first)
        for bit in range(width):
            mask = ((1 << width) - 1) ^ (1 << bit)
            keys.append(segment.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit((first + bit) << 32)))
    return F.array(*keys)


def _stars(marks: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the group's fingerprints into its components, one per fingerprint at most."""
    found, rest = [], marks
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_marks = [root]
        while open_marks and len(rest):
            near = np.bitwise_count(rest ^ open_marks.pop()) <= max_bits
            if near.any():
                hits, rest = rest[near], rest[~near]
                found.append((np.full(len(hits), root), hits))
                open_marks.extend(hits)
    return found


def _verified(group: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups; equal values of ``group`` stand together."""
    borders = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    sizes = np.diff(borders)
    left, right = [], []
    for k in np.flatnonzero(sizes > _ALL_PAIRS):
        for a, b in _stars(marks[borders[k]:borders[k + 1]], max_bits):
            left.append(a)
            right.append(b)
    small = np.repeat(sizes <= _ALL_PAIRS, sizes)
    for lag in range(1, _ALL_PAIRS):
        near = ((group[lag:] == group[:-lag]) & small[lag:]
                & (np.bitwise_count(marks[lag:] ^ marks[:-lag]) <= max_bits))
        left.append(marks[:-lag][near])
        right.append(marks[lag:][near])
    return np.concatenate(left), np.concatenate(right)


def _common_variants(keyed: DataFrame, fingerprints: int) -> DataFrame:
    """``key`` and ``count`` of the variants that more than ``CHUNK`` fingerprints share.

    They are counted by buckets first. Only a crowded bucket can hold such a variant, so
    hardly any are moved to be counted one by one.
    """
    buckets = max(1, fingerprints * 64 * 8 // CHUNK)
    dealt = keyed.select("key", F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"))
    crowded = stage(dealt.groupBy("bucket").count().filter(F.col("count") > CHUNK).select("bucket"), "crowded-buckets")
    return stage(dealt.join(F.broadcast(crowded), "bucket", "left_semi")
                 .groupBy("key").count().filter(F.col("count") > CHUNK), "common-variants")


def links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``marks`` holds distinct fingerprints ``fp``. Not every close pair is listed,
    but close fingerprints always end up in one component. ``max_bits`` is 5 at
    most, as three segments then still leave one with a single differing bit.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("three segments find fingerprints up to 5 bits apart")
    keyed = marks.select("fp", F.explode(_variants(F.col("fp"))).alias("key"))
    # A very common variant is dealt out as pairs of chunks, each a group of its own.
    common = _common_variants(keyed, marks.count())
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    grouped = (keyed.join(common, "key", "left").withColumn("chunks", chunks).withColumn("own", own)
               .select("fp", "key", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
               .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp"))
               .repartition("grp").sortWithinPartitions("grp", "fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(group, fps):
            # Unsigned, as the count of set bits is that of the absolute value.
            a, b = _verified(group, fps.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              ["a", "b"])

        group, fps = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            group = np.concatenate((group, batch.column("grp").to_numpy()))
            fps = np.concatenate((fps, batch.column("fp").to_numpy()))
            done = np.searchsorted(group, group[-1]) if len(group) else 0
            if done:  # the last group may go on in the next batch
                yield out(group[:done], fps[:done])
                group, fps = group[done:], fps[done:]
        if len(group):
            yield out(group, fps)

    return grouped.mapInArrow(run, "a long, b long").distinct()


def _grouped(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Every distinct ``fp`` of ``marked`` with its ``component`` and ``first``, the smallest such value of its rows."""
    distinct = stage(marked.groupBy("fp").agg(F.min(first).alias("first")), "distinct-fingerprints")
    parts = connected_components(links(distinct.select("fp"), max_bits))
    return distinct.join(parts, distinct["fp"] == parts["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, ``fp`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Null and empty texts have the fingerprint zero and
    link like others. Repeated rows stay. Null ids never name a component, unless it
    has no other.
    """
    marked = stage(fingerprints(docs, words), "fingerprints")
    joined = _grouped(marked, F.col("doc_id"), max_bits)
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    names = joined.join(smallest, "component").select("fp", "component_id")
    return marked.join(names, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each component, the row with the smallest doc_id.

    Columns stay as they are. Rows are told apart by a number of their own, so different
    texts under one doc_id all stay, and of equal ids in a component one row does. A row
    with a null id stays only where its component has no other.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    numbered = stage(docs.select(own, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    marked = stage(fingerprints(numbered.select("row", "doc.doc_id", "doc.text"), words, ("doc_id", "row")),
                   "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    chosen = _grouped(marked, first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    return numbered.join(chosen.select("first.row"), "row").select("doc.*")
