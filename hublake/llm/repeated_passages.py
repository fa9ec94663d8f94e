"""Removing passages that an earlier document already holds, byte by byte.

Every string of ``length`` bytes contains an anchor: the 16 bytes with the smallest
hash in it. Equal strings have equal anchors, so strings can be compared one anchor
at a time, and most anchors occur only once in a corpus. Three passes over the text
follow, each a block of documents at a time:

1. Anchors meet by hash. Those that occur twice or more go back to their blocks.
2. The text around these is sent, each distinct segment once per batch, to
   run-length indexes (``run_length_index``), each for some of the anchors. Their match
   lengths tell which strings recur and which document holds each one first.
3. Every document drops what a smaller document holds.

What moves between tasks are arrays of numbers, packed for a whole batch. An anchor
that occurs too often for one index, such as one on the edge of a passage that
millions of documents share, has its strings spread by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.llm.run_length_index import RunLengthIndex
from hublake.llm.shared_files import read_by_value, write_by_value
from hublake.session import scratch_folder, ship_package

ANCHOR = 16
# Occurrences from which an anchor's strings are spread.
CROWDED = 20_000
# Anchors that one task compares, and bytes of text that one task indexes.
ANCHORS_PER_TASK = 4_000_000
BYTES_PER_INDEX = 8_000_000
# Indexes among which a task deals its anchors: each then fits into a processor's cache.
INDEXES = 64
# Bytes of text hashed at a time.
_SLICE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
NULL_ID = np.iinfo(np.int64).min

SEGMENT = np.dtype([("key", "<u8"), ("index", "u1"), ("windows", "<u2"), ("first", "<i8"), ("last", "<i8")])
HELD = np.dtype([("key", "<u8"), ("start", "<u2"), ("windows", "<u2"), ("holder", "<i8")])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    return h ^ (h >> np.uint64(29))


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from every place."""
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return _mixed(_mixed(eight[:-8] + _FACTOR) * _FACTOR + eight[8:])


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from every place."""
    done = 1
    while done < width:
        step = min(done, width - done)
        h = np.minimum(h[:-step], h[step:])
        done += step
    return h


def _pieces(start: np.ndarray, size: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut ranges into pieces of at most ``most``: their starts, and the range of each."""
    parts = -(-size // most)
    which = np.repeat(np.arange(len(size)), parts)
    return start[which] + (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)) * most, which


def segments(data: np.ndarray, offsets: np.ndarray, length: int, repeated: np.ndarray | None = None
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor, over documents that lie one after another.

    Returns the first string's place, the number of strings, the anchor and a hash of
    the whole segment. With ``repeated``, the sorted anchors of interest, others are
    left out; odd ones are crowded, and each of their strings is a segment of its own.
    """
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    sizes = np.diff(offsets)
    cuts, doc = _pieces(offsets[:-1], np.maximum(sizes - length + 1, 0), _SLICE)
    stops = np.minimum(cuts + _SLICE, offsets[doc + 1] - length + 1)
    at = 0
    while at < len(cuts):
        end = max(at + 1, int(np.searchsorted(stops, cuts[at] + _SLICE, "right")))
        base = cuts[at]
        h = _hashes(data[base:stops[end - 1] + length - 1])
        anchor = _smallest(h, length - ANCHOR + 1)
        first, stop = cuts[at:end] - base, stops[at:end] - base
        head = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        head[first] = True
        head[stop[stop < len(head)]] = True
        start = np.flatnonzero(head)
        size = np.diff(np.append(start, len(head)))
        inside = start < stop[np.searchsorted(first, start, "right") - 1]
        start, size = start[inside], size[inside]
        name = anchor[start] & ~np.uint64(1)
        if repeated is not None:
            place = np.minimum(np.searchsorted(repeated, name), len(repeated) - 1)
            known = (repeated[place] | np.uint64(1)) == (name | np.uint64(1)) if len(repeated) else name != name
            start, size, name = start[known], size[known], name[known]
            crowded = (repeated[place[known]] & np.uint64(1)).astype(bool) if len(repeated) else known[:0]
        else:
            crowded = np.zeros(len(start), bool)
        # Two strings cover a segment of up to ``length``, so their hashes tell it apart.
        most = np.where(crowded, 1, length)
        parts = -(-size // most)
        which = np.repeat(np.arange(len(size)), parts)
        inner = (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)) * most[which]
        start, size, name, crowded = (start[which] + inner, np.minimum(size[which] - inner, most[which]),
                                      name[which], crowded[which])
        key = size.astype(np.uint64)
        for edge in (start, start + size - 1):
            for step in [*range(0, length - ANCHOR, ANCHOR), length - ANCHOR]:
                key = _mixed(key * _FACTOR + h[edge + step])
        found.append((start + base, size, np.where(crowded, key, name), key))
        at = end
    return tuple(np.concatenate(part) for part in zip(*found))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Documents of each block in a batch: block, document order, bytes, offsets and the rows."""
    block = batch.column("block").to_numpy()
    edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True]))) if len(block) else []
    for a, b in zip(edges[:-1], edges[1:]):
        rows = batch.slice(a, b - a)
        content = rows.column("content").cast(pa.large_binary())
        offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset:content.offset + b - a + 1]
        held = content.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
        ids = rows.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False)
        yield int(block[a]), ids, data[offsets[0]:offsets[-1]], offsets - offsets[0], rows


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _shares(place: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of every share that ``place`` deals out."""
    share = (place >> np.uint64(1)) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    edges = np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64))
    for s in np.flatnonzero(np.diff(edges)).tolist():
        yield s, order[edges[s]:edges[s + 1]]


def _of_block(folder: str, dtype: np.dtype) -> Callable[[int], np.ndarray]:
    """Reader of the arrays found for a block; it keeps those of the last one."""
    last: dict[int, np.ndarray] = {}

    def read(block: int) -> np.ndarray:
        if block not in last:
            last.clear()
            table = read_by_value(folder, "block", block, ["found"])
            parts = [np.frombuffer(p, dtype) for p in table.column("found").to_pylist()] if table else []
            last[block] = np.sort(np.concatenate([np.zeros(0, dtype), *parts]),
                                  order="key" if dtype.names else None)
        return last[block]
    return read


def _meet_anchors(docs: DataFrame, length: int, shares: int, crowded: int) -> str:
    """Anchors that occur twice or more, per block; crowded ones are odd."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, data, offsets, _ in _blocks(batch):
                _, _, anchor, key = segments(data, offsets, length)
                # A segment's copies in the batch count as two.
                _, first, copies = np.unique(key, return_index=True, return_counts=True)
                anchors = np.repeat(anchor[first], np.minimum(copies, 2))
                rows = [(s, block, anchors[i].tobytes()) for s, i in _shares(anchors, shares)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                    ["share", "block", "anchors"])

    def meet(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(a, np.uint64) for a in table.column("anchors").to_pylist()]
        names, times = np.unique(np.concatenate(sent), return_counts=True)
        names, times = names[times > 1], times[times > 1]
        marked = names | (times > crowded).astype(np.uint64)
        found = [marked[np.isin(names, a)].tobytes() for a in sent]
        return pa.table({"block": table.column("block"), "found": pa.array(found, pa.binary())})

    met = (docs.mapInArrow(send, "share long, block long, anchors binary")
           .groupBy("share").applyInArrow(meet, "block long, found binary"))
    return write_by_value(met.filter(F.octet_length("found") > 0), "block", "repeated-anchors")


def _index_segments(docs: DataFrame, length: int, shares: int, anchors: str) -> str:
    """Strings around repeated anchors with the smallest document that holds them, per block."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = _of_block(anchors, np.dtype("<u8"))
        for batch in batches:
            for block, ids, data, offsets, _ in _blocks(batch):
                start, windows, place, key = segments(data, offsets, length, np.unique(repeated(block)))
                doc = ids[np.searchsorted(offsets, start, "right") - 1]
                order = np.lexsort((doc, key))
                head = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0))[:len(order)])
                tail = np.append(head[1:], len(order))[:len(head)] - 1
                one = order[head]
                sent = np.zeros(len(one), SEGMENT)
                sent["key"], sent["windows"] = key[one], windows[one]
                sent["index"] = (place[one] >> np.uint64(1)) // np.uint64(shares) % np.uint64(INDEXES)
                sent["first"], sent["last"] = doc[one], doc[order[tail]]
                rows = []
                for s, i in _shares(place[one], shares):
                    text = data[_ranges(start[one[i]], windows[one[i]] + length - 1)]
                    rows.append((s, block, sent[i].tobytes(), text.tobytes()))
                types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                    ["share", "block", "segments", "content"])

    def index(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(s, SEGMENT) for s in table.column("segments").to_pylist()]
        every = np.concatenate(sent)
        content = np.frombuffer(b"".join(table.column("content").to_pylist()), np.uint8)
        sizes = every["windows"].astype(np.int64) + length - 1
        _, one, which = np.unique(every["key"], return_index=True, return_inverse=True)
        by_index = np.argsort(every["index"][one], kind="stable")
        one, which = one[by_index], np.argsort(by_index)[which]
        owner = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(owner, which, every["first"])
        begins = np.cumsum(sizes) - sizes
        windows = every["windows"][one].astype(np.int64)
        cuts = np.searchsorted(every["index"][one], np.arange(INDEXES + 1))
        holders = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                text = content[_ranges(begins[one[a:b]], sizes[one[a:b]])]
                built = RunLengthIndex(text, sizes[one[a:b]])
                holders.append(built.smallest_holder(owner[a:b], length)[_ranges(built.starts, windows[a:b])])
        # Stretches of strings in a segment with the same holder.
        holder = np.concatenate(holders)
        string = np.repeat(np.arange(len(one)), windows)
        head = np.flatnonzero(np.concatenate(
            ([True], (holder[1:] != holder[:-1]) | (string[1:] != string[:-1]))))
        held = np.zeros(len(head), HELD)
        held["key"], held["holder"] = every["key"][one][string[head]], holder[head]
        held["start"] = head - (np.cumsum(windows) - windows)[string[head]]
        held["windows"] = np.diff(np.append(head, len(holder)))
        edges = np.searchsorted(string[head], np.arange(len(one) + 1))
        found, at = [], 0
        for s in sent:
            i = which[at:at + len(s)]
            at += len(s)
            count = edges[i + 1] - edges[i]
            known = held[_ranges(edges[i], count)]
            found.append(known[known["holder"] < np.repeat(s["last"], count)].tobytes())
        return pa.table({"block": table.column("block"), "found": pa.array(found, pa.binary())})

    held = (docs.mapInArrow(send, "share long, block long, segments binary, content binary")
            .groupBy("share").applyInArrow(index, "block long, found binary"))
    return write_by_value(held.filter(F.octet_length("found") > 0), "block", "held-strings")


def _mark(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int, repeated: np.ndarray,
          held: np.ndarray) -> np.ndarray:
    """True for every byte inside a string that a smaller document holds."""
    start, _, _, key = segments(data, offsets, length, repeated)
    low = np.searchsorted(held["key"], key)
    count = np.searchsorted(held["key"], key, "right") - low
    which = np.repeat(np.arange(len(key)), count)
    known = held[_ranges(low, count)]
    doc = ids[np.searchsorted(offsets, start, "right") - 1]
    earlier = known["holder"] < doc[which]
    begin = start[which[earlier]] + known["start"][earlier]
    end = begin + known["windows"][earlier] + length - 1
    marked = np.zeros(len(data), bool)
    # Ranges that overlap or touch become one before their bytes are marked.
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order]) if len(end) else end
    head = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1]))[:len(begin)])
    last = end[np.append(head[1:], len(end))[:len(head)] - 1]
    marked[_ranges(begin[head], last - begin[head])] = True
    return marked


def remove_repeats(docs: DataFrame, length: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Remove every byte covered by a string that also starts in a smaller document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Strings have
    ``length`` UTF-8 bytes (32 at least) and never cross documents. Returned are, for
    every row, ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes: start and end)
    and ``kept``, the bytes left, which may break inside a character.

    A null text is empty. A null doc_id is smaller than all others. Documents with
    the same doc_id, as in repeated rows, take nothing from each other.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_folder(spark, "passages")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    (docs.select(F.col("doc_id").cast("long"), text.alias("content"), F.octet_length(text).cast("long").alias("n"),
                 F.spark_partition_id().cast("long").alias("block"))
     .write.option("compression", "zstd").parquet(folder))
    stored = spark.read.schema("doc_id long, content binary, n long, block long").parquet(folder)
    size = stored.agg(F.sum("n")).first()[0] or 0
    staged = stored.drop("n")
    # Random anchors lie half the choice of places apart on average.
    anchors = 2 * size // (length - ANCHOR + 2) + 1
    repeated_in = _meet_anchors(staged, length, -(-anchors // ANCHORS_PER_TASK), crowded)
    counts = (spark.read.schema("found binary, block long").parquet(repeated_in)
              .agg(F.sum(F.octet_length("found").cast("long"))).first()[0] or 0)
    held_in = _index_segments(staged, length, -(-(counts // 8 + 1) * (length * 3 // 2) // BYTES_PER_INDEX), repeated_in)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, held = _of_block(repeated_in, np.dtype("<u8")), _of_block(held_in, HELD)
        for batch in batches:
            for block, ids, data, offsets, rows in _blocks(batch):
                marked = _mark(ids, data, offsets, length, np.unique(repeated(block)), held(block))
                sizes = np.diff(offsets)
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                begins = np.flatnonzero(marked & (edge[:-1] | ~np.concatenate(([False], marked[:-1]))))
                ends = np.flatnonzero(marked & (edge[1:] | ~np.concatenate((marked[1:], [False])))) + 1
                doc = np.searchsorted(offsets, begins, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(begins - offsets[doc]), pa.array(ends - offsets[doc])], ["start", "end"])
                lost = np.bincount(doc, ends - begins, len(sizes)).astype(np.int64)
                left = np.concatenate(([0], np.cumsum(sizes - lost))).astype(np.int32)
                kept = pa.BinaryArray.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(left), pa.py_buffer(data[~marked])])
                removed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(doc, np.arange(len(sizes) + 1)).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), removed, kept], ["doc_id", "n_bytes", "removed", "kept"])

    return staged.mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
