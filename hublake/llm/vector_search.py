"""Exact top-k search by inner product with a pivot table.

The distance of every vector to a few dozen pivots is computed once. Vectors that are
nearest to the same pivot are packed into blocks, which keep the range of their distances
to each pivot. By the triangle inequality, the gap between that range and a query's own
distance to a pivot bounds the distance of the two from below, and with both norms their
inner product from above. A query passes over blocks that can't reach its k-th best score
so far and is multiplied with all others, so the result is exact.

Blocks lie in files on shared storage, in parts of bounded size. A task takes one group of
queries through one part, a few blocks at a time; only the best of each part are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hublake.llm.shared_files import read_files_of_value
from hublake.session import scratch_folder, ship_package

PIVOTS = 32
# Vectors from which the pivots are picked; they only decide how fast a search ends.
PIVOT_SAMPLE = 2048
BLOCK = 4096
# Queries and vectors that one task compares at most, and tasks for which smaller tables are split.
QUERY_GROUP = 16_384
PART = 1 << 20
_TASKS = 64
# Components gathered before they are packed into blocks, and queries multiplied at a time.
_GATHERED = 1 << 22
_QUERIES_AT_ONCE = 1024
_BLOCKS_A_FILE = 16
_BLOCK_SCHEMA = "part int, ids binary, vectors binary, dims int, exact32 boolean, norms binary, pivots binary"


def scaled(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if any component is null, NaN or infinite."""
    wide = embedding.cast("array<double>")
    odd = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(embedding.isNotNull() & ~odd, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Rows of whole numbers as doubles; shorter vectors end in zeros, which add nothing to a product."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _fit(a: np.ndarray, dims: int) -> np.ndarray:
    return a if a.shape[1] == dims else np.pad(a, ((0, 0), (0, dims - a.shape[1])))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dims = max(a.shape[1], b.shape[1])
    a, b = _fit(a, dims), _fit(b, dims)
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def pick_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those picked."""
    picked = [int(np.argmax((sample * sample).sum(1)))]
    nearest = _distances(sample, sample[picked])[:, 0]
    while len(picked) < min(count, len(sample)) and nearest.max() > 0:
        picked.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, _distances(sample, sample[picked[-1:]])[:, 0])
    return sample[picked]


def _packed(vectors: DataFrame, parts: int, pivots: np.ndarray, purpose: str) -> str:
    """Deal ``vectors`` (id, v) evenly to numbered parts and write each as blocks with its pivot table."""
    def blocks(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        every = pa.Table.from_batches(found).combine_chunks()
        ids, rows = every.column("id").to_numpy(), _matrix(every.column("v").chunk(0))
        table = _distances(rows, pivots)
        order = np.argsort(table.argmin(axis=1), kind="stable")
        out = []
        for at in range(0, len(order), BLOCK):
            # In the order of their ids, so that the first of equal scores win.
            own = order[at:at + BLOCK]
            own = own[np.argsort(ids[own], kind="stable")]
            block = rows[own]
            exact32 = bool(np.abs(block).max() < 1 << 24)
            out.append((TaskContext.get().partitionId() % parts, ids[own].astype("<i8").tobytes(),
                        block.astype("<f4" if exact32 else "<f8").tobytes(), block.shape[1], exact32,
                        (block * block).sum(1).tobytes(), table[own].tobytes()))
        types = (pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          ["part", "ids", "vectors", "dims", "exact32", "norms", "pivots"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            if batch.num_rows:
                found.append(batch)
                size += len(batch.column("v").flatten())
            if size >= _GATHERED:
                yield blocks(found)
                found, size = [], 0
        if found:
            yield blocks(found)

    folder = scratch_folder(vectors.sparkSession, purpose)
    (vectors.select("id", "v").repartition(parts).mapInArrow(run, _BLOCK_SCHEMA)
     .write.option("maxRecordsPerFile", _BLOCKS_A_FILE).partitionBy("part").parquet(folder))
    return folder


def _read_blocks(folder: str, part: int, pivots: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, vectors, squared norms and distances to the pivots of every block of a part."""
    for table in read_files_of_value(folder, "part", part):
        for row in table.to_pylist():
            ids = np.frombuffer(row["ids"], "<i8")
            vectors = np.frombuffer(row["vectors"], "<f4" if row["exact32"] else "<f8").reshape(len(ids), -1)
            yield ids, vectors, np.frombuffer(row["norms"]), np.frombuffer(row["pivots"]).reshape(-1, pivots)


class BestMatches:
    """The ``k`` best matches of a group of queries among the blocks seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, table: np.ndarray, k: int) -> None:
        self.own, self.vectors, self.norms, self.table, self.k = ids, vectors, norms, table, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _bounds(self, norms: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Highest score that each query can reach in a block."""
        gap = np.maximum(table.min(axis=0) - self.table, self.table - table.max(axis=0)).max(axis=1)
        size = self.norms + norms.max()
        # Rounding of the distances must not lower a bound.
        return (size - np.maximum(gap - 1e-6 * np.sqrt(size), 0) ** 2) / 2 + 1e-9 * size

    def see(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, table: np.ndarray) -> None:
        """Compare a block, in the order of its ids, with all queries that it may serve."""
        reached = np.flatnonzero(self._bounds(norms, table) >= self.scores[:, -1])
        dims = max(vectors.shape[1], self.vectors.shape[1])
        # Single precision is exact while no sum of products can reach 2^24.
        small = (self.norms.max() * norms.max() < 2.0 ** 47 and vectors.dtype == self.vectors.dtype == np.float32)
        block = _fit(vectors, dims).astype(np.float32 if small else np.float64, copy=False).T
        for at in range(0, len(reached), _QUERIES_AT_ONCE):
            rows = reached[at:at + _QUERIES_AT_ONCE]
            self._merge(rows, _fit(self.vectors[rows], dims).astype(block.dtype, copy=False) @ block, ids)

    def _merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        low, high = np.searchsorted(ids, self.own[rows]), np.searchsorted(ids, self.own[rows], "right")
        for i in np.flatnonzero(low < high):
            scores[i, low[i]:high[i]] = -np.inf
        least = self.scores[rows, -1].astype(scores.dtype)
        above = scores >= least[:, None]
        many = np.flatnonzero(np.count_nonzero(above, axis=1) > 8 * self.k)
        if len(many):
            least[many] = np.partition(scores[many], -self.k, axis=1)[:, -self.k]
            above[many] = scores[many] >= least[many, None]
        query, place = np.divmod(np.flatnonzero(above), scores.shape[1])
        score = scores[query, place]
        # Of scores equal to the last one that counts, the k smallest ids are enough.
        tied = np.flatnonzero(score == least[query])
        late = tied[np.arange(len(tied)) - np.searchsorted(query[tied], query[tied]) >= self.k]
        query, place, score = (np.delete(x, late) for x in (query, place, score))
        changed, query = np.unique(query, return_inverse=True)
        target = rows[changed]
        query = np.concatenate((query, np.repeat(np.arange(len(changed)), self.k)))
        score = np.concatenate((score.astype(np.float64), self.scores[target].ravel()))
        match = np.concatenate((ids[place], self.ids[target].ravel()))
        order = np.lexsort((match, -score, query))
        top = order[np.searchsorted(query[order], np.arange(len(changed)))[:, None] + np.arange(self.k)]
        self.scores[target], self.ids[target] = score[top], match[top]

    def found(self) -> pa.RecordBatch:
        real = self.scores > -np.inf
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.own, real.sum(axis=1))), pa.array(self.ids[real]),
             pa.array(self.scores[real].astype(np.int64))], ["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``id`` (long) and ``v`` (array of whole numbers). Returns query_id, rank
    (from 1), id and score; ties go to the smaller id. Rows with a null id or vector take
    no part, and no query finds rows of its own id. A query finds all candidates if there
    are fewer than ``k``, and nothing in an empty table. Repeated ids are rows of their
    own. Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select(F.col("id").cast("long"), "v").filter("id is not null and v is not null")
                        for df in (vectors, queries))
    n_vectors, n_queries = vectors.count(), queries.count()
    if not n_vectors or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    some = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, n_vectors // (2 * PIVOT_SAMPLE)))) == 0)
    sample = some.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(PIVOT_SAMPLE).toArrow()
    if not sample.num_rows:
        sample = vectors.limit(PIVOT_SAMPLE).toArrow()
    pivots = pick_pivots(_matrix(pa.concat_arrays(sample.column("v").chunks)), PIVOTS)
    ship_package(spark)
    groups = -(-n_queries // QUERY_GROUP)
    parts = max(-(-n_vectors // PART), min(-(-n_vectors // BLOCK), -(-_TASKS // groups)))
    rows = _packed(vectors, parts, pivots, "pivot-table")
    asked = _packed(queries, groups, pivots, "query-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in (i for batch in batches for i in batch.column("id").to_pylist()):
            group, part = divmod(meeting, parts)
            own = list(_read_blocks(asked, group, len(pivots)))
            if own:
                dims = max(vectors.shape[1] for _, vectors, _, _ in own)
                own = [(ids, _fit(vectors, dims), *rest) for ids, vectors, *rest in own]
                best = BestMatches(*(np.concatenate(column) for column in zip(*own)), k)
                for block in _read_blocks(rows, part, len(pivots)):
                    best.see(*block)
                yield best.found()

    found = (spark.range(0, groups * parts, 1, groups * parts)
             .mapInArrow(run, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
