"""Class-based bigram language model for scoring documents.

Words are sorted into classes so that the class of a word tells most about the class of
the next. A text's probability is the product, over its words, of the transition from the
previous word's class and of the word within its own class.

The exchange algorithm clusters the most frequent words one by one, and all others in
groups by their last two bytes. That gives the first classes. Then every other word of the
training text gets the class that fits the classes of its own neighbours best. Only words
that never occur in training take the usual class of their ending. The numbers of classes
and of words that are clustered one by one grow with the vocabulary.

Words are known by 64-bit hashes. Texts are written once as word numbers, which all later
steps read. The more frequent words have a number and are looked up in the tasks' memory,
up to a fixed number of them; the others are joined in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublake.llm.staging import stage
from hublake.session import ship_package

# Least number of classes, and the words clustered one by one for that many; both grow together.
CLASSES = 32
CLUSTERED_WORDS = 767
CLUSTERED_ENDINGS = 256
ENDINGS = 1 << 16
# Words of one group when words are assigned to classes, on average.
GROUP_WORDS = 1024
# Word places that a task gathers before it counts them.
PLACES_AT_ONCE = 1 << 21
SWEEPS = 12
# Words whose counts every task holds.
KEPT_COUNTS = 200_000
# Distinct words that a task remembers between documents.
REMEMBERED = 400_000
# Stands for the end of a text; no word is empty.
END = b""
# Weight of the class's overall share in transition probabilities.
_BACKOFF = 5.0
# Weight of a class's size against the places of a word.
_PRIOR = 2.0


def held_out(doc_id: Column, folds: int = 5, fold: int = 1) -> Column:
    """True for documents of the fold that is kept out of training; null ids train."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _ending(word: bytes) -> int:
    return int.from_bytes(word[-2:], "big")


def word_counts(docs: DataFrame) -> DataFrame:
    """Hash, ending, count in training documents and count in all, for every word of ``docs``."""
    def rows(train: Counter, rest: Counter) -> pa.RecordBatch:
        found = list(train.keys() | rest.keys())
        return pa.RecordBatch.from_arrays([
            pa.array(map(_hash, found), pa.int64()), pa.array(map(_ending, found), pa.int32()),
            pa.array((train[w] for w in found), pa.int64()),
            pa.array((train[w] + rest[w] for w in found), pa.int64())], ["word", "ending", "n", "n_all"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, rest = Counter(), Counter()
        for batch in batches:
            for text, out in zip(batch.column("text"), batch.column("held_out").to_pylist()):
                (rest if out else train).update(_tokens(text.as_py()))
                if len(train) + len(rest) > 2 * REMEMBERED:
                    yield rows(train, rest)
                    train, rest = Counter(), Counter()
        yield rows(train, rest)

    counted = docs.select("text", "held_out").mapInArrow(run, "word long, ending int, n long, n_all long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"),
                                       F.sum("n_all").alias("n_all"))


def _most_frequent(words: DataFrame, limit: int) -> Column:
    """Picks at most ``limit`` words, all those above some count: few bins, not words, decide which."""
    level = F.floor(F.log2("n_all") * 8)
    total, lowest = 0, 1 << 20
    for b, n in sorted(words.groupBy(level.alias("bin")).count().collect(), reverse=True):
        total += n
        if total > limit:
            break
        lowest = b
    return level >= lowest


def _by_hash(words: DataFrame) -> dict[str, np.ndarray]:
    """Columns of a table of few words, in the order of their hashes."""
    table = words.toArrow().sort_by("word")
    return {c: table.column(c).to_numpy() for c in table.column_names}


def numbered_texts(docs: DataFrame, kept: np.ndarray) -> DataFrame:
    """Every text as ``tokens``, 32-bit numbers that end with that of the end.

    A word's number is its place in ``kept``, hashes in order. Other words have the
    complement of their ending there, and their hashes are in ``rare``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {digest: i for i, digest in enumerate(shared.value.tolist())}

        class Lexicon(dict):
            def __missing__(self, word: bytes) -> int:
                number = self[word] = place.get(_hash(word), ~_ending(word))
                return number

        lexicon = Lexicon()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                numbers, rare = [], []
                for text in part.column("text"):
                    tokens = _tokens(text.as_py())
                    now = np.fromiter(map(lexicon.__getitem__, tokens), "<i4", len(tokens))
                    numbers.append(now.tobytes())
                    rare.append([_hash(tokens[i]) for i in np.flatnonzero(now < 0)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(numbers, pa.binary()),
                     pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "held_out", "tokens", "rare"])
                if len(lexicon) > REMEMBERED:
                    lexicon.clear()

    numbered = docs.mapInArrow(run, "doc_id long, held_out boolean, tokens binary, rare array<long>")
    return stage(numbered.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def transitions(texts: DataFrame, kind: str, unit_of: np.ndarray, size: int) -> np.ndarray:
    """How often each unit follows each other one in ``texts``, a text's first word following an end.

    ``texts`` has one column of numbers of the type ``kind``, whose units are in ``unit_of``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(unit_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            # All texts end with the end, so the last one's also comes before the first word.
            now = shared.value[_joined(batch.column(0), kind)]
            np.add.at(total, np.roll(now, 1) * size + now, 1)
        for unit, row in enumerate(total.reshape(size, size)):
            if row.any():
                at = np.flatnonzero(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([unit], pa.int32()), pa.array([at.astype(np.int32)], pa.list_(pa.int32())),
                     pa.array([row[at]], pa.list_(pa.int64()))], ["unit", "next", "n"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        row = np.zeros(size, np.int64)
        for at, n in zip(rows.column("next"), rows.column("n")):
            row[at.values.to_numpy()] += n.values.to_numpy()
        return pa.table({"unit": pa.array([key[0].as_py()], pa.int32()), "row": pa.array([row], pa.list_(pa.int64()))})

    counted = texts.mapInArrow(run, "unit int, next array<int>, n array<long>")
    matrix = np.zeros((size, size))
    summed = counted.groupBy("unit").applyInArrow(add, "unit int, row array<long>").toArrow()
    for unit, row in zip(summed.column("unit").to_pylist(), summed.column("row")):
        matrix[unit] = row.values.to_numpy()
    return matrix


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every unit: each moves in turn to the class that makes the pairs most likely."""
    size = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    member = np.empty(size, np.int64)
    member[order] = np.arange(size) % classes
    one_hot = np.eye(classes)[member]
    after, before = pairs @ one_hot, pairs.T @ one_hot  # unit's neighbours by class
    joint = one_hot.T @ after
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own, old = pairs[u, u], member[u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            diagonal = np.diag(joint)
            rows, columns = joint.sum(1), joint.sum(0)
            gain = (_xlogx(joint + right).sum(1) - _xlogx(joint).sum(1)
                    + _xlogx(joint + left[:, None]).sum(0) - _xlogx(joint).sum(0)
                    - _xlogx(diagonal + right) - _xlogx(diagonal + left) + _xlogx(diagonal)
                    + _xlogx(diagonal + right + left + own)
                    - _xlogx(rows + right.sum() + own) + _xlogx(rows)
                    - _xlogx(columns + left.sum() + own) + _xlogx(columns))
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moved += 1
                member[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return member


def _steps(joint: np.ndarray) -> np.ndarray:
    """Log10 of the transition probabilities between classes."""
    share = (joint.sum(0) + 0.5) / (joint.sum() + 0.5 * len(joint))
    return np.log10((joint + _BACKOFF * share) / (joint.sum(1, keepdims=True) + _BACKOFF))


def first_classes(texts: DataFrame, words: DataFrame, kept: dict[str, np.ndarray],
                  classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``kept`` of the words clustered one by one, the class of every number, and the class pairs."""
    digest, ending, n = kept["word"], kept["ending"], kept["n"]
    top = np.lexsort((digest, -n))[:CLUSTERED_WORDS * classes // CLASSES]
    # One row per ending.
    others = np.zeros(ENDINGS, np.int64)
    for e, count in words.groupBy("ending").agg(F.sum("n")).collect():
        others[e] = count
    np.subtract.at(others, ending[top], n[top])
    common = np.argsort(-others, kind="stable")[:CLUSTERED_ENDINGS]
    size = len(top) + len(common) + 1
    of_ending = np.full(ENDINGS, size - 1)
    of_ending[common] = len(top) + np.arange(len(common))
    of_kept = of_ending[ending]
    of_kept[top] = np.arange(len(top))
    unit_of = np.concatenate((of_kept, of_ending[::-1]))  # complements of endings count from the back
    pairs = transitions(texts.select("tokens"), "<i4", unit_of, size)
    member = exchange(pairs, classes)
    one_hot = np.eye(classes)[member]
    return top, member[unit_of], one_hot.T @ pairs @ one_hot


def assigned_words(texts: DataFrame, kept: np.ndarray, top: np.ndarray, class_of: np.ndarray,
                   joint: np.ndarray, groups: int) -> DataFrame:
    """``word`` and ``class`` for every word of ``texts``.

    The words at ``top`` keep their class. Each other one gets the class that makes the
    classes before and after all its places most likely.
    """
    classes = len(joint)
    shared = texts.sparkSession.sparkContext.broadcast((kept, class_of))
    order = np.argsort(kept[top])
    fixed, fixed_class = kept[top][order], class_of[top][order]
    step = _steps(joint)
    # Rows: classes before, then classes after.
    fit = np.concatenate((step - np.log10(joint.sum(0) + 0.5), step.T))
    # Rare words fit many classes by chance; the larger class is the safer guess.
    prior = _PRIOR * np.log10(joint.sum(0) + 0.5)

    def counted(tokens: np.ndarray, rare: np.ndarray) -> pa.RecordBatch:
        known, near = shared.value[0], shared.value[1][tokens]
        others, at = np.unique(rare, return_inverse=True)
        word = tokens.astype(np.int64)
        word[tokens < 0] = len(known) + at
        sides = np.concatenate((word * (2 * classes) + np.roll(near, 1),
                                word * (2 * classes) + classes + np.roll(near, -1)))
        found, n = np.unique(sides, return_counts=True)
        digest = np.concatenate((known, others))[found // (2 * classes)]
        group = digest % groups
        order = np.argsort(group, kind="stable")
        group, digest = group[order], digest[order]
        side, n = (found % (2 * classes))[order].astype("<i4"), n[order].astype("<i4")
        borders = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))).tolist()
        spans = list(zip(borders, borders[1:]))
        return pa.RecordBatch.from_arrays(
            [pa.array(group[borders[:-1]]), *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary())
                                              for x in (digest, side, n))], ["grp", "words", "sides", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, rare, places = [], [], 0
        for batch in batches:
            if batch.num_rows:
                tokens.append(_joined(batch.column("tokens"), "<i4"))
                rare.append(batch.column("rare").flatten().to_numpy())
                places += len(tokens[-1])
            if places > PLACES_AT_ONCE:
                yield counted(np.concatenate(tokens), np.concatenate(rare))
                tokens, rare, places = [], [], 0
        if places:
            yield counted(np.concatenate(tokens), np.concatenate(rare))

    def assign(rows: pa.Table) -> pa.Table:
        words, at = np.unique(_joined(rows.column("words"), "<i8"), return_inverse=True)
        near = np.bincount(at * (2 * classes) + _joined(rows.column("sides"), "<i4"),
                           _joined(rows.column("n"), "<i4"), len(words) * 2 * classes)
        best = np.argmax(near.reshape(-1, 2 * classes) @ fit + prior, axis=1)
        if len(fixed):
            there = np.minimum(np.searchsorted(fixed, words), len(fixed) - 1)
            best = np.where(fixed[there] == words, fixed_class[there], best)
        return pa.table({"word": words, "class": best.astype(np.int32)})

    return (texts.select("tokens", "rare").mapInArrow(run, "grp long, words binary, sides binary, n binary")
            .groupBy("grp").applyInArrow(assign, "word long, class int"))


def _with_classes(words: DataFrame, assigned: DataFrame) -> DataFrame:
    """``words`` with their class; those that never occur in training take the one most words of their ending have."""
    assigned = stage(words.join(assigned, "word", "left"), "assigned-words")
    usual = (assigned.filter("class is not null").groupBy("ending", "class").count()
             .groupBy("ending").agg(F.max_by("class", F.struct("count", "class")).alias("usual")))
    # One row per ending at most.
    return stage(assigned.join(F.broadcast(usual), "ending", "left").select(
        "word", "n", "n_all", F.coalesce("class", "usual", F.lit(0)).alias("class")), "word-classes")


def class_paths(texts: DataFrame, words: DataFrame, kept: dict[str, np.ndarray]) -> DataFrame:
    """``path``, the 16-bit classes of every text's words, with the sum of their log10 counts and how many are known."""
    shared = texts.sparkSession.sparkContext.broadcast((kept["class"].astype("<u2"), kept["n"]))
    rare = (texts.select("row", F.posexplode("rare").alias("at", "word")).join(words, "word")
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "class", "n"))).alias("found")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, count_of = (np.append(x, x.dtype.type(0)) for x in shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = [np.frombuffer(t, "<i4") for t in batch.column("tokens").to_pylist()]
            starts = np.cumsum([0, *map(len, tokens)])
            joined = np.concatenate(tokens)
            path, n = class_of[np.maximum(joined, -1)], count_of[np.maximum(joined, -1)]
            found = batch.column("found").flatten()
            path[joined < 0], n[joined < 0] = found.field("class").to_numpy(), found.field("n").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(starts)),
                 pa.array(np.add.reduceat((n > 0).astype(np.int64), starts[:-1])),
                 pa.array(np.add.reduceat(np.log10(n + 0.5), starts[:-1])),
                 pa.array([path[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())],
                ["doc_id", "held_out", "n_tokens", "n_known", "counts", "path"])

    return stage(texts.drop("rare").join(rare, "row", "left").select("doc_id", "held_out", "tokens", "found").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, path binary"), "class-paths")


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under the class model.

    Training leaves out the documents that ``held_out`` picks. Returns doc_id, held_out,
    n_tokens (words and the end), n_known (those that occur in training), train_tokens,
    base_score (each token by its smoothed share in training) and score. A null or empty
    text is an end alone. Repeated rows count and are scored each. Without any training
    text, every score is that of unseen words.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"),
                       held_out(F.col("doc_id")).alias("held_out"))
    words = stage(word_counts(docs), "word-counts")
    distinct = words.filter("n > 0").count()
    classes = max(CLASSES, round(distinct ** 0.3))
    frequent = _most_frequent(words, KEPT_COUNTS)
    kept = _by_hash(words.filter(frequent))
    texts = numbered_texts(docs, kept["word"])
    training = texts.filter(~F.col("held_out"))
    top, class_of, joint = first_classes(training, words, kept, classes)
    words = _with_classes(words, assigned_words(training, kept["word"], top, class_of, joint,
                                                distinct // GROUP_WORDS + 1))
    paths = class_paths(texts, words.select("word", "class", "n"), _by_hash(words.filter(frequent)))

    # One row per class.
    inside = np.zeros((2, classes))
    for c, n, different in words.groupBy("class").agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).collect():
        inside[:, c] = n, different
    joint = transitions(paths.filter(~F.col("held_out")).select("path"), "<u2", np.arange(classes), classes)
    cost = docs.sparkSession.sparkContext.broadcast(_steps(joint) - np.log10(inside[0] + 0.5 * (inside[1] + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                now = _joined(batch.column("path"), "<u2")
                starts = np.cumsum(batch.column("n_tokens").to_numpy()) - batch.column("n_tokens").to_numpy()
                score = np.add.reduceat(cost.value[np.roll(now, 1), now], starts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:5], pa.array(score + batch.column("counts").to_numpy())],
                    [*batch.schema.names[:5], "score"])

    n = int(inside[0].sum())
    per_token = float(np.log10(n + 0.5 * (distinct + 1)))
    return paths.mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, score double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * per_token).alias("base_score"), "score")
