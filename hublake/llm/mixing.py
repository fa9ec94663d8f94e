"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, form a stream of words that is cut
into blocks of equal length. Multiples of the golden ratio, modulo one, fall
evenly on the unit interval; the cumulative weights say which source each point
takes its next block from. So every stretch of the mix, not only its whole, is
close to the target weights, and the schedule needs no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublake.llm.staging import stage, with_running_total
from hublake.llm.text import word_count, words

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 64
# Parts into which a source's stream, and a stretch of the schedule, is cut for sorting.
STREAM_PARTS = 4096
SLOTS_PER_PART = 1 << 14
# A document is used at most this often.
MAX_EPOCHS = 2


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...], share: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by code point, null last, take the weights in turn and divide ``share``
    times all words by them. None gives more than ``MAX_EPOCHS`` times its size;
    what is above is divided again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > MAX_EPOCHS * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(MAX_EPOCHS * sizes[s]) if full else weight[s] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _point(slot: Column) -> Column:
    """Golden-ratio point of a slot; the slot is split so that large ones keep their precision."""
    step = 1 << 20
    high = F.floor(slot / step)
    return (high * ((GOLDEN * step) % 1) % 1 + (slot % step) * GOLDEN) % 1


def schedule(spark, targets: list[float], block_words: int) -> DataFrame:
    """The mix in order: slot, source_no and the source's own ``block`` number."""
    total = sum(targets)
    slots = round(total / block_words)
    edges, run = [], 0.0
    for t in targets:
        run += t / total if total else 0
        edges.append(run)
    bounds = F.array(*[F.lit(e) for e in edges[:-1]]) if len(edges) > 1 else F.array().cast("array<double>")
    drawn = spark.range(slots).select(
        F.col("id").alias("slot"), _point(F.col("id") + F.lit(1)).alias("point"),
        F.floor(F.col("id") / SLOTS_PER_PART).alias("part"))
    drawn = drawn.select("slot", "part", F.size(F.filter(bounds, lambda e: e <= F.col("point"))).alias("source_no"))
    return with_running_total(drawn, "source_no", "part", ["slot"], F.lit(1), "block").drop("part")


def mix(docs: DataFrame, weights: tuple[int, ...], share: float, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    ``docs`` needs ``doc_id``, ``source``, ``size`` (words) and ``row``, a number of
    its own for each row. Added are ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted), ``taken_first`` and ``taken_again`` (words taken in the first and the
    second pass over the source, counted from the document's start), and ``slot_first``
    and ``slot_again``: the schedule's slots at which either pass reaches the document,
    null if it doesn't. Ordered by slot, the documents follow the schedule.

    A null source is a source of its own. Documents without words take part with
    nothing. Repeated rows are documents of their own. The order within a source
    depends on hashes of doc_id and size only, so reruns agree.
    """
    spark = docs.sparkSession
    staged = stage(docs.select("row", "doc_id", "source", "size"), "mix-sizes")
    # One row per source reaches the driver.
    sizes = {r["source"]: r["n"] or 0 for r in
             staged.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = target_sizes(sizes, weights, share)
    sources = spark.createDataFrame(
        [(i, s, sizes[s], targets[s]) for i, s in enumerate(order)],
        "source_no int, _source string, source_size long, target double")
    known = (staged.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_hash", F.xxhash64("doc_id", "size"))
             .withColumn("_part", F.pmod("_hash", F.lit(STREAM_PARTS))))
    streamed = stage(with_running_total(known, "source_no", "_part", ["_hash", "doc_id", "row"],
                                        F.col("size"), "_start"), "mix-stream")

    # Each pass over a document is cut at block borders into pieces.
    begin = F.col("_start") + F.col("epoch") * F.col("source_size")
    pieces = (streamed.filter("size > 0")
              .select("row", "source_no", "size", "source_size", "_start",
                      F.explode(F.array(*[F.lit(e) for e in range(MAX_EPOCHS)])).alias("epoch"))
              .select("row", "source_no", "epoch", begin.alias("begin"), (begin + F.col("size")).alias("end"))
              .select("*", F.explode(F.sequence(
                  F.floor(F.col("begin") / block_words),
                  F.floor((F.col("end") - 1) / block_words))).alias("block"))
              .select("row", "source_no", "epoch", "block",
                      (F.least("end", (F.col("block") + 1) * block_words)
                       - F.greatest("begin", F.col("block") * block_words)).alias("words")))
    taken = (pieces.join(schedule(spark, [targets[s] for s in order], block_words), ["source_no", "block"])
             .groupBy("row").agg(
                 F.sum("words").alias("taken"),
                 F.sum(F.when(F.col("epoch") == 0, F.col("words")).otherwise(0)).alias("taken_first"),
                 F.sum(F.when(F.col("epoch") > 0, F.col("words")).otherwise(0)).alias("taken_again"),
                 F.min(F.when(F.col("epoch") == 0, F.col("slot"))).alias("slot_first"),
                 F.min(F.when(F.col("epoch") > 0, F.col("slot"))).alias("slot_again")))
    none = {"taken": 0, "taken_first": 0, "taken_again": 0}
    return (streamed.join(taken, "row", "left").fillna(none)
            .drop("_hash", "_part", "_start", "source_no"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...], share: float,
                    block_words: int = BLOCK_WORDS, in_order: bool = True) -> DataFrame:
    """The mix itself: ``docs`` (doc_id, text, source) with documents repeated, cut or left out.

    Columns stay as they are. A document appears once for each pass that takes
    words of it. Where a source's last block ends inside a document, its text ends
    there too, with single spaces between words, and ``n_chars``, where present,
    follows. Documents without words have nothing to give and are left out.

    Rows come in the order of the schedule, so any stretch of them, too, is close to the
    target weights, up to the length of a document of each source. Sorting moves every text
    once more; without ``in_order`` that is saved, for readers that deal the rows anew.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    numbered = stage(docs.select(own, F.monotonically_increasing_id().alias("row")), "mix-documents")
    sized = numbered.select("row", "doc.doc_id", "doc.source", word_count(F.col("doc.text")).alias("size"))
    passes = (mix(sized, weights, share, block_words)
              .select("row", "size", F.inline(F.array(
                  F.struct(F.col("taken_first").alias("take"), F.col("slot_first").alias("slot")),
                  F.struct(F.col("taken_again").alias("take"), F.col("slot_again").alias("slot")))))
              .filter("take > 0"))
    used = numbered.join(passes, "row")
    if in_order:
        used = used.orderBy("slot", "row")
    cut = F.col("take") < F.col("size")
    text = F.when(cut, F.array_join(F.slice(words(F.col("doc.text")), F.lit(1), F.col("take").cast("int")), " "))
    out = used.select("doc.*", text.alias("_cut")).withColumn("text", F.coalesce("_cut", "text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_cut").isNotNull(), F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*[f"`{c}`" for c in docs.columns])
