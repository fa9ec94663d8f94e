"""Best-fit packing of documents into sequences of several permitted lengths.

Longest pieces first, each goes into the open sequence that it fills best. If it
fits in none, a sequence of the length with the least expected cost per word is
opened, given what is left to fill it with. At the end every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.llm.staging import stage
from hublake.session import ship_package

LENGTHS = (512, 1024, 2048, 4096)
# Pieces that one task packs together.
CELL_PIECES = 4096
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Length at which attention costs as much as all the rest of a layer.
ATTENTION_LENGTH = 8192


def cost(length: int) -> float:
    """Relative cost of training on one sequence: linear, plus attention's square."""
    return length * (1 + length / ATTENTION_LENGTH)


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of every piece, and the final length of every sequence.

    ``sizes`` descend and are at most the longest length.
    """
    rising = sizes[::-1]
    volume = [0, *accumulate(rising)]
    open_rooms: dict[int, list[int]] = {}
    room_bits = 0  # bit r is set while some sequence has room for exactly r words
    used: list[int] = []
    opened: list[int] = []
    places, offsets = [], []
    for i, size in enumerate(sizes):
        fitting = room_bits >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_rooms[room].pop()
            if not open_rooms[room]:
                room_bits ^= 1 << room
        else:
            def expected(length: int, size: int = size, left: int = len(sizes) - i - 1) -> float:
                filler = volume[min(bisect_right(rising, length - size), left)]
                return cost(length) / max(1, size + min(length - size, filler))

            room = min((x for x in lengths if x >= size), key=lambda x: (expected(x), x))
            number = len(used)
            used.append(0)
            opened.append(room)
        places.append(number)
        offsets.append(used[number])
        used[number] += size
        room -= size
        open_rooms.setdefault(room, []).append(number)
        room_bits |= 1 << room
    return places, offsets, [min(x for x in lengths if x >= u) for u in used]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every row of ``docs`` (doc_id, size in words) in sequences.

    Returns one row per piece: doc_id, ``row`` (a number of its own for each row of
    ``docs``), ``first_word`` and ``n_words`` (the piece's span in the document), ``sequence_id``, ``length`` (permitted length of the
    sequence) and ``position`` (the piece's offset in it). Documents longer than the
    longest permitted length are cut into pieces of that length and a rest. Documents
    without words, or with a null size, get one piece of no words. Repeated rows are
    packed each.

    Pieces are dealt evenly to cells of about ``CELL_PIECES``, which tasks pack
    independently.
    """
    longest = max(lengths)
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    pieces = stage(
        docs.select("doc_id", size.alias("size"), F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "row", "size", F.explode(F.sequence(
            F.lit(0), F.greatest(F.ceil(F.col("size") / longest) - 1, F.lit(0)))).alias("piece"))
        .select("doc_id", "row", (F.col("piece") * longest).alias("first_word"),
                F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).alias("n_words")), "pieces")
    return _packed(pieces, lengths)


def _packed(pieces: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Deal stored ``pieces`` (doc_id, row, first_word, n_words) to cells and pack each."""
    lengths = tuple(sorted(lengths))
    cells = max(1, -(-pieces.count() // CELL_PIECES))

    def run(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["n_words", "doc_id", "row", "first_word"], ascending=[False, True, True, True])
        places, offsets, final = pack(cell["n_words"].tolist(), lengths)
        return pd.DataFrame({
            "doc_id": cell["doc_id"].astype("Int64"), "row": cell["row"], "first_word": cell["first_word"],
            "n_words": cell["n_words"], "sequence_id": [key[0] * (CELL_PIECES << 8) + p for p in places],
            "length": [final[p] for p in places], "position": offsets})

    ship_package(pieces.sparkSession)
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("row", "first_word"), F.lit(cells)))
    return dealt.groupBy("cell").applyInPandas(
        run, "doc_id long, row long, first_word long, n_words long, sequence_id long, length int, position int")


def cut_text(text: str | None, longest: int) -> Iterator[tuple[int, int, str]]:
    """First word, number of words and text of each piece; joined, the pieces give the text again."""
    text = text or ""
    start = first = n = 0
    for match in _WORD.finditer(text):
        if n == longest:
            yield first, n, text[start:match.start()]
            start, first, n = match.start(), first + n, 0
        n += 1
    yield first, n, text[start:]


def pack_texts(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Training sequences with their text: ``pack_documents`` for rows of doc_id and text.

    Each piece also has its ``text``, white space included. The pieces of a sequence, by
    ``position``, are what a trainer reads. A null text is empty. Texts are cut and written
    once, packed by their sizes, and then joined with their places, so no task holds a
    document more than once or a sequence's neighbours.
    """
    longest = max(lengths)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = [(row, *piece) for row, text in zip(batch["row"], batch["text"]) for piece in cut_text(text, longest)]
            cut_up = pd.DataFrame(pieces, columns=["row", "first_word", "n_words", "text"])
            yield cut_up.merge(batch[["row", "doc_id"]].astype("Int64"), on="row")

    ship_package(docs.sparkSession)
    texts = stage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInPandas(
        cut, "doc_id long, row long, first_word long, n_words long, text string"), "piece-texts")
    placed = _packed(texts.drop("text"), lengths)
    return placed.join(texts.select("row", "first_word", "text"), ["row", "first_word"]).select(*placed.columns, "text")
