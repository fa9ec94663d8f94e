"""Repeated passages, fill-in-the-middle and token alignment against brute force on built rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hublake.llm import fill_in_middle, queries, repeated_passages, token_alignment
from hublake.llm.perfect_hash import PerfectHash
from hublake.llm.run_length_index import RunLengthIndex, sorted_suffixes

ODD_TEXTS = ["", None, "a  b", " a", "a ", "x▁y z", "<|endoftext|> <s> <unk> <0x41>", "　 a\n b", "  ",
             "é \x1c b\t c", "don't  's 12345 日本語 🙂", "a\n\n  b   c \n d", "ａ ﬁ \xa0 \xa0x", "x" * 5000,
             "\r\n a \x00 b", "a <P> mark", "<S", "<M>"]


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _sorted(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with shared passages, repeated rows and ids, null ids and odd texts."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(60)]

    def text(most: int) -> str:
        return " ".join(pick.choice(words) for _ in range(pick.randint(0, most)))

    passages = [text(40) for _ in range(12)]
    rows = [(i % 90, " ".join(pick.choice(passages) if pick.random() < .5 else text(30) for _ in range(4)))
            for i in range(150)]
    rows += [(None, passages[0]), (None, passages[1] + "x"), (95, "ab" * 500), (96, "ba" * 300), (94, "a" * 50)]
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + rows[20:30]
    return rows


def _frame(spark, rows, parts: int = 4):
    """The rows with extra columns whose names the operators use themselves."""
    extra = [(d, t, 1, "x", b"y") for d, t in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, block long, row string, content binary").repartition(parts)


def _without_repeats(rows, length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    coded = [(-1 << 70 if d is None else d, (t or "").encode()) for d, t in rows]
    for d, b in coded:
        for i in range(len(b) - length + 1):
            first[b[i:i + length]] = min(first.get(b[i:i + length], d), d)
    out = []
    for (doc_id, _), (d, b) in zip(rows, coded):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(b) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(b) else 0)]
        out.append((doc_id, len(b), list(zip(edges[::2], edges[1::2])), bytes(x for x, g in zip(b, gone) if not g)))
    return _sorted(out)


@pytest.mark.parametrize(("length", "crowded"), [(50, 20_000), (50, 3), (32, 20_000)])
def test_repeats_are_removed_byte_by_byte(spark, documents, length, crowded):
    found = repeated_passages.remove_repeats(_frame(spark, documents), length, crowded).collect()
    got = _sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found)
    assert got == _without_repeats(documents, length)


def test_repeats_across_many_small_indexes(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHORS_PER_TASK", 500)
    monkeypatch.setattr(repeated_passages, "BYTES_PER_INDEX", 2000)
    found = repeated_passages.remove_repeats(_frame(spark, documents, 9)).collect()
    assert _sorted((r.doc_id, bytes(r.kept)) for r in found) == _sorted(
        (d, kept) for d, _, _, kept in _without_repeats(documents, 50))


def test_a_task_deals_its_anchors_among_indexes(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "INDEXES", 7)
    found = repeated_passages.remove_repeats(_frame(spark, documents)).collect()
    assert _sorted((r.doc_id, bytes(r.kept)) for r in found) == _sorted(
        (d, kept) for d, _, _, kept in _without_repeats(documents, 50))


def test_short_strings_are_refused(spark):
    with pytest.raises(ValueError):
        repeated_passages.remove_repeats(_frame(spark, [(1, "a")]), 31)


def test_run_length_index_finds_the_smallest_holder():
    for seed in range(150):
        pick = random.Random(seed)
        letters, length = b"ab\x00\xff"[:pick.randint(1, 4)], pick.randint(1, 5)
        strings = sorted({bytes(pick.choices(letters, k=pick.randint(1, 14))) for _ in range(pick.randint(1, 12))})
        owner = np.array([pick.randint(0, 5) for _ in strings])
        index = RunLengthIndex(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings]))
        text = index.text.tolist()
        assert sorted_suffixes(index.text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        held = index.smallest_holder(owner, length)
        for start, s in zip(index.starts, strings):
            for i in range(len(s) - length + 1):
                assert held[start + i] == min(o for o, t in zip(owner, strings) if s[i:i + length] in t)


def _rearranged(doc_id, text) -> tuple:
    text = text or ""
    n, digits = len(text), _sha(f"1:{'' if doc_id is None else doc_id}".encode())
    one, other, plain, order = (int(digits[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((one % (n + 1), other % (n + 1)))
    if order % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("piece", [1, 7, 4096])
def test_middles_move_and_come_back(spark, documents, monkeypatch, piece):
    monkeypatch.setattr(fill_in_middle, "PIECE", piece)
    rows = [(d, (t or "")[:300] if piece == 1 else t) for d, t in documents]
    pieces = fill_in_middle.rearranged_pieces(_frame(spark, rows))
    want = [_rearranged(*r) for r in rows]
    assert _sorted(fill_in_middle.rearranged_texts(pieces).collect()) == _sorted(want)
    assert _sorted(fill_in_middle.digests(pieces).collect()) == _sorted(
        (*w[:5], _sha(w[5].encode()), _sha((t or "").encode())) for w, (_, t) in zip(want, rows))


def _token_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _aligned(rows) -> list[tuple]:
    first, second = _token_files()
    a_tokens, b_tokens = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_tokens.encode_special_tokens = True
    a_bytes, b_bytes = token_alignment.byte_level_tokens(a_tokens), token_alignment.piece_tokens(b_tokens)

    def groups(text):
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        if not text or not (b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode()):
            return []
        ends = {e: j for j, e in enumerate(np.cumsum([len(b_bytes[i]) for i in b]).tolist())}
        out, i0, j0 = [], 0, 0
        for i, e in enumerate(np.cumsum([len(a_bytes[i]) for i in a]).tolist()):
            if e in ends:
                out.append((a[i0:i + 1], b[j0:ends[e] + 1]))
                i0, j0 = i + 1, ends[e] + 1
        return out

    found = [groups(t) for _, t in rows]
    count = Counter((a[-1], b[-1]) for g in found for a, b in g)
    best: dict[int, int] = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for (doc_id, _), g in zip(rows, found):
        links = [(a[-1], b[-1]) for a, b in g]
        out.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links),
                    sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links),
                    ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)))
    return _sorted(out)


@pytest.mark.parametrize("pairs_per_table", [7, 2_000_000])
def test_tokens_align_and_count_as_by_hand(spark, documents, monkeypatch, pairs_per_table):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_TABLE", pairs_per_table)
    assert _sorted(token_alignment.align_documents(_frame(spark, documents), *_token_files()).collect()) == _aligned(documents)


def test_texts_are_read_and_aligned_once(spark, tmp_path):
    folder = str(tmp_path)

    def noted(batches):
        for batch in batches:
            with open(os.path.join(folder, str(uuid.uuid4())), "w") as f:
                f.write(str(batch.num_rows))
            yield batch

    docs = spark.range(40).selectExpr("id doc_id", "concat('made up ', id) text").mapInArrow(noted, "doc_id long, text string")
    assert token_alignment.align_documents(docs, *_token_files()).count() == 40
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == 40


def test_perfect_hash_numbers_keys_without_gaps():
    for n in (0, 1, 5, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n).astype(np.uint64))
        assert sorted(PerfectHash.of(keys).numbers(keys).tolist()) == list(range(len(keys)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeats(none).count() == 0
    assert fill_in_middle.digests(fill_in_middle.rearranged_pieces(none)).count() == 0
    assert token_alignment.align_documents(none, *_token_files()).count() == 0


def test_queries_derive_digests(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    left = queries.passages_removed(spark, odd).collect()
    assert len(left) == n and all((r.n_removed == 0) == (r.n_spans == 0) for r in left)
    assert all(r.output_sha256 == r.restored_sha256 for r in queries.middles_moved(spark, odd).collect()
               if r.form == "plain")
    assert all((r.n_a == 0) == (r.groups_sha256 == "") for r in queries.aligned_tokens(spark, odd).collect())
