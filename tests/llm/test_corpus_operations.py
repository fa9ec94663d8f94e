"""Corpus operations against brute force, on small tables that hold odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hublake.llm import (
    class_model, mixing, packing, quality, sharding, simhash, token_files, url_reputation,
    vector_search, warc)
from hublake.llm.components import connected_components
from hublake.llm.staging import stage
from hublake.session import local_path, scratch_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "river", "stone", "Bridge", "winter", "ÉTÉ", "market.", "road,", "light", "over"]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (3, 60, 80, 300, 5000)]
    near = prose[3].split(" ")
    near[150] = "changed"
    menu = prose[1] + "\n" + " | ".join(["Home", "News", "About"] * 60)
    return [*prose, *prose, " ".join(near), menu, "one two " * 90, "a\n\nb\na\n \x0b\ttail ", "", "  \n ", None, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 5 == 4 else f"s{i % 3}", None, "clash") for i, t in enumerate(_texts())]
    rows.append(rows[1])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")


def test_quality_statistics_and_verdict(docs):
    for row in quality.judge_documents(docs).collect():
        text, found = row.text or "", row.quality
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (found.n_dup_lines, found.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert found.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (found.base_failed and found.kept)


def test_failing_lines_go_and_mostly_junk_documents_are_rejected(spark):
    rng = random.Random(1)
    prose = " ".join("w" + str(rng.random())[2:8] for _ in range(120)) + "."
    bar = " | ".join(f"Item{i}" for i in range(30))
    made = spark.createDataFrame([(1, prose), (2, prose + "\n" + bar), (3, "Short line.\n" + bar * 9)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.keep_clean_documents(made).collect()} == {1: prose, 2: prose}


def _lines_left(text: str) -> list[str]:
    """The line rules again, word by word in plain Python."""
    lines, marks = text.split("\n"), "#*$%&!?<>~_^|"

    def doubled(word):
        return len(word) > 1 and word[-1] == word[-2] and word[-1] in marks

    def entry(line):
        line = line.strip(" \t\r\f\v")
        return line[:1].isupper() and line[-1:].isalnum() and len(line.split()) <= 3

    def bad(line):
        line_words = WORD.findall(line)
        decorated = sum(doubled(w) or (w[-1] in ".,;:" and doubled(w[:-1])) for w in line_words)
        only_marks = len(line.strip()) >= 3 and not set("".join(line_words)) - set(marks + "=+-·•")
        bars = sum(w in "|»·›•>" for w in line_words[1:-1])
        lower = line.lower()
        rest = lower
        for label in sorted((x for of in quality.LINK_LABELS.values() for x in of), key=len, reverse=True):
            rest = rest.replace(label, "")
        links = rest != lower and not any(c.isalnum() for c in rest)
        said = any(x in lower for of in quality.SITE_STATEMENTS.values() for x in of)
        return (decorated >= 2 and 2 * decorated >= len(line_words) or only_marks
                or bars >= 2 and line_words[0] != "|" and len(line_words) - bars <= 3 * (bars + 1)
                or len(line) <= 300 and (links or said))

    runs = [any(all(entry(x) for x in lines[s:s + 5]) and len(lines[s:s + 5]) == 5 for s in range(max(0, i - 4), i + 1))
            for i in range(len(lines))]
    return [line for line, menu in zip(lines, runs) if not menu and not bad(line)]


# Lines made up for the test: text that must stay, then what sites put around it.
GOOD_LINES = [
    "Who? What? When? Where?", "The R&D, P&L and M&A teams met.", "if (a < b && c > d) return;", "x = a && b || c && d",
    "The court found that the shop's privacy policy was too vague.", "| 2019 | 12 | 33 |", "**Note:** read this first",
    "}", "", "  ", "Really?!", "He owns 3 | 4 of it.", "Die Datenschutzerklärung fehlt im Vertrag."]
BAD_LINES = [
    "Home | News | About", "Start » Sport » Fußball", "SALE!! NOW!! HERE!!", "that*** this&&& for,***", "*** SALE ***",
    "-----", "* * *", "Privacy Policy | Terms of Use", "© 2024 Example. All rights reserved.", "Mentions légales",
    "Diese Website verwendet Cookies.", "Volver arriba"]


def test_each_line_rule_judges_like_plain_python(spark):
    rng = random.Random(11)
    menu = ["Home", "Latest news", "Über uns", "Sport", "Contact", "Jobs"]
    assert [x for line in GOOD_LINES for x in _lines_left(line)] == GOOD_LINES
    assert not any(_lines_left(line) for line in BAD_LINES)
    assert _lines_left("\n".join(menu)) == [] and _lines_left("\n".join(menu[:4])) == menu[:4]
    texts = GOOD_LINES + BAD_LINES + ["\n".join(menu), "\n".join(menu[:4]), "!" * 100_000 + "a", "* " * 50_000]
    texts += ["\n".join(rng.choice([rng.choice(GOOD_LINES), rng.choice(BAD_LINES), *menu * 2]) for _ in range(30)) for _ in range(200)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in quality.judge_documents(table).collect():
        assert row.quality.clean_text == "\n".join(_lines_left(row.text)), repr(row.text[:300])


def test_near_duplicates_are_all_pairs_within_the_bit_distance(spark, docs):
    rng = random.Random(2)
    marks = [rng.getrandbits(64) for _ in range(60)]
    for mark in marks[:40]:  # chains of fingerprints a few bits apart
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                mark ^= 1 << bit
            marks.append(mark)
    marks = np.unique(np.array(marks, dtype=np.uint64))
    parent = list(range(len(marks)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, mark in enumerate(marks):
        for j in np.flatnonzero(np.bitwise_count(marks ^ mark) <= 4):
            parent[root(i)] = root(int(j))
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fp long")
    part = {r.node: r.component for r in connected_components(simhash.links(table)).collect()}
    found = defaultdict(set)
    for i, m in enumerate(marks.view(np.int64).tolist()):
        found[root(i)].add(part.get(m, m))
    assert all(len(x) == 1 for x in found.values())
    assert len(set.union(*found.values())) == len(found)

    rows = simhash.near_duplicates(docs.select("doc_id", "text")).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count() and [group[i] for i in range(5, 10)] == [group[i] for i in range(5)]
    assert next(r.fp for r in rows if r.doc_id == 14) == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_different_texts_under_one_id_all_stay(spark):
    rng = random.Random(10)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(5))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, c), (None, d), (None, a), (3, e), (None, e)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (None, d), (3, e)])


def test_large_groups_link_into_one_component():
    marks = np.array([1 << b for b in range(64)] + [0], dtype=np.uint64)
    left, right = simhash._verified(np.zeros(65, np.int64), np.sort(marks), 4)
    assert len(left) == 64 and set(left.tolist()) | set(right.tolist()) == set(marks.tolist())


def test_mix_reaches_targets_and_uses_no_document_more_than_twice(spark):
    rng = random.Random(3)
    rows = [(i, i, rng.choice(["b", "a", "a", "a", None]), rng.choice([0, 5, 90, 400, 9000])) for i in range(400)]
    table = spark.createDataFrame(rows, "row long, doc_id long, source string, size long")
    found = mixing.mix(table, (5, 2, 1), 1.5).collect()
    assert len(found) == 400 and all(0 <= r.taken <= 2 * r["size"] for r in found)
    for source in ("a", "b", None):
        of = [r for r in found if r.source == source]
        assert of[0].source_size == sum(r["size"] for r in of)
        assert abs(sum(r.taken for r in of) - of[0].target) <= 0.01 * of[0].target + 3 * mixing.BLOCK_WORDS
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r[3] for r in rows))


def test_mixed_documents_keep_columns_and_whole_words(docs):
    found = mixing.mixed_documents(docs, (5, 2, 1), 1.5)
    assert found.columns == docs.columns
    source = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    for row in found.collect():
        words = WORD.findall(row.text)
        assert words and words == source[row.doc_id][:len(words)]


def test_any_stretch_of_the_mix_is_close_to_the_weights(spark):
    rows = [(i, f"{i} " * 40, "abc"[i % 3]) for i in range(3000)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2, 1), 1.0)
    order = [r.source for r in mixed.collect()]
    whole = Counter(order)
    for start in range(0, len(order) - 300, 300):
        part = Counter(order[start:start + 300])
        assert all(abs(part[s] / 300 - whole[s] / len(order)) < 0.03 for s in "abc")


def test_shards_hold_near_equal_bytes_and_gapless_places(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 3000), i % 7) for i in range(3000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "key long, size long, check long"), 8).collect()
    load, places = Counter(), defaultdict(list)
    for r in found:
        load[r.shard] += r["size"]
        places[r.shard].append(r.place)
    assert max(load.values()) - min(load.values()) < 0.01 * max(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_stored_map_is_edited_when_the_table_grows(spark):
    rng = random.Random(12)
    rows = [(i, rng.randint(1, 3000), i) for i in range(6000)]
    grown = rows + [(i, rng.randint(1, 3000), i) for i in range(6000, 7000)]
    maps = scratch_folder(spark, "maps-test")
    schema = "key long, size long, check long"

    def shards_of(of, shards):
        found = sharding.assign_shards(spark.createDataFrame(of, schema), shards, maps=maps).collect()
        load = Counter()
        for r in found:
            load[r.shard] += r["size"]
        assert len(found) == len(of) and max(load.values()) <= 1.011 * sum(load.values()) / shards
        return {r.key: r.shard for r in found}

    first = shards_of(rows, 8)
    assert shards_of(rows, 8) == first and sharding.stored_map(spark, maps)[0] == 1
    second = shards_of(grown, 8)
    assert sharding.stored_map(spark, maps)[0] == 2
    assert sum(first[k] != second[k] for k in first) < 0.05 * len(first)
    third = shards_of(grown, 9)
    assert sharding.stored_map(spark, maps)[0] == 3
    assert sum(second[k] != third[k] for k in second) < 1.3 / 9 * len(second)


def test_rebalancing_moves_few_slots():
    sizes = {s: 10 + s % 5 for s in range(800)}
    old = sharding.balanced_map(sizes, 7, 800)
    new = sharding.rebalanced_map(old, sizes, 8)
    load = Counter()
    for slot, shard in new.items():
        load[shard] += sizes[slot]
    assert max(load.values()) <= 1.02 * sum(load.values()) / 8
    assert sum(old[s] != new[s] for s in old) < 800 / 8 * 1.3


def test_packing_places_every_word_once(docs, spark):
    sizes = spark.createDataFrame([(i, n) for i, n in enumerate([0, None, 1, 512, 513, 4096, 4097, 20000] * 40)],
                                  "doc_id long, size long")
    rows = packing.pack_documents(sizes).collect()
    spans, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        spans[r.doc_id].append((r.first_word, r.first_word + r.n_words))
        filled[r.sequence_id, r.length].append((r.position, r.position + r.n_words))
    for doc_id, size in sizes.collect():
        ordered = sorted(spans[doc_id])
        assert ordered[0][0] == 0 and ordered[-1][1] == (size or 0)
        assert all(a[1] == b[0] for a, b in zip(ordered, ordered[1:]))
    for (_, length), parts in filled.items():
        parts.sort()
        assert parts[-1][1] <= length and all(a[1] <= b[0] for a, b in zip(parts, parts[1:]))
        assert length == min(x for x in packing.LENGTHS if x >= parts[-1][1])


def test_packed_texts_give_every_row_its_own_text_again(docs):
    lengths = (64, 512)
    found = packing.pack_texts(docs.select("doc_id", "text"), lengths).collect()
    texts, filled = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.n_words == len(WORD.findall(r.text)) <= r.length
        texts[r.row, r.doc_id].append((r.first_word, r.text))
        filled[r.sequence_id, r.length].append((r.position, r.position + r.n_words))
    joined = Counter((doc_id, "".join(t for _, t in sorted(parts))) for (_, doc_id), parts in texts.items())
    assert joined == Counter((r.doc_id, r.text or "") for r in docs.collect())
    for (_, length), parts in filled.items():
        parts.sort()
        assert parts[-1][1] <= length and all(a[1] <= b[0] for a, b in zip(parts, parts[1:]))


def test_token_files_round_trip(docs, spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    folder, manifest = token_files.write_token_files(docs, tokenizer_file, 2)
    expected, start = [], 0
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, folder, manifest).collect())) == expected
    assert token_files.read_token_files(spark, *token_files.write_token_files(docs.limit(0), tokenizer_file, 2)).count() == 0


def test_chunks_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.ChunkEncoder(f.read())
    rng = random.Random(6)
    pieces = [" ", " ", "  ", "\n", "\t", "a", "B1", "'s", "!", "é", "日本", "\x1c", "\x85", "<|endoftext|>", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == whole, repr(text)


def test_archives_round_trip(spark):
    long, short = "<p>é</p>" * 200, "<p>x</p>"
    rows = [(1, "http://a/\r\nX: y", long), (5, None, long), (3, "http://b/", long), (4, "u", short), (6, "u", short),
            (7, "u", None), (8, "u", ""), (8, "u", "")]
    folder, index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = sorted(warc.read_records(folder, index).collect(), key=lambda r: (r.page_id, r.record_type))
    for row, (page_id, _, html) in zip(found, sorted(rows, key=lambda r: r[0])):
        payload = (html or "").encode()
        revisit = html == long and page_id != 5
        assert (row.page_id, row.payload_bytes, row.payload_digest) == (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_reading_tasks_follow_the_bytes_of_the_archives(spark, monkeypatch):
    pages = spark.createDataFrame([(i, None, f"{i} " * 500) for i in range(200)], "page_id long, url string, html string")
    folder, index = warc.write_archives(pages)
    size = sum(r.length for r in index.collect())
    monkeypatch.setattr(warc, "TASK_BYTES", size // 5)
    found = warc.read_records(folder, index)
    assert found.rdd.getNumPartitions() >= 5
    assert {r.page_id: r.payload.decode() for r in found.collect()} == {r.page_id: r.html for r in pages.collect()}


def test_common_variants_are_those_counted_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 50)
    keyed = spark.range(2000).selectExpr("id as fp", "if(id % 10 < 3, id % 3, id) as key")
    found = simhash._common_variants(keyed, 2000)
    assert sorted(map(tuple, found.collect())) == sorted(
        map(tuple, keyed.groupBy("key").count().filter("count > 50").collect())) != []


def test_top_k_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, [rng.randint(-99, 99) for _ in range(8)]) for i in range(600)]
    rows += [(i, [50] * 8) for i in range(600, 700)] + [(700, None), (701, []), (702, [1, 2])]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    found = vector_search.top_k(table, table.filter("id % 50 = 0"), 5).collect()
    expected = []
    for i, v in rows:
        if i % 50 == 0 and v is not None:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i and w is not None)[:5]
            expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k(table.limit(0), table, 5).count() == 0


def test_top_k_copies_no_vectors_for_groups_of_queries(spark, monkeypatch):
    for name, value in (("BLOCK", 16), ("PART", 150), ("QUERY_GROUP", 20), ("_TASKS", 1), ("_QUERIES_AT_ONCE", 7)):
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(8)
    rows = [(i, [rng.randint(-99, 99) << (20 * (i % 97 == 0)) for _ in range(4)]) for i in range(500)]
    rows += [(i, [70, -70, 70]) for i in range(500, 600)] + rows[:60]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    found = vector_search.top_k(table, table.filter("id % 10 = 0").distinct(), 3)
    assert "Join" not in found._jdf.queryExecution().toString()
    expected = []
    for i, v in dict(rows).items():
        if i % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i)[:3]
            expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_url_rules_come_first_and_bad_hosts_are_blocked(spark):
    pages = spark.createDataFrame(
        [(1, "http://Good.Example.org/x?y"), (2, "https://bad.example.net/en/1"), (3, "https://ok.example.net#z"),
         (4, None), (5, "no scheme"), (6, "http://a.example.org/es/1"), (7, "http://notorg/")], "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.example.net/", 1)] * 60 + [("http://ok.example.net/", 0)] * 60
                                     + [("http://ok.example.net/", None)], "url string, bad int")
    rules = [url_reputation.Rule("allow", "org", "/"), url_reputation.Rule("block", "example.org", "/es/")]
    found = {r.page_id: tuple(r)[1:] for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found == {
        1: ("good.example.org", "/x", "org/", "allow"), 2: ("bad.example.net", "/en/1", None, "block"),
        3: ("ok.example.net", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("a.example.org", "/es/1", "example.org/es/", "block"), 7: ("notorg", "/", None, "allow")}


def test_class_model_beats_word_shares_on_held_out_text(spark, monkeypatch):
    rng = random.Random(8)
    tongues = [[f"{p}{i}{e}" for i in range(300)] for p, e in (("k", "um"), ("z", "ir"))]
    rows = [(i, " ".join(rng.choices(rng.choice(tongues), k=80))) for i in range(300)] + [(300, None), (301, "New WORDS here")]
    monkeypatch.setattr(class_model, "KEPT_COUNTS", 100)
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 50)
    found = class_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, distinct = sum(counts.values()), len(counts)
    for r in found:
        share = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(share) and r.train_tokens == n
    out = [r for r in found if r.held_out]
    assert sum(r.score for r in out) > 0.95 * sum(r.base_score for r in out)


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    sized = none.selectExpr("doc_id row", "doc_id", "source", "n_chars size")
    pages = none.selectExpr("doc_id page_id", "text url", "text html")
    results = [
        quality.judge_documents(none), quality.keep_clean_documents(none), simhash.keep_one_of_each(none),
        mixing.mix(sized, (5, 2, 1), 1.5), mixing.mixed_documents(none, (5, 2, 1), 1.5), packing.pack_documents(sized),
        packing.pack_texts(none),
        sharding.assign_shards(none.selectExpr("doc_id key", "n_chars size", "n_chars check"), 8),
        warc.write_archives(pages)[1], class_model.score_documents(none),
        url_reputation.judge_urls(pages, pages.selectExpr("url", "cast(page_id as int) bad"), [])]
    assert [r.count() for r in results] == [0] * len(results)


def test_rarer_words_are_classed_by_their_neighbours(spark, monkeypatch):
    rng = random.Random(9)
    # Two common made-up words of either kind come before a rarer one of the same kind; endings say nothing.
    common = [[f"{k}{i}en" for i in range(20)] for k in "fg"]
    rarer = [[f"{k}{i}{e}" for i in range(200) for e in ("um", "ir")] for k in "kz"]
    rows = [(i, " ".join(f"{' '.join(rng.choices(common[k], k=2))} {rng.choice(rarer[k])}"
                         for k in rng.choices((0, 1), k=40))) for i in range(400)]
    monkeypatch.setattr(class_model, "KEPT_COUNTS", 300)
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 41)
    found = class_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    out = [r for r in found if r.held_out]
    # Of three words the first has 40 choices, the others 20 and 400 of their kind; whether a second or a
    # rarer word follows a common one is open. Not knowing the rarer words' kind would cost 0.1 a word.
    best = -(math.log10(40 * 20 * 400) + 2 * math.log10(2)) / 3
    assert sum(r.score for r in out) / sum(r.n_tokens for r in out) > best - 0.05


def test_registered_domains_by_table_and_by_rule(spark):
    names = ["www.tax.gov.uk", "a.b.shop.com.sg", "blog.example.org", "gov.uk", "localhost", "", "me.pages.host.io", "host.io"]
    hosts = spark.createDataFrame([(n,) for n in names], "host string")
    table = spark.createDataFrame([("gov.uk",), ("uk",), ("pages.host.io",), ("IO",), ("IO",), (None,), ("",)], "suffix string")
    by_rule = {r.host: (r.domain, r.suffix) for r in url_reputation.with_domain(hosts).collect()}
    by_table = {r.host: (r.domain, r.suffix) for r in url_reputation.with_domain(hosts, table).collect()}
    assert by_rule == {
        "www.tax.gov.uk": ("tax.gov.uk", "gov.uk"), "a.b.shop.com.sg": ("shop.com.sg", "com.sg"),
        "blog.example.org": ("example.org", "org"), "gov.uk": ("gov.uk", "gov.uk"), "localhost": ("localhost", "localhost"),
        "": ("", ""), "me.pages.host.io": ("host.io", "io"), "host.io": ("host.io", "io")}
    assert by_table == by_rule | {
        "a.b.shop.com.sg": ("com.sg", "sg"), "me.pages.host.io": ("me.pages.host.io", "pages.host.io")}
    none = table.filter("suffix = 'no such'")
    assert {r.domain for r in url_reputation.with_domain(hosts, none).collect()} >= {"gov.uk", "com.sg"}


def test_stars_and_chains_become_components(spark):
    star = [(0, i) for i in range(1, 3000)]
    chain = [(10_000 + i, 10_001 + i) for i in range(60)]
    links = spark.createDataFrame([*star, *chain, (5, 5), (7, 0)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(3000)} | {10_000 + i: 10_000 for i in range(61)}


def test_staged_texts_take_less_disk_than_by_default(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=500))) for i in range(400)], "doc_id long, text string")
    docs.coalesce(1).write.parquet(str(tmp_path / "default"))
    staged = stage(docs.coalesce(1), "texts")
    size = sum(os.path.getsize(local_path(f)) for f in staged.inputFiles())
    assert size < 0.8 * sum(f.stat().st_size for f in (tmp_path / "default").glob("*.parquet"))
    assert sorted(staged.collect()) == sorted(docs.collect())
