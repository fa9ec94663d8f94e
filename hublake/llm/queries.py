"""One function of ``(spark, folder)`` per corpus operation, with production parameters.

``folder`` holds the corpus tables as Parquet: ``documents`` (doc_id, text,
lang, source, n_chars), ``embeddings`` (vec_id, embedding), ``pages`` (page_id,
url, html) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublake.llm import (
    class_model, fill_in_middle, mixing, packing, quality, sharding, simhash, vector_search, warc)
from hublake.llm.repeated_passages import remove_repeats
from hublake.llm.text import word_count
from hublake.llm.token_alignment import align_documents
from hublake.llm.token_files import read_token_files, write_token_files
from hublake.llm.url_reputation import Rule, judge_urls
from hublake.sources.tables import read_table

URL_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the line-first verdict of every document."""
    judged = quality.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
        "quality.n_dup_lines", "quality.n_repeat_words", "quality.base_failed", "quality.kept",
        "quality.lost_chars")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus, weighted by source, takes of every document."""
    docs = read_table(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        word_count(F.col("text")).alias("size"))
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in eight shards of near equal bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("key"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("check"))
    return sharding.assign_shards(docs, shards=8).select(
        F.col("key").alias("doc_id"), "size", F.col("check").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and by the reputation of its host.

    A page's path ends in the number of the document it shows, whose label is
    the page's outcome: bad if the document is toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(F.col("url"), r"/(\d{1,18})(?:\.html|/)?(?:[?#].*)?$", 1)
    shown = (pages.select("url", F.when(number != "", number.cast("long")).alias("doc_id"))
             .filter("doc_id is not null"))
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("url", "bad"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, by words, in training sequences of 512 to 4096 words."""
    docs = read_table(spark, folder, "documents").select("doc_id", word_count(F.col("text")).alias("size"))
    return packing.pack_documents(docs)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every text as token ids to binary files and list its documents as read back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    written, manifest = write_token_files(docs, tokenizer, end_id=2)
    return read_token_files(spark, written, manifest)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records as read back."""
    archives, index = warc.write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return warc.read_records(archives, index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.scaled(F.col("embedding"), 256).alias("v"))
    found = vector_search.top_k(vectors, vectors.filter("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model score of every document, trained on four fifths of them."""
    return class_model.score_documents(read_table(spark, folder, "documents").select("doc_id", "text"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=50)
    return left.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that."""
    return fill_in_middle.digests(fill_in_middle.rearranged_pieces(
        read_table(spark, folder, "documents").select("doc_id", "text")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer's tokens align in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_table(spark, folder, "documents").select("doc_id", "text"),
                              os.path.join(tokenizers, "byte_bpe_50k.json"),
                              os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
