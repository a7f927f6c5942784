"""The operators applied to whole tables of a folder, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.llm import byte_pair, line_dedup, main_text, packing, quality_classifier, quality_rules, simhash, token_alignment, topk_search, toxicity
from hitrank.llm.staging import stage
from hitrank.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int) -> Column:
    """A fixed, even split of documents: their id's checksum modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _classified(scored: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = _remainder(3) == 1
    return _classified(quality_classifier.score_quality(docs.select("doc_id", "text"), labels, ~held_out).drop("text"), held_out, 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = _remainder(4) == 2
    return _classified(toxicity.score_toxicity(docs.select("doc_id", "text"), labels, ~held_out).drop("text"), held_out, 0.3)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token ids and the text decoded from them, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_pair.decode_ids(byte_pair.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, bits=3)


def best_matching_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    ruled = quality_rules.judge(quality_rules.counts_table(docs))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that nearly equal an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ids of two vocabularies line up in every document, and how common their links are."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = stage(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned", "zstd")
    return token_alignment.rate_links(stored)



def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
