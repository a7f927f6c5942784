"""From raw documents to packed training sequences.

Each stage takes what the one before kept, and all but the last return the
columns of ``documents``.  ``run`` writes each stage's result to shared
storage before the next one reads it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.llm import line_dedup, packing, quality_classifier, quality_rules, simhash
from hitrank.llm.staging import drop_folders, drop_staged, stage, staged_by, unused_name
from hitrank.sources.tables import read_table


Step = Callable[[SparkSession, DataFrame, str], DataFrame]

#: What the stage run last has staged.
_left: list[str] = []


def _frees_disk(step: Step) -> Step:
    """A stage that first deletes what the one before it staged, unless ``docs`` still reads it.

    The documents come from a stored table by then, so only one stage's tables are on disk at a time.
    """

    @functools.wraps(step)
    def freeing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_folders(_left, still_read=docs)
        result, folders = staged_by(lambda: step(spark, docs, sf_dir))
        _left.extend(folders)
        return result

    return freeing


@_frees_disk
def usual_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.passing(docs)


@_frees_disk
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds more likely good than not.

    It learns from the whole table ``documents``, as ``docs`` may have lost
    all examples of bad ones.
    """
    examples, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    learned_from = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    score = unused_name(docs, "score")
    scored = quality_classifier.score_quality(docs, labels, learned_from, examples=examples, column=score)
    return scored.where(F.col(score) >= 0.5).drop(score)


@_frees_disk
def documents_with_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those with nothing else left go."""
    count = unused_name(docs, "n_dropped")
    shorter = line_dedup.drop_repeated_lines(docs, count)
    kept = shorter.where((F.col(count) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(count) == 0, F.col("n_chars")).otherwise(F.length("text")))
    return kept.select(*docs.columns)


@_frees_disk
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, words=3, bits=3)


@_frees_disk
def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality_rules", usual_documents),
    ("quality_classifier", good_documents),
    ("line_dedup", documents_with_new_lines),
    ("near_duplicates", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        kept = stage(step(spark, docs, sf_dir), name)
        drop_staged(docs)
        docs = kept
    drop_folders(_left)
    return docs
