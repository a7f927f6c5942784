"""Bounded samples of labelled documents, from which classifiers learn."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import bounded

Features = Callable[[list[str | None]], Iterator[np.ndarray]]


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, features: Features
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` documents of each class, and each class's share of all.

    ``labels`` has ``doc_id`` and the column ``label`` with 0 or 1; only rows
    that meet ``usable`` are learned from.  Documents are drawn by a hash of
    their id, so a rerun draws the same.  Whole texts are used; they become
    features on the executors.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col(label).alias("_label")
    )
    totals = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    drawn = [known.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(most) for k in (0, 1)]
    # The broadcast side has at most 2 * most rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), F.col("doc_id") == F.col("_id")).select("_id", "_label", "text")

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = [f.tobytes() for f in features(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").cast(pa.string()), batch.column("_label").cast(pa.int32()), pa.array(found, pa.binary())],
                ["id", "label", "features"],
            )

    table = rows.mapInArrow(compute, "id string, label int, features binary").toArrow().sort_by("id")
    found = [np.frombuffer(f.as_py(), np.int32) for f in table.column("features")]
    shares = np.array([totals.get(0, 0), totals.get(1, 0)], float) / max(1, sum(totals.values()))
    return found, table.column("label").to_numpy().astype(np.int64), shares


def add_score(docs: DataFrame, score: Callable[[list[str | None]], np.ndarray], column: str = "score") -> DataFrame:
    """``docs`` with the score of each row's whole text as ``column``, which must name none of its own."""
    names = docs.columns

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            scores = pa.array(score(batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(compute, f"{schema}, `{column}` double")
