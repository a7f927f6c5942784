"""Exact search for the greatest inner products, on a bit-sliced index.

Vectors are quantised to integers.  The index holds, for a block of vectors,
one bitmap for each bit of each component.  The scores of a whole block are
computed at once as bitmaps too: the slices that a query's bits select are
added with carry-save adders.  From the most significant slice of the score
downward, rows are taken as long as there is room; those on the boundary are
resolved by their exact scores and ids.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitrank.llm.staging import stage

#: Vectors in a block of the index, and queries that meet a block in one task.
BLOCK, QUERIES = 16_384, 1024

#: Vectors with components at least this large are scored apart, as their scores could overflow 64 bits on the way.
LARGEST = 2.0**20

ALL = np.uint64(2**64 - 1)


def sound(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and whether it is ``large``; vectors that are null, empty or hold null or non-finite components go."""
    finite = "embedding IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    doubles = F.col("embedding").cast("array<double>").alias("embedding")
    return vectors.where("vec_id IS NOT NULL").where(finite).select(
        "vec_id", doubles, F.exists("embedding", lambda x: F.abs(x.cast("double")) >= LARGEST).alias("large")
    )


def slice_block(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps ``[component, bit, word]`` of the values above the least one, and that one."""
    least = int(values.min())
    above = (values - least).astype(np.uint64)
    bits = max(1, int(above.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = above
    planes = ((padded.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8)
    return np.packbits(planes, axis=2, bitorder="little").view(np.uint64), least


def add_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Slices, least significant first, of each row's score plus a constant that makes it positive.

    A negative factor adds the complement, which differs by a constant.
    """
    parts: dict[int, list[np.ndarray]] = defaultdict(list)
    size = np.abs(query)
    for bit in range(int(size.max()).bit_length()):
        for negative in (False, True):
            chosen = np.flatnonzero((size >> bit & 1).astype(bool) & ((query < 0) == negative))
            if len(chosen):
                for plane in range(slices.shape[1]):
                    maps = slices[chosen, plane]
                    parts[bit + plane].append(~maps if negative else maps)
    out = []
    weight = 0
    while parts:
        maps = np.concatenate(parts.pop(weight)) if weight in parts else np.zeros((1, slices.shape[2]), np.uint64)
        while len(maps) > 1:
            n = max(1, len(maps) // 3)
            a, b = maps[:n], maps[n : 2 * n]
            c = maps[2 * n : 3 * n] if len(maps) > 2 else np.zeros_like(a)
            odd = a ^ b
            parts[weight + 1].append((a & b) | (c & odd))
            maps = np.concatenate([odd ^ c, maps[3 * n :]])
        out.append(maps[0])
        weight += 1
    return out


def top_rows(scores: list[np.ndarray], valid: np.ndarray, k: int) -> np.ndarray:
    """Rows that are certainly among the best ``k`` or tie at the boundary."""
    sure, open_ = np.zeros_like(valid), valid
    for plane in reversed(scores):
        with_bit = sure | (open_ & plane)
        count = int(np.bitwise_count(with_bit).sum())
        if count == k:
            sure, open_ = with_bit, np.zeros_like(valid)
            break
        if count > k:
            open_ = open_ & plane
        else:
            sure, open_ = with_bit, open_ & ~plane
    return np.flatnonzero(np.unpackbits((sure | open_).view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns query id, vector id and score of the best ``k`` rows of a block for each query."""
    slices, _ = slice_block(values)
    every = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    found = []
    for query_id, query in zip(query_ids, queries):
        valid = every.copy()
        own = np.flatnonzero(ids == query_id)
        np.bitwise_and.at(valid, own // 64, ALL ^ (np.uint64(1) << (own % 64).astype(np.uint64)))
        rows = top_rows(add_slices(slices, query), valid, k)
        scores = values[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append(np.stack([np.full(len(best), query_id), ids[rows][best], scores[best]]))
    return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 3


def whole_numbers(embeddings: pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, as Python integers of any size."""
    rows = [[math.floor(scale * x) if abs(x) < 2**52 else scale * int(x) for x in row] for row in embeddings.to_pylist()]
    return np.array(rows, object)


def score_exactly(left: pa.Table, right: pa.Table, k: int, scale: int) -> list[np.ndarray]:
    """What ``search_block`` returns, for pairs of which one vector is large; scores beyond 64 bits are left out."""
    ids, large, query_ids, large_query = (t.column(c).to_numpy() for t in (left, right) for c in ("vec_id", "large"))
    values, queries = (whole_numbers(t.column("embedding"), scale) for t in (left, right))
    found = []
    for query_id, is_large, query in zip(query_ids, large_query, queries):
        rows = np.flatnonzero((large | is_large) & (ids != query_id))
        scored = [(-s, i) for s, i in zip(values[rows] @ query, ids[rows].tolist()) if -(2**63) <= s < 2**63]
        found += [(query_id, i, -s) for s, i in heapq.nsmallest(k, scored)]
    return [np.array(c, np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def matches(rows: DataFrame, queries: DataFrame, values: str, search: Callable[[pa.Table, pa.Table], list[np.ndarray]]) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` that ``search`` finds between each block of rows and each of queries."""
    blocks, query_blocks = max(1, -(-rows.count() // BLOCK)), max(1, -(-queries.count() // QUERIES))
    hashed = F.xxhash64("vec_id")
    keys = ["length", "block", "query_block"]
    columns = [F.size(values).alias("length"), *rows.columns]
    candidates = rows.select(
        F.pmod(hashed, F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), *columns
    )
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
        F.pmod(hashed, F.lit(query_blocks)).cast("int").alias("query_block"), *columns,
    )

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(left, right) if len(left) and len(right) else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    return candidates.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(meet, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` greatest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``.  A query's own id is no candidate; ties go to the
    smaller ``vec_id``.  Vectors of different lengths do not meet.  Repeated
    rows are candidates as often as they occur, and queries once.  Scores
    that no 64-bit number can hold are left out.
    """
    all_rows = stage(sound(vectors), "vectors")
    ints = F.transform("embedding", lambda x: F.floor(scale * x).cast("int")).alias("ints")
    rows = all_rows.where("NOT large").select("vec_id", ints)

    def search(left: pa.Table, right: pa.Table) -> list[np.ndarray]:
        (ids, values), (query_ids, asked) = (
            (t.column("vec_id").to_numpy(), t.column("ints").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(t), -1))
            for t in (left, right)
        )
        return search_block(ids, values, query_ids, asked, k)

    found = matches(rows, rows.where(is_query).dropDuplicates(["vec_id"]), "ints", search)
    large = all_rows.where("large")
    if not large.isEmpty():
        queries = all_rows.where(is_query).dropDuplicates(["vec_id"])

        def exactly(left: pa.Table, right: pa.Table) -> list[np.ndarray]:
            return score_exactly(left, right, k, scale)

        found = found.union(matches(large, queries.where("NOT large"), "embedding", exactly)).union(
            matches(all_rows, queries.where("large"), "embedding", exactly)
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
