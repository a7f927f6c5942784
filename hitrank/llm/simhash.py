"""Near duplicates by SimHash: documents whose fingerprints differ in a few bits.

Fingerprints are looked up in a vantage-point tree.  A node splits them by
their Hamming distance from one of them.  By the triangle inequality, two
fingerprints within ``bits`` of each other have distances within ``bits``, so
those just outside the boundary also go to the inner side, and each close pair
meets somewhere.  The upper levels of the tree, drawn from a bounded sample,
deal fingerprints out to shards; each shard goes on splitting its own.  The
sample decides only how even the shards are, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import bounded
from hitrank.llm.components import connected_components
from hitrank.llm.staging import stage, stage_rows

#: Fingerprints compared with each other directly at the end of each branch.
LEAF = 384

#: Fingerprints meant for a shard, and the most that the upper tree is drawn from.
SHARD, SAMPLE = 4096, 65_536

Tree = tuple[int, int, "Tree", "Tree"] | int  # vantage point, boundary, inner, outer; or a shard


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a whole text: the majority of each bit over its word shingles' hashes."""
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hash_of = xxhash.xxh64_intdigest
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    hashes = np.fromiter((hash_of(joined[s:e], 42) for s, e in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """The columns of ``docs`` other than ``text``, and ``fingerprint`` (the 64 bits as a signed long), of each row."""
    keys = docs.drop("text")
    names = keys.columns

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            prints = np.fromiter((fingerprint(t, words) for t in batch.column("text").to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in names), pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in keys.schema)
    return docs.select(*names, "text").mapInArrow(compute, f"{schema}fingerprint long")


def split(prints: np.ndarray, bits: int) -> tuple[int, int] | None:
    """A vantage point and a boundary that leave few fingerprints on both sides, or None."""
    best = None
    for i in np.linspace(0, len(prints) - 1, 5).astype(int):
        share = np.cumsum(np.bincount(np.bitwise_count(prints ^ prints[i]), minlength=65 + bits)) / len(prints)
        for boundary in range(64):
            inner, outer = share[boundary + bits], 1 - share[boundary]
            cost = max(inner, outer) + 0.5 * (inner + outer)
            if max(inner, outer) < 0.9 and (best is None or cost < best[0]):
                best = cost, int(prints[i]), boundary
    return best and best[1:]


def build(sample: np.ndarray, shards: int, bits: int, numbers: Iterator[int]) -> Tree:
    """The upper tree, down to about ``shards`` shards."""
    found = split(sample, bits) if shards > 1 and len(sample) >= 16 else None
    if not found:
        return next(numbers)
    point, boundary = found
    distance = np.bitwise_count(sample ^ np.uint64(point))
    inner, outer = sample[distance <= boundary], sample[distance > boundary]
    return point, boundary, build(inner, (shards + 1) // 2, bits, numbers), build(outer, shards // 2, bits, numbers)


def route(tree: Tree, prints: np.ndarray, index: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the indices of the fingerprints that it must hold."""
    if not len(index):
        return
    if isinstance(tree, int):
        yield tree, index
        return
    point, boundary, inner, outer = tree
    distance = np.bitwise_count(prints[index] ^ np.uint64(point))
    yield from route(inner, prints, index[distance <= boundary + bits], bits)
    yield from route(outer, prints, index[distance > boundary], bits)


def links_within(prints: np.ndarray, index: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all pairs within ``bits`` bits: at most one a fingerprint and leaf."""
    found = split(prints[index], bits) if len(index) > LEAF else None
    if found:
        distance = np.bitwise_count(prints[index] ^ np.uint64(found[0]))
        yield from links_within(prints, index[distance <= found[1] + bits], bits)
        yield from links_within(prints, index[distance > found[1]], bits)
        return
    own = prints[index]
    labels = np.arange(len(index))
    while True:  # until each has the smallest label of those it is linked to
        before = labels.copy()
        for start in range(0, len(index), LEAF):
            near = np.bitwise_count(own[start : start + LEAF, None] ^ own) <= bits
            rows, columns = np.nonzero(near)
            if len(rows) > len(near):
                np.minimum.at(labels, rows + start, labels[columns])
        labels = labels[labels]
        if (labels == before).all():
            break
    linked = np.flatnonzero(labels != np.arange(len(index)))
    if len(linked):
        yield index[linked], index[labels[linked]]


def close_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of fingerprints that connect all close pairs.

    ``distinct`` is a stored table of different values of ``fingerprint``,
    each with its ``node``.
    """
    shards = -(-distinct.count() // SHARD)
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(min(SAMPLE, 64 * shards)).toPandas() if shards > 1 else None
    tree = build(sample["fingerprint"].to_numpy().view(np.uint64), shards, bits, iter(range(2 * SAMPLE))) if shards > 1 else 0

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for shard, index in route(tree, prints, np.arange(len(prints)), bits):
                part = batch.take(pa.array(index))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(index), shard, np.int32)), *part.columns], ["shard", "node", "fingerprint"]
                )

    def link(table: pa.Table) -> pa.Table:
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        nodes = table.column("node").to_numpy()
        pairs = list(links_within(prints, np.arange(len(prints)), bits))
        a, b = (np.concatenate([nodes[p[k]] for p in pairs]) if pairs else nodes[:0] for k in (0, 1))
        return pa.table({"a": a, "b": b})

    dealt = distinct.select("node", "fingerprint").mapInArrow(deal, "shard int, node long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits``
    bits; a component holds all that chains of links reach and is named by its
    smallest ``doc_id``.  Texts without words, null ones included, have
    fingerprint zero and are linked like any other.  Repeated rows give
    repeated results.  Rows without a ``doc_id`` join the component of their
    fingerprint, but only rows that have one can link different fingerprints.
    """
    prints = stage(fingerprints(docs.select("doc_id", "text"), words), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")), "distinct")
    roots = connected_components(close_links(distinct.where("node is not null"), bits))
    labels = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(stage(labels, "labels"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, all columns as they are.

    The row with the smallest ``doc_id`` stays; of several with that id, the
    first one read.  Rows without a ``doc_id`` are linked like any other and
    stay only if no row of their group has one.
    """
    rows = stage_rows(docs)
    prints = stage(fingerprints(rows.select("row", "document.doc_id", "document.text"), words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    distinct = stage(prints.groupBy("fingerprint").agg(first).withColumn("node", F.col("first.row")), "distinct")
    roots = connected_components(close_links(distinct.select("node", "fingerprint"), bits))
    kept = distinct.join(roots, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min("first").alias("first"))
    # Few rows go, so their numbers move, not the documents.
    dropped = stage(prints.select("row").join(kept.select("first.row"), "row", "left_anti"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("document.*")
