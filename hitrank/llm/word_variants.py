"""Spelling variants: words of a corpus that differ in one character, and the form each belongs to.

Words near each other agree in their first half or in their last one, so they
are compared only within groups that share a half.  A group is held as bits:
for each position and letter, one bit a word.  A query walks its letters once
and keeps four sets of words as bits: those matched so far without an error,
and those with a replaced, an extra or a missing letter, which are compared
one position off.  All queries and words of a block move on together, 64
words an operation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import bounded
from hitrank.llm.staging import drop_staged, stage

#: Words that a group aims to hold, and the most that are compared with the most at a time.
GROUP, BLOCK = 2048, 4096

#: Different words that a task counts before it hands them on.
MOST_COUNTED = 200_000

#: Replacements of one word by another are followed while the next is at least so many times as frequent.
TIMES = 10


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    r"""``word`` and ``n``: how often each word of at least ``shortest`` letters occurs in the whole texts.

    Words are runs of ``[A-Za-zÀ-ÿ]``; A to Z become lower case.
    Null and empty texts have none.  Each repeated row counts.
    """
    runs = re.compile(rf"[a-zÀ-ÿ]{{{shortest},}}")

    def flush(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in bounded(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(runs.findall((text or "").encode().lower().decode()))  # as bytes, only A to Z change
                if len(counts) > MOST_COUNTED:
                    yield flush(counts)
                    counts = Counter()
        yield flush(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_bits(codes: np.ndarray, letters: int) -> np.ndarray:
    """``[position, letter]``: the words with that letter there, as bits.  Letter 0 stands for the end."""
    n, width = codes.shape
    bits = np.zeros((width, letters, -(-n // 64) * 64), bool)
    bits[np.arange(width), codes, np.arange(n)[:, None]] = True
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def near_bits(queries: np.ndarray, index: np.ndarray, shorter: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``index`` one error from each query, as bits, and those that agree in the first ``half`` letters.

    ``queries`` are letters ``[query, position]`` of words of one length.  Only
    pairs whose shorter word has ``shorter`` letters are found.
    """
    length = int((queries[0] > 0).sum())
    size = len(queries), index.shape[2]
    exact = np.full(size, ~np.uint64(0))
    replaced, extra, missing = (np.zeros(size, np.uint64) for _ in range(3))
    first_half = exact
    for i in range(length):
        letter = queries[:, i]
        here = index[i, letter]
        longer = ~index[i, 0]  # words that have a letter at this place
        # A missing letter shifts the word one place back, an extra one a place on.
        missing = exact | (missing & index[i - 1, letter]) if i else exact
        extra = (extra | exact & longer) & index[i + 1, letter]
        replaced = (replaced & here) | (exact & longer & ~here)
        exact = exact & here
        if i + 1 == half:
            first_half = exact
    near = np.zeros(size, np.uint64)
    if length == shorter:
        near |= replaced & index[length, 0]
        near |= (extra | exact & ~index[length, 0]) & index[length + 1, 0]
    else:
        near |= missing & index[length - 1, 0]
    return near, first_half


def near_words(words: list[str], n: np.ndarray, is_query: np.ndarray, is_indexed: np.ndarray, shorter: int, first: bool) -> Iterator[tuple[int, int, int]]:
    """For each query with near words: its place, how many there are, and the place of the most frequent one.

    ``first`` tells whether pairs agree in their first half; the others then agree in the last one.
    """
    width = shorter + 4
    padded = np.array([w.ljust(width, "\0") for w in words]).view(np.uint32).reshape(len(words), width)
    alphabet, codes = np.unique(np.append(padded, np.uint32(0)), return_inverse=True)
    codes = codes[:-1].reshape(padded.shape)
    # Indexed words come by frequency, then in order: the lowest bit of a result is the best form.
    indexed = np.array(sorted(np.flatnonzero(is_indexed).tolist(), key=lambda i: (-n[i], words[i])), np.int64)
    index = letter_bits(codes[indexed], len(alphabet))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in (shorter, shorter + 1):
        queries = np.flatnonzero(is_query & (lengths == length))
        for start in range(0, len(queries), 1024):
            part = queries[start : start + 1024]
            near, same_start = near_bits(codes[part], index, shorter, shorter // 2)
            near &= same_start if first else ~same_start
            found = np.bitwise_count(near).sum(1, dtype=np.int64)
            rows = np.flatnonzero(found)
            block = (near[rows] != 0).argmax(1)
            lowest = near[rows, block]
            bit = np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
            yield from zip(part[rows].tolist(), found[rows].tolist(), indexed[64 * block + bit].tolist())


def variants(counted: DataFrame) -> DataFrame:
    """For each row of the stored table ``counted``: ``word``, ``n``, ``n_near``, ``form`` and ``form_n``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them, the first in order of several, if
    it is at least ``TIMES`` times as frequent as the word; else null.
    ``word`` must not repeat; null words are left out.
    """
    words = counted.where("word is not null").select("word", "n", F.length("word").alias("length"))
    sizes = words.groupBy("length").count().collect()  # one row a word length
    sizes = {row["length"]: row["count"] for row in sizes}
    # A pair is compared under the length of its shorter word.
    groups = {m: -(-(sizes.get(m, 0) + sizes.get(m + 1, 0)) // GROUP) for size in sizes for m in (size - 1, size) if m > 1}
    if not groups:
        return words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"))
    parts = F.create_map(*(F.lit(x) for pair in groups.items() for x in pair))
    placed = words.select("word", "n", F.explode(F.array(F.col("length") - 1, F.col("length"))).alias("shorter")).where("shorter > 1")
    half = F.floor(F.col("shorter") / 2).cast("int")
    placed = placed.select("word", "n", "shorter", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"), half.alias("half"))
    key = F.when(F.col("first"), F.expr("left(word, half)")).otherwise(F.expr("right(word, shorter - half)"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64(key), parts[F.col("shorter")])).drop("half")
    # A part with a very common half is dealt out in blocks, each compared with each.
    keys = ["shorter", "first", "part"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = placed.join(blocks, keys).withColumn("own", F.pmod(F.xxhash64("word", F.lit(1)), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    cells = dealt.select("*", F.explode(every).alias("other")).select(
        *keys, "word", "n", F.explode(F.when(F.col("blocks") == 1, F.array(F.struct("own", "other", F.lit(3).alias("role")))).otherwise(
            F.array(F.struct("own", "other", F.lit(1).alias("role")), F.struct(F.col("other").alias("own"), F.col("own").alias("other"), F.lit(2).alias("role")))
        )).alias("cell"),
    )

    def compare(cell: pa.Table) -> pa.Table:
        words = cell.column("word").to_pylist()
        n = cell.column("n").to_numpy()
        role = cell.column("role").to_numpy()
        shorter, first = cell.column("shorter")[0].as_py(), cell.column("first")[0].as_py()
        found = []
        if (role & 1).any() and (role & 2).any():
            found = list(near_words(words, n, role & 1 > 0, role & 2 > 0, shorter, first))
        rows, near, best = zip(*found) if found else ((), (), ())
        return pa.table({
            "word": pa.array([words[i] for i in rows], pa.string()), "n_near": pa.array(near, pa.int64()),
            "form": pa.array([words[i] for i in best], pa.string()), "form_n": pa.array([int(n[i]) for i in best], pa.int64()),
        })

    cells = cells.select(*keys, "cell.own", "cell.other", "cell.role", "word", "n")
    found = cells.groupBy(*keys, "own", "other").applyInArrow(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    joined = words.join(found, "word", "left").withColumn("_form_n", -F.col("best.less"))
    accepted = F.col("_form_n") >= TIMES * F.col("n")
    return joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, F.col("best.form")).alias("form"), F.when(accepted, F.col("_form_n")).alias("form_n"),
    )


def add_roots(found: DataFrame) -> DataFrame:
    """Add ``root`` to the stored result of ``variants``: the last form when forms are followed, or the word itself.

    Each form is ``TIMES`` times as frequent as the one before, so chains are
    short; each round follows twice as many steps as the last.
    """
    links = stage(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        drop_staged(links)
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of each word of ``docs`` that occurs ``least`` times.

    See ``count_words``, ``variants`` and ``add_roots``.  Only the column ``text`` is read.
    """
    counted = stage(count_words(docs, shortest).where(F.col("n") >= least), "words")
    return add_roots(stage(variants(counted), "variants"))
