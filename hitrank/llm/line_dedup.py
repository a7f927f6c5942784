"""Fuzzy line deduplication: of lines that are nearly equal, one stays.

Each line's set of character runs is sketched by MinHash.  Lines whose
sketches agree in any band are candidates; a pair is linked only if the exact
Jaccard similarity of the two sets is high enough.  Distributed union-find
joins linked lines, and each component keeps its first line.  Short lines have
too few runs for a sketch; they repeat a line only if they equal it.

In a small band every pair is compared.  In a crowded one a few pairs a line
come first, which join most of what is similar; then lines of the components
that are still apart are compared in blocks.  So every similar pair that
shares a band ends up in one component, however many lines the band has.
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
from hitrank.llm.text_arrays import BREAK, code_points, mix

#: Characters in a run, and the least similarity of two lines' sets of runs.
RUN, SIMILAR = 8, 0.8

#: Bands of a sketch and values in a band: pairs at ``SIMILAR`` meet with a chance of 99 %.
BANDS, ROWS = 12, 5

#: Shorter lines, such as headings and list marks, are compared for equality only.
SHORTEST = 20

#: Short lines of nothing else part paragraphs and always stay.
BLANK = " \t\n\x0b\f\r"

#: Each line of a band is compared with the first and with so many before it, in one of several orders.
NEIGHBOURS, ORDERS = 4, 3

#: What a block of a crowded band holds, in lines of up to ``BLOCK_CHARS`` characters; longer ones count for several.
BLOCK, BLOCK_CHARS = 1000, 1000

#: Different runs that two blocks are compared by at a time.
COLUMNS = 8192

#: Bits of the filter that picks the texts of candidates; of a fixed size, whatever the corpus.
FILTER_BITS = 26

#: Most numbers of dropped lines, and of their rows, that go to every executor as a whole.
MOST_SENT = 4_000_000

#: Lines that a task remembers in order not to repeat their sketch or text.
REMEMBERED = 500_000


def run_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``RUN`` characters from each place on."""
    hashes = mix(codes)
    step = 1
    while step < RUN:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
        step *= 2
    return mix(hashes)


def run_sets(lines: list[str]) -> list[np.ndarray]:
    """The different run hashes of each line, in order."""
    codes = code_points(lines)
    hashes = run_hashes(codes)
    sets, start = [], 0
    for end in np.flatnonzero(codes == BREAK).tolist():
        runs = hashes[start : end - RUN + 1]
        runs.sort()
        sets.append(runs[np.append(True, runs[1:] != runs[:-1])])
        start = end + 1
    return sets


def similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """``[i, j]``: whether the sets ``left[i]`` and ``right[j]`` are similar enough."""
    sizes = np.array([len(runs) for runs in left + right])
    _, run, times = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)[times[run] > 1]
    run = (np.cumsum(times > 1) - 1)[run[times[run] > 1]]
    order = np.argsort(run, kind="stable")
    run, owner = run[order], owner[order]
    shared = np.zeros((len(left), len(right)))
    columns = int((times > 1).sum())
    for start in range(0, columns, COLUMNS):
        part = slice(*np.searchsorted(run, [start, start + COLUMNS]))
        marks = np.zeros((len(sizes), min(COLUMNS, columns - start)), np.float32)
        marks[owner[part], run[part] - start] = 1
        shared += marks[: len(left)] @ marks[len(left) :].T
    return shared >= SIMILAR * (sizes[: len(left), None] + sizes[len(left) :] - shared)


def sketches(lines: list[str]) -> np.ndarray:
    """Band hashes ``[line, band]`` of lines of at least ``RUN`` characters."""
    width = BANDS * ROWS
    codes = code_points(lines)
    ends = np.flatnonzero(codes == BREAK)
    starts = np.append(0, ends[:-1] + 1)
    hashes = run_hashes(codes)
    owner = np.repeat(np.arange(len(lines)), ends - starts + 1)[: len(hashes)]
    inside = np.arange(len(hashes)) + RUN <= ends[owner]
    hashes, owner = hashes[inside], owner[inside]
    empty = np.int64(2**62)
    least = np.full(len(lines) * width, empty)
    np.minimum.at(least, owner * width + ((hashes >> np.uint64(40)) % np.uint64(width)).astype(np.int64), (hashes & np.uint64(2**40 - 1)).astype(np.int64))
    # A value no run fell on is copied from another, tried in an order that all lines share.
    open_ = np.flatnonzero(least == empty)
    source = least.copy()
    attempt = 1
    while len(open_):
        slot = open_ % width
        donor = (mix(slot * 1024 + attempt) % np.uint64(width)).astype(np.int64)
        found = source[open_ - slot + donor]
        least[open_] = np.where(found < empty, found + attempt, empty)
        open_ = open_[found == empty]
        attempt += 1
    rows = least.reshape(len(lines), BANDS, ROWS)
    bands = np.broadcast_to(mix(np.arange(BANDS)), (len(lines), BANDS)).copy()
    for k in range(ROWS):
        bands = mix(bands ^ rows[:, :, k].astype(np.uint64))
    return bands.view(np.int64)


def _line_id(line: str) -> int:
    return xxhash.xxh64_intdigest(line) - 2**63


def sketched_lines(docs: DataFrame) -> DataFrame:
    """``line_no``, ``line`` (a 64-bit hash of the text) and ``bands`` of each line that can go.

    They follow the columns of ``docs`` other than ``text``.
    A task gives ``bands`` only the first time it meets a text, and short lines have none.
    """

    keys = docs.drop("text")
    names = keys.columns

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in bounded(batches, "text", 1_000_000):
            rows, numbers, ids, new, first = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    if len(line) >= SHORTEST or line.strip(BLANK):
                        rows.append(row)
                        numbers.append(number)
                        ids.append(_line_id(line))
                        if len(line) >= SHORTEST and ids[-1] not in seen:
                            seen.add(ids[-1])
                            first.append(len(ids) - 1)
                            new.append(line)
            if len(seen) > REMEMBERED:
                seen = set()
            counts = np.zeros(len(ids) + 1, np.int32)
            counts[np.array(first, int) + 1] = BANDS
            bands = sketches(new).ravel() if new else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(rows, pa.int64())) for k in names), pa.array(numbers, pa.int32()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(bands))],
                [*names, "line_no", "line", "bands"],
            )

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in keys.schema)
    return docs.select(*names, "text").mapInArrow(compute, f"{schema}line_no int, line long, bands array<long>")


def candidates(lines: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of lines that share a band, and the lines ``a`` of each crowded ``band``.

    Lines of a band come in one of ``ORDERS`` orders; each meets the first
    one and those just before it.  A band is crowded if that leaves pairs out.
    Rows are streamed; no band is held as a whole.
    """

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = line = leader = np.zeros(0, np.int64)
        for batch in batches:
            kept = len(band)
            band = np.concatenate([band, batch.column("band").to_numpy()])
            line = np.concatenate([line, batch.column("line").to_numpy()])
            begins = np.append(True, band[1:] != band[:-1])
            first = line[np.maximum.accumulate(np.where(begins, np.arange(len(band)), 0))]
            if kept:  # the last band may go on here
                first = np.where(band == band[kept - 1], leader[-1], first)
            pairs = []
            for step in range(1, NEIGHBOURS + 1):
                later = np.arange(max(kept, step), len(band))
                later = later[band[later] == band[later - step]]
                pairs.append((line[later], line[later - step]))
            later = np.arange(kept, len(band))
            pairs.append((line[later], first[later]))
            a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "band"])
            # The line that makes a band crowded brings those before it along.
            crowd = np.arange(max(kept, NEIGHBOURS + 1), len(band))
            crowd = crowd[band[crowd] == band[crowd - NEIGHBOURS - 1]]
            newly = crowd[(crowd == NEIGHBOURS + 1) | (band[crowd] != band[crowd - NEIGHBOURS - 2])]
            crowd = np.append(crowd, newly[:, None] - np.arange(1, NEIGHBOURS + 2))
            yield pa.RecordBatch.from_arrays([pa.array(line[crowd]), pa.nulls(len(crowd), pa.int64()), pa.array(band[crowd])], ["a", "b", "band"])
            band, line, leader = (x[-NEIGHBOURS - 2 :] for x in (band, line, first))

    banded = lines.where("size(bands) > 0").select(F.explode("bands").alias("band"), "line")
    order = F.xxhash64("line", F.pmod("band", F.lit(ORDERS)))
    return banded.repartition("band").sortWithinPartitions("band", order).mapInArrow(pair, "a long, b long, band long").distinct()


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``text`` of the lines in ``wanted``, and perhaps some more.

    A filter of ``2 ** FILTER_BITS`` bits picks the lines where the documents
    are read, so that other text never moves.
    """
    place = F.shiftrightunsigned("line", 64 - FILTER_BITS)
    words = wanted.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(line, {64 - FILTER_BITS}) & 63))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    marks = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"]
    marks = marks.view(np.uint64)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in bounded(batches, "text"):
            lines = [line for text in batch.column("text").to_pylist() for line in (text or "").split("\n") if len(line) >= SHORTEST]
            ids = np.fromiter(map(_line_id, lines), np.int64, len(lines))
            bit = ids.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            chosen = np.flatnonzero(marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
            chosen = [i for i in chosen.tolist() if ids[i] not in seen and not seen.add(ids[i])]
            if len(seen) > REMEMBERED:
                seen = set()
            yield pa.RecordBatch.from_arrays([pa.array(ids[chosen]), pa.array([lines[i] for i in chosen], pa.string())], ["line", "text"])

    return docs.select("text").mapInArrow(pick, "line long, text string").dropDuplicates(["line"])


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose lines' sets of character runs are similar enough."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text_a", 1_000_000):
            kept = []
            a, b, text_a, text_b = (batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))
            texts = dict(zip(a, text_a)) | dict(zip(b, text_b))
            runs = dict(zip(texts, run_sets(list(texts.values()))))
            for row, (x, y) in enumerate(zip(map(runs.get, a), map(runs.get, b))):
                if min(len(x), len(y)) >= SIMILAR * max(len(x), len(y)):
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    if shared >= SIMILAR * (len(both) - shared):
                        kept.append(row)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    sides = [texts.select(F.col("line").alias(k), F.col("text").alias(f"text_{k}")) for k in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def crowded_links(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between components of ``roots`` with similar lines in a crowded band.

    ``members`` has the lines of each crowded ``band``.  Lines outside a
    band's largest component are compared with all lines of the band, a block
    of these with a block of those at a time.  So a large group that is
    already tied costs no more than its size, and no task holds a whole band.
    """
    sizes = texts.select("line", (1 + F.floor(F.length("text") / BLOCK_CHARS)).alias("size"))
    placed = members.join(roots, "line", "left").join(sizes, "line")
    placed = stage(placed.select("band", "line", F.coalesce("root", "line").alias("component"), "size"), "crowded")
    bands = placed.groupBy("band", "component").agg(F.sum("size").alias("size")).groupBy("band").agg(
        F.count("*").alias("components"), F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("largest")
    )
    blocks = bands.where("components > 1").select(
        "band",
        F.col("largest.component").alias("largest"),
        F.ceil(F.col("total") / BLOCK).alias("blocks"),
        F.ceil((F.col("total") - F.col("largest.size")) / BLOCK).alias("other_blocks"),
    )
    dealt = placed.join(blocks, "band").withColumn("_hash", F.xxhash64("line"))
    every = dealt.select(
        "band", "line", "component", F.lit(False).alias("other"), F.pmod("_hash", "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)).alias("other_block"),
    )
    others = dealt.where("component != largest").select(
        "band", "line", "component", F.lit(True).alias("other"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.pmod("_hash", "other_blocks").alias("other_block"),
    )

    def compare(cell: pa.Table) -> pa.Table:
        other = cell.column("other").to_numpy()
        component = cell.column("component").to_numpy()
        runs = run_sets(cell.column("text").to_pylist())
        sides = np.flatnonzero(other), np.flatnonzero(~other)
        links = np.zeros((0, 2), np.int64)
        if len(sides[0]) and len(sides[1]):
            i, j = np.nonzero(similar(*([runs[k] for k in side] for side in sides)))
            links = np.unique(np.stack([component[sides[0][i]], component[sides[1][j]]], 1), axis=0)
            links = links[links[:, 0] != links[:, 1]]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return every.unionByName(others).join(texts, "line").groupBy("band", "block", "other_block").applyInArrow(compare, "a long, b long")


def line_components(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line`` and ``root`` of each different line that is linked to one with a smaller hash."""
    found = stage(candidates(lines), "pairs")
    pairs = found.where("band is null").select("a", "b")
    texts = stage(texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("line"))), "texts")
    roots = connected_components(linked(pairs, texts)).withColumnRenamed("node", "line")
    members = found.where("band is not null").select("band", F.col("a").alias("line"))
    links = roots.select(F.col("line").alias("a"), F.col("root").alias("b")).unionByName(crowded_links(members, roots, texts))
    return connected_components(links).withColumnRenamed("node", "line")


def drop_repeated_lines(docs: DataFrame, count: str = "n_dropped") -> DataFrame:
    """``docs`` with the lines taken out of ``text`` that nearly equal an earlier one, and their number as ``count``.

    Short lines go only if they equal an earlier one; blank ones stay.

    Lines come in the order of ``doc_id`` and their place in the text.  Rows
    that share a ``doc_id`` come in the order in which they are read, and so
    do those without one, which are last.  A text that loses all its lines becomes empty.  Null texts stay
    null, and other columns stay as they are; ``count`` must name none of them.
    """
    rows = stage_rows(docs)
    texts = rows.select("row", "document.doc_id", "document.text")
    lines = stage(sketched_lines(texts), "lines")
    roots = line_components(texts, lines)
    placed = lines.select("doc_id", "row", "line_no", "line").join(roots, "line", "left").select(
        F.coalesce("root", "line").alias("component"), F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line_no").alias("place")
    )
    placed = stage(placed, "placed")
    kept = placed.groupBy("component").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    dropped = placed.join(stage(kept, "kept"), "component").where("place != kept")
    dropped = stage(dropped.groupBy("place.row").agg(F.collect_set("place.line_no").alias("dropped")), "dropped")
    if (dropped.agg(F.sum(F.size("dropped") + 8)).first()[0] or 0) <= MOST_SENT:
        dropped = F.broadcast(dropped)  # else the documents are shuffled once
    joined = rows.join(dropped, "row", "left").withColumn("lines", F.when(F.col("dropped").isNotNull(), F.split("document.text", "\n")))
    left = F.array_join(F.expr("transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(left).alias("text")
    return joined.select(
        *(text if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias(count),
    )
