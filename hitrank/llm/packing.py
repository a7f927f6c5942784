"""Best-fit packing of tokenized documents into sequences of one length.

How many pieces there are of each length decides everything, and there are
no more lengths than tokens in a sequence.  So the driver solves a small
problem whatever the size of the corpus: choose how often to use each
*pattern* (a set of lengths that fits a sequence) so that every piece has a
place and the fewest sequences are used.  This configuration linear program
is solved by multiplicative weights: lengths still short of places weigh
more, and a knapsack dynamic program prices the next pattern.  The fractional
solution is rounded down and the few pieces left over go where they fit best.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitrank.llm.batches import bounded
from hitrank.llm.byte_pair import json_encoder
from hitrank.llm.staging import stage

#: Stands between documents.
END_OF_DOCUMENT = 0

Pattern = tuple[tuple[int, int], ...]  # (length, how many), longest first

#: Groups in which pieces of one length are numbered, so that a frequent length is no single task.
PARTS = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """One row for each piece of a document's ids, the end mark included.

    Documents of more than ``capacity`` ids are cut into full pieces, the
    first taking what is left over.  A null text is an empty document.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer_file)
        for batch in bounded(batches, "text"):
            ids, ends = encoder.encode(batch.column("text").to_pylist())
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            begin = 0
            for row, end in enumerate(ends.tolist()):
                own = np.append(ids[begin:end], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                begin = end
                first = (len(own) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(own) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(own[start:stop]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def price(value: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: for each room, the index of a length in its most valuable filling, or -1."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        totals = best[room - lengths[:n]] + value[:n]
        k = int(totals.argmax())
        best[room], choice[room] = totals[k], k
    return choice


def fractional_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int, steps: int) -> dict[Pattern, float]:
    """How often to use each pattern so that, as fractions, every length has its places.

    Each step deals out an equal share of all pieces.  A length that got
    more than its share so far weighs exponentially less.  One dynamic
    program a step prices the best pattern around every length that is short.
    """
    covered = np.zeros(len(lengths))
    used: Counter[Pattern] = Counter()
    sizes = lengths.tolist()
    for step in range(1, steps + 1):
        due = step / steps
        weights = lengths * np.exp(np.clip(4.0 * (due - covered), -30, 4))
        choice = price(weights, lengths, capacity).tolist()
        for first in range(len(sizes) - 1, -1, -1):
            short = due - covered[first]
            if short <= 0:
                continue
            taken = Counter([first])
            room = capacity - sizes[first]
            while room >= 0 and (k := choice[room]) >= 0:
                taken[k] += 1
                room -= sizes[k]
            amount = short * counts[first] / taken[first]
            for k, n in taken.items():
                covered[k] += amount * n / counts[k]
            used[tuple((sizes[k], n) for k, n in sorted(taken.items(), reverse=True))] += amount
    return used


def best_fit(left: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Patterns for the pieces in ``left``, longest first, each where the least room remains."""
    bins: list[dict[Pattern, int]] = [{} for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, bool)
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo > 0:
            room = length + int(is_open[length:].argmax())
            if is_open[room]:
                pattern, there = bins[room].popitem()
                each, some = 1, min(todo, there)
                if some < there:
                    bins[room][pattern] = there - some
                is_open[room] = bool(bins[room])
            else:
                room, pattern = capacity, ()
                each = min(todo, capacity // length)
                some = todo // each
            last = pattern[-1] if pattern and pattern[-1][0] == length else None
            pattern = (*pattern[:-1], (length, last[1] + each)) if last else (*pattern, (length, each))
            room -= each * length
            bins[room][pattern] = bins[room].get(pattern, 0) + some
            is_open[room] = True
            todo -= each * some
    out: Counter[Pattern] = Counter()
    for rooms in bins:
        out.update(rooms)
    return out


def plan_sequences(histogram: dict[int, int], capacity: int, steps: int = 10) -> Counter[Pattern]:
    """Patterns and how often each is used, with exactly one place for every piece.

    ``histogram`` has the number of pieces of each length from 1 to
    ``capacity``.  The work and the number of patterns depend on ``capacity``
    and ``steps``, not on the number of pieces.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    plan: Counter[Pattern] = Counter()
    if left.get(capacity):
        plan[((capacity, 1),)] = left.pop(capacity)
    if left:
        lengths = np.array(sorted(left), np.int64)
        counts = np.array([left[n] for n in lengths.tolist()], np.float64)
        fractions = fractional_patterns(lengths, counts, capacity, steps)
        for pattern, amount in sorted(fractions.items(), key=lambda x: (-x[1], x[0])):
            whole = min(int(amount), *(left[length] // n for length, n in pattern))
            if whole:
                plan[pattern] += whole
                for length, n in pattern:
                    left[length] -= whole * n
        plan.update(best_fit({length: n for length, n in left.items() if n}, capacity))
    return plan


def places(plan: Counter[Pattern]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of places, ordered by length and first piece."""
    runs = []
    taken: Counter[int] = Counter()
    sequence = 0
    for pattern, times in sorted(plan.items()):
        offset = 0
        for length, each in pattern:
            runs.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "each", "sequence", "offset"), columns))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table with a ``length`` from 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.
    At most ``capacity * PARTS`` counts reach the driver.
    """
    columns = pieces.columns
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int"))
    counts = parted.groupBy("length", "_part").count().toPandas()
    table = np.zeros((capacity + 1, PARTS), np.int64)
    table[counts["length"], counts["_part"]] = counts["count"]
    before = np.cumsum(table, axis=1) - table
    totals = table.sum(1)
    runs = places(plan_sequences({n: int(totals[n]) for n in np.flatnonzero(totals).tolist()}, capacity))
    keys = (runs["length"] << 44) + runs["first"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "_part", "_number"))
            number = before[length, part] + number - 1
            run = np.searchsorted(keys, (length.astype(np.int64) << 44) + number, "right") - 1
            number -= runs["first"][run]
            each = runs["each"][run]
            sequence = runs["sequence"][run] + number // each
            offset = runs["offset"][run] + number % each * length
            own = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    numbered = parted.withColumn("_number", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*columns)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every document's ids in sequences of at most ``capacity`` tokens, using few of them.

    Reads ``doc_id`` and ``text``.  Returns a row for each piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  Null and empty texts have one piece, the end mark alone.  An
    empty table gives no rows; repeated rows are packed as often as they occur.
    """
    return pack_pieces(stage(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
