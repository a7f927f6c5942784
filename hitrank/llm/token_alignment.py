"""Alignment of two tokenizers' ids over the same texts, for moving a model from one vocabulary to another.

A byte-level BPE and a piece vocabulary with space marks both encode a whole
text.  Where a token of each starts with a space at the same byte, the tokens
before them end together.  These anchors cut a text into short windows,
mostly one word each.  How the ids of a window align depends on nothing else,
so each pair of id tuples is worked out once and looked up from then on.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import bounded
from hitrank.llm.byte_pair import json_encoder
from hitrank.llm.text_arrays import gather_runs, hashes_between, mix, running_sums

#: Windows remembered at once; beyond that the memory starts anew.
MOST_REMEMBERED = 400_000

#: Windows of more bytes of ids are aligned anew each time.
LONGEST_REMEMBERED = 256

SPACE = ord(" ")

#: Stands between the ids of a window's two sides; no id has this value.
_BETWEEN = b"\xff" * 4

#: A word and the spaces before it.
_WORD = re.compile(" +[^ ]*")

Group = tuple[Sequence[int], Sequence[int]]


class PieceEncoder:
    """Encodes with a piece vocabulary, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        data = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = np.array([len(d) for d in data], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(data), np.uint8)
        self.space = self.model.piece_to_id("▁")
        if any(" " in d.lstrip(b" ").decode(errors="replace") for d in data):
            raise ValueError(f"{path} has pieces with a space inside, so words cannot be encoded one by one")
        self.forget()

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self.known: dict[str, int] = {}
        self.word_ids = array("q")
        self.word_ends = array("q", [0])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and where each text's ids end.  Each text starts with a space.

        No piece has a space after another character, so a word with the
        spaces before it is encoded alike wherever it stands.
        """
        numbers: list[int] = []
        word_ends = []
        if len(self.known) > MOST_REMEMBERED:
            self.forget()
        for text in texts:
            words = _WORD.findall(text)
            new = list({word for word in words if word not in self.known})
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            for ids in self.model.encode([word[1:] for word in new], num_threads=1):  # the model adds the first space itself
                self.word_ids.extend(ids or [self.space])
                self.word_ends.append(len(self.word_ids))
            numbers += map(self.known.__getitem__, words)
            word_ends.append(len(numbers))
        ends = np.array(self.word_ends)
        which = np.array(numbers, np.int64)
        counts = ends[which + 1] - ends[which]
        return gather_runs(np.array(self.word_ids), ends[which], counts), np.append(0, np.cumsum(counts))[word_ends]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, joined, and how many each id has."""
        lengths = self.lengths[ids]
        return gather_runs(self.bytes, self.starts[ids], lengths), lengths


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a piece vocabulary, made once a Python process."""
    return PieceEncoder(path)


def align_window(a: Sequence[int], b: Sequence[int], a_lengths: Sequence[int], b_lengths: Sequence[int]) -> list[Group]:
    """Cut two id sequences over the same bytes wherever a token of each ends."""
    groups = []
    i = j = a_end = b_end = a_first = b_first = 0
    while i < len(a):
        a_end += a_lengths[i]
        i += 1
        while b_end < a_end:
            b_end += b_lengths[j]
            j += 1
        if a_end == b_end:
            groups.append((a[a_first:i], b[b_first:j]))
            a_first, b_first = i, j
    return groups


class Windows:
    """Finished alignments of windows: their groups as text, and the ids that end together."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.links = array("q")  # the id of ``a`` in the upper half, that of ``b`` in the lower
        self.link_ends = array("q", [0])

    def find(self, a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray, cuts: Iterable[tuple[int, ...]]) -> np.ndarray:
        """The number of each window of the ids ``a`` and ``b``; new ones are aligned.

        ``cuts`` has the start and end of each window in ``a`` and in ``b``.
        """
        a_bytes, b_bytes = a.astype("<i4").tobytes(), b.astype("<i4").tobytes()
        numbers = array("q")
        for s, e, u, v in cuts:
            key = a_bytes[4 * s : 4 * e] + _BETWEEN + b_bytes[4 * u : 4 * v]
            number = self.numbers.get(key)
            if number is None:
                number = len(self.groups)
                self._add(a[s:e].tolist(), b[u:v].tolist(), a_lengths[s:e], b_lengths[u:v])
                if len(key) <= LONGEST_REMEMBERED:
                    self.numbers[key] = number
            numbers.append(number)
        return np.array(numbers)

    def _add(self, a: list[int], b: list[int], a_lengths: np.ndarray, b_lengths: np.ndarray) -> None:
        if len(a) == 1 or len(b) == 1:  # only the ends are shared
            found = [(a, b)]
        else:
            found = align_window(a, b, a_lengths.tolist(), b_lengths.tolist())
        self.groups.append(";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found]))
        self.links.extend([x[-1] << 32 | y[-1] for x, y in found])
        self.link_ends.append(len(self.links))

    def forget(self) -> None:
        """Start anew once there are many windows, so that memory stays bounded."""
        if len(self.groups) > MOST_REMEMBERED:
            self.__init__()


@cache
def windows_of(byte_level_file: str, piece_file: str) -> Windows:
    """The windows of two vocabularies that this Python process has aligned."""
    return Windows()


def shared_places(a_starts: np.ndarray, b_starts: np.ndarray, a_marked: np.ndarray, b_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marked tokens of both sides that start at the same byte."""
    a, b = np.flatnonzero(a_marked), np.flatnonzero(b_marked)
    at = np.minimum(np.searchsorted(b_starts[b], a_starts[a]), len(b) - 1)
    shared = b_starts[b[at]] == a_starts[a]
    return a[shared], b[at[shared]]


def _texts_kept_by_both(texts: list[str], sides: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Whether the tokens of both sides spell out each text."""
    kept = np.ones(len(texts), bool)
    for data, lengths, _, ends in sides:
        byte_ends = np.append(0, np.cumsum(lengths))[np.append(0, ends)].tolist()
        joined = data.tobytes()
        for i, text in enumerate(texts):
            kept[i] &= joined[byte_ends[i] : byte_ends[i + 1]] == text.encode()
    return kept


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``a`` is the byte-level vocabulary, ``b`` the piece vocabulary; both
    encode the text with a space before it.  ``groups`` lists the ids between
    shared ends, as ``a1,a2|b1;a3|b2,b3``.  ``links`` has each different pair
    of ids ``a`` and ``b`` that end together, and how often (``n``).

    Null and empty texts, and texts that either vocabulary does not
    reproduce, have no tokens.  Rows that repeat, or have no ``doc_id``, give
    rows of their own; other columns are left out.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = json_encoder(byte_level_file), piece_encoder(piece_file)
        windows = windows_of(byte_level_file, piece_file)
        for batch in bounded(batches, "text", 2_000_000):
            values = batch.column("text").to_pylist()
            rows = np.array([i for i, t in enumerate(values) if t], np.int64)
            texts = [" " + values[i] for i in rows]
            sides = []
            for encoder in encoders:
                ids, ends = encoder.encode(texts)
                ids = ids.astype(np.int64)
                sides.append((*encoder.decode(ids), ids, ends))
            kept = _texts_kept_by_both(texts, sides)
            windows.forget()
            yield _aligned(batch.column("doc_id"), rows[kept], [_only(kept, *side) for side in sides], windows)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
    )


def _only(kept: np.ndarray, data: np.ndarray, lengths: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids, their lengths, whether they start with a space, and how many each kept text has."""
    counts = np.diff(ends, prepend=0)
    chosen = np.repeat(kept, counts)
    marked = data[np.minimum(np.cumsum(lengths) - lengths, max(len(data) - 1, 0))] == SPACE if len(data) else np.zeros(0, bool)
    return ids[chosen], lengths[chosen], marked[chosen], counts[kept]


def _aligned(doc_ids: pa.Array, rows: np.ndarray, sides: list[tuple[np.ndarray, ...]], windows: Windows) -> pa.RecordBatch:
    """The result for all ``doc_ids``; only ``rows`` have tokens."""
    (a, a_lengths, a_marked, n_a), (b, b_lengths, b_marked, n_b) = sides
    numbers = first = np.zeros(0, np.int64)
    if len(rows):
        first, b_first = shared_places(np.cumsum(a_lengths) - a_lengths, np.cumsum(b_lengths) - b_lengths, a_marked, b_marked)
        a_cuts, b_cuts = np.append(first, len(a)), np.append(b_first, len(b))
        # Windows that repeat within the batch are looked up once.
        hashes = mix(hashes_between(running_sums(a), a_cuts[:-1], a_cuts[1:])) ^ hashes_between(running_sums(b), b_cuts[:-1], b_cuts[1:])
        _, new, same = np.unique(hashes, return_index=True, return_inverse=True)
        numbers = windows.find(a, b, a_lengths, b_lengths, zip(*(c[new + k].tolist() for c in (a_cuts, b_cuts) for k in (0, 1))))[same]
    # Every text starts with a space, so its first token starts a window.
    cuts = np.searchsorted(first, np.append(0, np.cumsum(n_a)))
    groups = [""] * len(doc_ids)
    for row, s, e in zip(rows.tolist(), cuts.tolist(), cuts[1:].tolist()):
        groups[row] = ";".join([windows.groups[n] for n in numbers[s:e].tolist()])
    ends = np.array(windows.link_ends)
    sizes = ends[numbers + 1] - ends[numbers]
    pairs = gather_runs(np.array(windows.links), ends[numbers], sizes)
    owner = np.repeat(np.repeat(rows, np.diff(cuts)), sizes)
    n_groups = np.bincount(owner, minlength=len(doc_ids))
    codes, code = np.unique(pairs, return_inverse=True)
    held, times = np.unique(owner * max(len(codes), 1) + code, return_counts=True)
    owner, pairs = held // max(len(codes), 1), codes[held % max(len(codes), 1)]
    links = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)], ["a", "b", "n"]
    )
    ends = np.cumsum(np.bincount(owner, minlength=len(doc_ids)))
    totals = np.zeros((2, len(doc_ids)), np.int64)
    totals[:, rows] = n_a, n_b
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(totals[0]), pa.array(totals[1]), pa.array(n_groups.astype(np.int64)), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), links)],
        ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` end together in all texts: ``n``.

    One of the two tokens ends with the other, so the vocabularies bound the
    number of rows, whatever the size of the corpus.
    """
    links = aligned.select(F.explode("links").alias("link"))
    return links.groupBy("link.a", "link.b").agg(F.sum("link.n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``; other columns stay.

    ``aligned`` is a stored table, as it is read twice.  ``n_best`` counts the
    links whose pair is the most frequent one of its ``b`` in all texts, ties
    included; ``count_sum`` adds up the frequencies of all links.
    """
    counts = link_counts(aligned).toArrow()
    a, b, n = (counts.column(c).to_numpy() for c in ("a", "b", "n"))
    pairs = (a.astype(np.int64) << 32) | b
    order = np.argsort(pairs)
    highest = np.zeros(int(b.max()) + 1 if len(b) else 1, np.int64)
    np.maximum.at(highest, b, n)
    pairs, n, best = pairs[order], n[order], (n == highest[b])[order]
    names = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("links")
            links = column.flatten()
            found_a, found_b, times = (links.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
            at = np.searchsorted(pairs, (found_a << 32) | found_b)
            ends = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            sums = [np.append(0, np.cumsum(x))[ends] for x in (times, times * best[at], times * n[at])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(np.diff(s)) for s in sums)], [*names, "n_links", "n_best", "count_sum"]
            )

    schema = "".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}, " for c in names)
    return aligned.select(*names, "links").mapInArrow(rate, f"{schema}n_links long, n_best long, count_sum long")
