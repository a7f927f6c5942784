"""Byte-level BPE: texts to token ids and back.

Texts are split by the vocabulary's pattern; each match is encoded by itself.
A segment tree over the byte positions of a match holds, at its root, the
lowest rank of any pair of neighbours and the leftmost place it occurs.  A
merge changes three leaves, which costs a logarithmic number of updates.
Short matches are encoded together, one tree a row of a numpy array; matches
seen before come from a bounded table of finished ones.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hitrank.llm.batches import bounded
from hitrank.llm.text_arrays import BREAK, chunks, code_points, gather_runs, run_hashes

OTHER, LETTER, NUMBER, SPACE, END = range(5)

#: No pair: greater than any rank.
NONE = np.int64(2**62)

#: Matches of more bytes are encoded one by one, not kept.
LONGEST_KEPT = 64

#: Finished matches kept at once; beyond that the table starts anew.
MOST_KEPT = 1 << 20


class PairRanks:
    """Rank of a pair of token ids, which is the id of the token it merges into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(8, int(len(left) * 4).bit_length())
        self.keys = np.full((1 << self.bits) + 1, -1, np.int64)
        self.ranks = np.full((1 << self.bits) + 1, NONE, np.int64)
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` if it does not merge or a side is -1."""
        keys = (left << 32) | right
        keys[(left | right) < 0] = -1
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NONE)
        out[keys == -1] = NONE
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


def merge_rows(symbols: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Merge each row of token ids to the end; -1 marks places without a token.

    The width must be a power of two.  Row by row, node 1 of ``tree`` is the
    root and nodes ``width`` onward are the leaves; a leaf holds the rank of
    the pair starting there times the width, plus the place itself, so the
    least value is the leftmost pair of lowest rank.
    """
    n, width = symbols.shape
    pad = np.full((n, 1), -1, np.int64)
    flat = np.hstack([symbols, pad]).ravel()  # place `width` of a row: nothing
    places = np.arange(width)
    tree = np.full((n, 2 * width), NONE, np.int64)
    ranks = pairs.find(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(n, width - 1)
    tree[:, width:-1] = np.where(ranks < NONE, ranks * width + places[:-1], NONE)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    tree = tree.ravel()
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1)).ravel()
    before = np.tile(np.concatenate([[width], places]), (n, 1)).ravel()
    rows = np.arange(n)
    while True:
        best = tree[rows * (2 * width) + 1]
        rows, best = rows[best < NONE], best[best < NONE]
        if not len(rows):
            return flat.reshape(n, width + 1)[:, :-1]
        base, root = rows * (width + 1), rows * (2 * width)
        at, merged = best % width, best // width
        gone = after[base + at]
        right = after[base + gone]
        left = before[base + at]
        flat[base + at], flat[base + gone] = merged, -1
        after[base + at], before[base + right] = right, at
        right_rank = pairs.find(merged, flat[base + right])
        left_rank = pairs.find(flat[base + left], merged)
        nodes = [width + gone, width + at, np.where(left < width, width + left, width + at)]
        tree[root + nodes[0]] = NONE
        at_value = np.where(right_rank < NONE, right_rank * width + at, NONE)
        tree[root + nodes[1]] = at_value
        tree[root + nodes[2]] = np.where(left < width, np.where(left_rank < NONE, left_rank * width + left, NONE), at_value)
        for _ in range(width.bit_length() - 1):
            nodes = [node >> 1 for node in nodes]
            for node in nodes:
                two = root + 2 * node
                tree[root + node] = np.minimum(tree[two], tree[two + 1])


def merge_long(symbols: Sequence[int], rank_of: dict[tuple[int, int], int]) -> list[int]:
    """The same for one long match, on plain lists."""
    n = len(symbols)
    width = 1 << max(1, (n - 1).bit_length())
    none = (1 << 62, 0)
    tokens: list[int | None] = [*symbols, None]
    after, before = list(range(1, n + 1)) + [n], [-1, *range(n)]
    tree = [none] * (2 * width)
    for i in range(n - 1):
        if (rank := rank_of.get((tokens[i], tokens[i + 1]))) is not None:
            tree[width + i] = (rank, i)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(place: int, value: tuple[int, int]) -> None:
        node = width + place
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] is not none and tree[1] != none:
        merged, at = tree[1]
        gone = after[at]
        right, left = after[gone], before[at]
        tokens[at], tokens[gone] = merged, None
        after[at], before[right] = right, at
        put(gone, none)
        rank = rank_of.get((merged, tokens[right]))
        put(at, none if rank is None else (rank, at))
        if left >= 0:
            rank = rank_of.get((tokens[left], merged))
            put(left, none if rank is None else (rank, left))
    return [t for t in tokens[:n] if t is not None]


@dataclass
class Finished:
    """Token ids of matches by hash, in an open-addressing table."""

    bits: int = 22
    hashes: np.ndarray = field(init=False)
    numbers: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)
    counts: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)
    size: int = 0
    used: int = 0

    def __post_init__(self) -> None:
        self.hashes = np.zeros(1 << self.bits, np.uint64)
        self.numbers = np.zeros(1 << self.bits, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each match, or -1."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = self.hashes[slots]
        out = np.where(found == hashes, self.numbers[slots], -1)
        open_ = np.flatnonzero((found != hashes) & (found != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.hashes[slots[open_]]
            hit = found == hashes[open_]
            out[open_[hit]] = self.numbers[slots[open_[hit]]]
            open_ = open_[~hit & (found != 0)]
        return out

    def add(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Add matches whose hashes differ from each other and from those here."""
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        for name, more in (("starts", len(hashes)), ("counts", len(hashes)), ("ids", len(ids))):
            have = getattr(self, name)
            need = (self.used if name == "ids" else self.size) + more
            if need > len(have):
                setattr(self, name, np.concatenate([have, np.zeros(max(len(have), need - len(have)), have.dtype)]))
        self.starts[numbers] = self.used + np.cumsum(counts) - counts
        self.counts[numbers] = counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.size += len(hashes)
        self.used += len(ids)
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.hashes[slots] == 0
            self.hashes[slots[free]] = hashes[free]
            placed = self.hashes[slots] == hashes
            self.numbers[slots[placed]] = numbers[placed]
            hashes, numbers = hashes[~placed], numbers[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; build it once a Python process."""

    def __init__(self, tokens: dict[int, bytes], merges: Iterable[tuple[int, int, int]]) -> None:
        """``tokens``: bytes by id.  ``merges``: left id, right id, merged id; a lower merged id merges first."""
        left, right, merged = np.array(list(merges), np.int64).reshape(-1, 3).T
        self.pairs = PairRanks(left, right, merged)
        self.rank_of = dict(zip(zip(left.tolist(), right.tolist()), merged.tolist()))
        id_of = {token: i for i, token in tokens.items()}
        self.byte_ids = np.array([id_of[bytes([b])] for b in range(256)], np.int64)
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_lengths = np.array([len(t) for t in ordered], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.classes = character_classes()
        self.finished = Finished()

    @classmethod
    def from_ranks(cls, path: str) -> BytePairEncoder:
        """From lines of a base64 token and its rank; any two tokens that join to a token merge."""
        with open(path, "rb") as lines:
            rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = (
            (rank_of[token[:i]], rank_of[token[i:]], rank)
            for token, rank in rank_of.items()
            for i in range(1, len(token))
            if token[:i] in rank_of and token[i:] in rank_of
        )
        return cls({rank: token for token, rank in rank_of.items()}, merges)

    @classmethod
    def from_json(cls, path: str) -> BytePairEncoder:
        """From a tokenizer file with a vocabulary and a list of merges in order of rank."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Bytes that print stand for themselves there, the others for the characters from 256 on.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printing}
        byte_of |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printing)))}
        vocabulary = model["vocab"]
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        return cls(tokens, ((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and where each text's ids end.  Null counts as empty."""
        counts = np.zeros(len(texts), np.int64)
        parts = []
        for pieces, owners in chunks(texts):
            ids, piece_counts = self._encode_chunk(pieces)
            parts.append(ids)
            np.add.at(counts, owners, piece_counts)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), np.cumsum(counts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, joined, and how many each id has."""
        lengths = self.token_lengths[ids]
        return gather_runs(self.token_bytes, self.token_starts[ids], lengths), lengths

    def _encode_chunk(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = code_points(texts)
        starts = match_starts(codes, self.classes)
        ends = np.append(starts[1:], len(codes))
        is_match = codes[starts] != BREAK
        text_of = (np.cumsum(~is_match))[is_match]
        starts, ends = starts[is_match], ends[is_match]
        hashes = run_hashes(codes, starts, ends)
        numbers = self.finished.find(hashes)
        new = np.flatnonzero(numbers < 0)
        long_ids: dict[int, list[int]] = {}
        if len(new):
            if self.finished.size + len(new) > MOST_KEPT:
                self.finished = Finished()
                new = np.arange(len(hashes))
            _, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            self._learn(codes, starts[first], ends[first], hashes[first])
            numbers = self.finished.find(hashes)
            for i in np.flatnonzero(numbers < 0).tolist():
                match = codes[starts[i] : ends[i]].tobytes().decode("utf-32-le").encode()
                long_ids[i] = merge_long(self.byte_ids[np.frombuffer(match, np.uint8)].tolist(), self.rank_of)
        counts = self.finished.counts[numbers]
        id_starts = self.finished.starts[numbers]
        pool = self.finished.ids
        if long_ids:
            where = np.fromiter(long_ids, np.int64)
            counts[where] = [len(x) for x in long_ids.values()]
            id_starts[where] = len(pool) + np.cumsum(counts[where]) - counts[where]
            pool = np.concatenate([pool, np.fromiter((i for x in long_ids.values() for i in x), np.uint32)])
        ids = gather_runs(pool, id_starts, counts)
        return ids, np.bincount(text_of, counts, len(texts)).astype(np.int64)

    def _learn(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode those matches of at most ``LONGEST_KEPT`` bytes and keep them."""
        short = ends - starts <= LONGEST_KEPT
        starts, lengths, hashes = starts[short], (ends - starts)[short], hashes[short]
        chars = gather_runs(codes, starts, lengths)
        data = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        sizes = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
        if not len(lengths):
            return
        sizes = np.add.reduceat(sizes, np.cumsum(lengths) - lengths)
        byte_starts = np.cumsum(sizes) - sizes
        for width in (2, 4, 8, 16, 32, LONGEST_KEPT):
            rows = np.flatnonzero((sizes <= width) & ((sizes > width // 2) | (width == 2)))
            if not len(rows):
                continue
            places = np.arange(width)
            inside = places < sizes[rows, None]
            symbols = np.full((len(rows), width), -1, np.int64)
            symbols[inside] = self.byte_ids[gather_runs(data, byte_starts[rows], sizes[rows])]
            symbols = merge_rows(symbols, self.pairs)
            kept = symbols >= 0
            self.finished.add(hashes[rows], kept.sum(1), symbols[kept].astype(np.uint32))


def character_classes() -> np.ndarray:
    """Class of each code point, by the Unicode tables of the tokenizer library itself."""
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    classes[BREAK] = END
    return classes


def match_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    r"""Where the matches of the split pattern start; each ``BREAK`` is one by itself.

    The pattern: ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    kinds = classes[codes]
    start = np.ones(len(codes) + 3, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=start[1 : len(codes)])
    start[: len(codes)][kinds == END] = True
    # The last white space before a word is a match by itself; a plain space joins the word.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    # An apostrophe that begins a match takes a short ending with it.
    quote = np.flatnonzero(codes == 39)
    quote = quote[start[quote]]
    one, two = codes[np.minimum(quote + 1, len(codes) - 1)], codes[np.minimum(quote + 2, len(codes) - 1)]
    taken = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for ending in ("re", "ve", "ll"):
        taken[(one == ord(ending[0])) & (two == ord(ending[1]))] = 2
    quote, taken = quote[taken > 0], taken[taken > 0]
    start[quote + 1] = False
    start[quote + 1 + taken] = True
    return np.flatnonzero(start[: len(codes)])


@cache
def ranks_encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, made once a Python process."""
    return BytePairEncoder.from_ranks(path)


@cache
def json_encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, made once a Python process."""
    return BytePairEncoder.from_json(path)


def encode_texts(df: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by the array ``ids`` of its whole text's token ids.

    Null and empty texts have an empty array.  Other columns stay as they are.
    """
    others = [c for c in df.columns if c not in (text, ids)]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ranks_encoder(ranks_file)
        for batch in bounded(batches, text):
            values, ends = encoder.encode(batch.column(text).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists], [*others, ids])

    return df.select(*others, text).mapInArrow(encode, _schema(df, others, f"`{ids}` array<int>"))


def decode_ids(df: DataFrame, ranks_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the binary column ``decoded`` with the bytes that ``ids`` stand for; null ids give none."""
    others = [c for c in df.columns if c != decoded]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ranks_encoder(ranks_file)
        for batch in bounded(batches, ids):
            column = batch.column(ids)
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, lengths = encoder.decode(column.flatten().to_numpy(zero_copy_only=False))
            sizes = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
            values = pa.BinaryArray.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
            )
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), values], [*others, decoded])

    return df.select(*others).mapInArrow(decode, _schema(df, others, f"`{decoded}` binary"))


def _schema(df: DataFrame, columns: list[str], more: str) -> str:
    return ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns), more])
