"""Whole batches of texts as numpy arrays: code points, runs and hashes.

Text operators that must run in Python work on one array for many texts, so
that their cost for a character is a few machine operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Stands after each text in an array of code points; no valid text holds it.
BREAK = 0xD800

#: Characters handled at once.  Longer texts are cut where a word ends.
CHUNK_CHARS = 1 << 20

_CUT = re.compile(r"(?<=\S)(?= )")


def chunks(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[list[str], list[int]]]:
    """Groups of pieces of about ``limit`` characters, with the index of each piece's text.

    Null counts as empty.  A text is cut only if it is longer than ``limit``,
    and only between a character and a following space.
    """
    pieces: list[str] = []
    owners: list[int] = []
    size = 0
    for index, text in enumerate(texts):
        text = text or ""
        start = 0
        while True:
            cut = _CUT.search(text, start + limit) if len(text) - start > limit else None
            end = cut.start() if cut else len(text)
            pieces.append(text[start:end])
            owners.append(index)
            size += end - start
            if size >= limit:
                yield pieces, owners
                pieces, owners, size = [], [], 0
            if end == len(text):
                break
            start = end
    if pieces:
        yield pieces, owners


def code_points(texts: Sequence[str]) -> np.ndarray:
    """Code points of all texts, each text followed by ``BREAK``."""
    joined = "\ud800".join(texts) + "\ud800"
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def gather_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[s:s + n]`` for each pair of ``starts`` and ``lengths``, joined."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return pool[:0]
    index = np.repeat(starts - (ends - lengths), lengths)
    index += np.arange(len(index))
    return pool[index]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread unsigned 64-bit hash of each value."""
    x = values.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x5851F42D4C957F2D
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def running_sums(codes: np.ndarray) -> np.ndarray:
    """What ``hashes_between`` needs to hash any run of ``codes``."""
    powers, _ = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes) * powers[: len(codes)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters of each run from ``starts`` up to ``ends``, never zero."""
    hashes = mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])
    hashes[hashes == 0] = 1
    return hashes


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``hashes_between`` for one set of runs."""
    return hashes_between(running_sums(codes), starts, ends)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``inside`` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edges[::2], edges[1::2]


def text_of_places(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which text of ``code_points`` each place belongs to."""
    return np.searchsorted(np.flatnonzero(codes == BREAK), places)
