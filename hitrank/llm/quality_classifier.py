"""Quality classifier on supervised subword embeddings.

Every word and every run of a few characters is hashed to one of a fixed
number of vectors.  A document is the average of its vectors; a softmax layer
turns it into a probability.  Vectors and layer are learned together by
stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame

from hitrank.llm.samples import add_score, labelled_features
from hitrank.llm.text_arrays import BREAK, chunks, code_points, gather_runs, hashes_between, running_sums, runs

#: Vectors, their length, and the numbers of characters in a run.
BITS, SIZE, GRAMS = 17, 8, (3, 4)

#: Most labelled documents of each class that are learned from, and passes over them.
SAMPLE, PASSES = 2000, 5

#: Stands for a word, and for each of its characters, that repeats the word before it.
REPEATED = 0

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def subwords(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and vector numbers of the character runs and words in ``codes``."""
    breaks = np.flatnonzero(codes == BREAK)
    codes = codes.astype(np.uint32)
    starts, ends = runs((codes > 32) & (codes != BREAK))
    words = (hashes_between(running_sums(codes), starts, ends) >> np.uint64(64 - BITS)).astype(np.int32)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    words[again] = REPEATED
    yield starts, words
    inside = gather_runs(np.arange(len(codes)), starts[again], ends[again] - starts[again])
    for n in GRAMS:
        if len(codes) <= n:
            continue
        hashed = codes[: len(codes) - n + 1] * _FACTORS[0]
        for k in range(1, n):
            hashed = hashed ^ (codes[k : len(codes) - n + 1 + k] * _FACTORS[k])
        hashed = (hashed ^ (hashed >> np.uint32(15))) * _FACTORS[0]
        numbers = (hashed >> np.uint32(32 - BITS)).astype(np.int32)
        numbers[inside[inside < len(numbers)]] = REPEATED
        across = (breaks[:, None] - np.arange(n)).ravel()
        numbers[across[(across >= 0) & (across < len(numbers))]] = -1  # runs over the end of a text
        places = np.flatnonzero(numbers >= 0)
        yield places, numbers[places]


def document_subwords(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the numbers of its vectors followed by how often each occurs."""
    for text in texts:
        counts = np.zeros(1 << BITS, np.int32)
        for pieces, _ in chunks([text]):
            for _, numbers in subwords(code_points(pieces)):
                counts += np.bincount(numbers, minlength=1 << BITS).astype(np.int32)
        used = np.flatnonzero(counts)
        yield np.concatenate([used, counts[used]]).astype(np.int32)


def learn(features: list[np.ndarray], labels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log-odds that each vector adds when a document has it alone, then those of an empty document.

    Averages are linear, so the softmax of a document's average is the
    logistic function of the average of these.
    """
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (1 << BITS, SIZE))
    layer, bias = random.normal(0, 0.1, (SIZE, 2)), np.log(np.maximum(shares, 1e-3))
    if len(set(labels.tolist())) < 2:
        return np.append(np.zeros(1 << BITS), bias[1] - bias[0])
    weight_of_class = shares / np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)
    squares = [np.full(vectors.shape, 1e-6), np.full(layer.shape, 1e-6), np.full(2, 1e-6)]
    filled = np.array([i for i, f in enumerate(features) if len(f)])
    for _ in range(PASSES):
        for batch in np.array_split(random.permutation(filled), max(1, len(filled) // 32)):
            halves = [features[i].reshape(2, -1) for i in batch]
            numbers = np.concatenate([h[0] for h in halves])
            part = np.concatenate([h[1] / h[1].sum() for h in halves])
            owner = np.repeat(np.arange(len(batch)), [h.shape[1] for h in halves])
            edges = np.flatnonzero(np.diff(owner, prepend=-1))
            average = np.add.reduceat(vectors[numbers] * part[:, None], edges)
            logits = average @ layer + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.eye(2)[labels[batch]]) * weight_of_class[labels[batch]][:, None] / len(batch)
            back = error @ layer.T
            used, place = np.unique(numbers, return_inverse=True)
            change = np.stack([np.bincount(place, part * back[owner, k]) for k in range(SIZE)], axis=1)
            for values, slope, square, at in (
                (vectors, change, squares[0], used), (layer, average.T @ error, squares[1], slice(None)), (bias, error.sum(0), squares[2], slice(None))
            ):
                square[at] += slope**2
                values[at] -= 0.1 * slope / np.sqrt(square[at])
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def score_texts(texts: list[str | None], odds: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each whole text."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for pieces, owners in chunks(texts):
        codes = code_points(pieces)
        ends = np.flatnonzero(codes == BREAK)
        for places, numbers in subwords(codes):
            edges = np.append(0, np.searchsorted(places, ends))
            running = np.append(0, np.cumsum(odds[numbers]))
            np.add.at(sums, owners, np.diff(running[edges]))
            np.add.at(counts, owners, np.diff(edges))
    return 1 / (1 + np.exp(-(sums / np.maximum(counts, 1) + odds[-1])))


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE, examples: DataFrame | None = None, column: str = "score"
) -> DataFrame:
    """``docs`` with the new ``column``, the probability that ``labels.quality`` is 1.

    Learns from at most ``sample`` documents of each class whose labels meet
    ``usable``, with their texts in ``examples`` or else in ``docs``; every
    text is scored whole.  Null and empty texts get the
    usual odds; so does every text if only one class is labelled.
    """
    odds = learn(*labelled_features(docs if examples is None else examples, labels, "quality", usable, sample, document_subwords))
    return add_score(docs, lambda texts: score_texts(texts, odds), column)
