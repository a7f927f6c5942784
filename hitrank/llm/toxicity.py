"""Toxicity by a factorization machine over hashed terms.

Terms are words in lower case and their beginnings, so that an ending does
not hide a stem.  Besides a weight, each term has a short vector; the product
of two terms' vectors is what their meeting in one text adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame

from hitrank.llm.samples import add_score, labelled_features
from hitrank.llm.text_arrays import chunks, code_points, hashes_between, running_sums, runs, text_of_places

#: Hash values of terms, terms kept, length of a term's vector, and characters in a beginning.
BITS, TERMS, SIZE, BEGINNINGS = 20, 4096, 6, (4, 5, 6, 7)

#: A term is learned if its rates in the two classes are so many deviations apart, by itself or among the texts with another term.
TELLING, TELLING_TOGETHER = 3, 6

#: The most frequent terms, which are tried together, and the fewest texts of a class that must have a term for that.
FREQUENT, LEAST = 1500, 20

#: Most labelled documents of each class that are learned from, and passes over them.
SAMPLE, PASSES = 3000, 20


@cache
def lower_letters() -> np.ndarray:
    """For each code point its lower-case form, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x30000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash value of every term."""
    codes = code_points(texts)
    letters = lower_letters()[codes]
    starts, ends = runs(letters > 0)
    sums = running_sums(letters)
    owner = text_of_places(codes, starts)
    parts = [hashes_between(sums, starts, ends)]
    owners = [owner]
    for n in BEGINNINGS:
        longer = ends - starts > n
        parts.append(hashes_between(sums, starts[longer], starts[longer] + n))
        owners.append(owner[longer])
    return np.concatenate(owners), (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)


def document_terms(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The different terms of each text."""
    for text in texts:
        yield np.unique(np.concatenate([terms(pieces)[1] for pieces, _ in chunks([text])])).astype(np.int32)


class FactorizationMachine:
    """``number`` maps a hash value to its term, or to the last row, which is all zero."""

    def __init__(self, number: np.ndarray, bias: float) -> None:
        self.number = number
        self.bias = bias
        self.weights = np.zeros(TERMS + 1)
        self.vectors = np.zeros((TERMS + 1, SIZE))

    def margins(self, owner: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each of ``n`` documents, and the sums of their terms' vectors."""
        sums = np.stack([np.bincount(owner, self.vectors[term, k], n) for k in range(SIZE)], axis=1)
        squares = np.bincount(owner, (self.vectors[term] ** 2).sum(1), n)
        return self.bias + np.bincount(owner, self.weights[term], n) + ((sums**2).sum(1) - squares) / 2, sums

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        seen = []
        for pieces, owners in chunks(texts):
            owner, value = terms(pieces)
            term = self.number[value]
            kept = term < TERMS
            seen.append(np.unique(np.array(owners)[owner[kept]] * (TERMS + 1) + term[kept]))
        both = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.int64)
        margins, _ = self.margins(both // (TERMS + 1), both % (TERMS + 1), len(texts))
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def telling_together(features: list[np.ndarray], labels: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Frequent terms whose rate differs between the classes among the texts that have some other term.

    Such a term may be as common in both classes, and yet decide together with the other one.
    """
    frequent = np.argsort(-found, kind="stable")[:FREQUENT]
    place = np.full(len(found), -1)
    place[frequent] = np.arange(len(frequent))
    has = np.zeros((len(features), len(frequent)), np.float32)
    for row, terms_of_text in zip(has, features):
        own = place[terms_of_text]
        row[own[own >= 0]] = 1
    with_both = [has[labels == k].T @ has[labels == k] for k in (0, 1)]
    texts = [np.maximum(np.diag(pairs), 1)[:, None] for pairs in with_both]
    common = (with_both[0] + with_both[1] + 1) / (texts[0] + texts[1] + 2)
    apart = np.abs(with_both[1] / texts[1] - with_both[0] / texts[0]) / np.sqrt(common * (1 - common) * (1 / texts[0] + 1 / texts[1]))
    apart[np.minimum(*texts).ravel() < LEAST] = 0
    return frequent[(apart > TELLING_TOGETHER).any(0)]


def learn(features: list[np.ndarray], labels: np.ndarray, shares: np.ndarray) -> FactorizationMachine:
    """Keep the terms that tell the classes apart best, then learn weights and vectors by gradient descent."""
    share = min(max(float(shares[1]), 1e-3), 1 - 1e-3)
    number = np.full(1 << BITS, TERMS, np.int32)
    machine = FactorizationMachine(number, float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return machine
    sizes = np.bincount(labels, minlength=2)
    found = [np.bincount(np.concatenate([f for f, y in zip(features, labels) if y == k]), minlength=1 << BITS) for k in (0, 1)]
    rate = [(found[k] + 0.5) / (sizes[k] + 1) for k in (0, 1)]
    both = (found[0] + found[1] + 1) / (sizes.sum() + 2)
    telling = (rate[1] - rate[0]) / np.sqrt(both * (1 - both) * (1 / sizes[0] + 1 / sizes[1]))
    best = np.argsort(-np.abs(telling), kind="stable")[:TERMS]
    best = best[np.abs(telling[best]) > TELLING]
    together = np.setdiff1d(telling_together(features, labels, found[0] + found[1]), best)
    best = np.append(best[: TERMS - len(together)], together)
    number[best] = np.arange(len(best))
    random = np.random.default_rng(7)
    machine.vectors[: len(best)] = random.normal(0, 0.02, (len(best), SIZE))
    importance = np.array([1 - share, share]) / (sizes / sizes.sum())
    rows = [t[t < TERMS] for t in (number[f] for f in features)]
    squares = [np.full(machine.weights.shape, 1e-4), np.full(machine.vectors.shape, 1e-2)]
    for _ in range(PASSES):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            term = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            margins, sums = machine.margins(owner, term, len(batch))
            chance = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            error = (chance - labels[batch]) * importance[labels[batch]] / len(batch)
            machine.bias -= 0.01 * error.sum()
            error = error[owner]
            slopes = [
                np.bincount(term, error, TERMS + 1) + 1e-5 * machine.weights,
                np.stack([np.bincount(term, error * (sums[owner, k] - machine.vectors[term, k]), TERMS + 1) for k in range(SIZE)], axis=1)
                + 1e-4 * machine.vectors,
            ]
            for values, slope, square in zip((machine.weights, machine.vectors), slopes, squares):
                square += slope**2
                values -= 0.05 * slope / np.sqrt(square)
    return machine


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE, column: str = "score") -> DataFrame:
    """``docs`` with the new ``column``, the probability that ``labels.toxic`` is 1.

    Learns from at most ``sample`` documents of each class whose labels meet
    ``usable``; every text is scored whole.  Null and empty texts get the
    usual odds; so does every text if only one class is labelled.
    """
    machine = learn(*labelled_features(docs, labels, "toxic", usable, sample, document_terms))
    return add_score(docs, machine.score, column)
