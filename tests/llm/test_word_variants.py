"""Spelling variants of made-up words, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hitrank.llm import word_variants


def one_error(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {w: [v for v in counts if one_error(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= word_variants.TIMES * counts[word]:
            forms[word] = best
    out = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root
    return out


@pytest.fixture(scope="module")
def counts():
    """Words over few letters, so that many are near each other, some with rare ones in place of common ones."""
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(3, 8))) for _ in range(700)}
    return {w: draw.choice([1, 1, 2, 9, 10, 95, 100, 1000]) for w in sorted(words)}


@pytest.mark.parametrize("block", [word_variants.BLOCK, 40])
def test_near_words_and_forms_equal_all_pairs(spark, counts, block, monkeypatch):
    monkeypatch.setattr(word_variants, "BLOCK", block)  # small blocks: groups are dealt out over several tasks
    table = word_variants.stage(spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long"), "words")
    found = word_variants.add_roots(word_variants.stage(word_variants.variants(table), "variants")).collect()
    assert len(found) == len(counts)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == plain_variants(counts)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(word_variants, "MOST_COUNTED", 2)
    texts = ["Étranger étranger ABCDEFG abcdefg_abcdefgh", None, "", "short", "abcdefg" + " x" * 5000 + " ABCdefg"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r["word"]: r["n"] for r in word_variants.count_words(docs).collect()}
    assert found == Counter({"Étranger": 1, "étranger": 1, "abcdefg": 4, "abcdefgh": 1})


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert word_variants.spelling_variants(docs).collect() == []
