"""Alignment of two vocabularies on made-up texts, against the libraries and a plain count of shared ends."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from hitrank.llm import token_alignment
from hitrank.llm.byte_pair import json_encoder
from hitrank.llm.staging import stage

TEXTS = [  # made up
    "Hello world, it's  fine", None, "", "  ", "日本語 text é <|endoftext|> <s> </s>", "y" * 300, "a\n\n b\t c ", " x",
    "\x00a ▁b", "  double", "ﬁ　x", "emoji 😀 ok", "xxxxx ", "the cat and the other cat, untokenized", "the cat and the other cat, untokenized",
]
SCHEMA = "text string, doc_id long, links string, n_best int"


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text, files):
    """Token counts, groups and links of one text, from the two libraries and sets of byte offsets."""
    import sentencepiece
    from tokenizers import Tokenizer

    if not text:
        return 0, 0, "", Counter()
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_bytes = [json_encoder(files[0]).decode(np.array([i]))[0].tobytes() for i in a]
    b_bytes = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, "", Counter()
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes))
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
        links[a[x - 1], b[y - 1]] += 1
        i, j = x, y
    return len(a), len(b), ";".join(groups), links


def test_alignment_and_counts_equal_a_plain_version(spark, files):
    docs = spark.createDataFrame([(t, i, "kept out", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    aligned = stage(token_alignment.align_tokens(docs, *files), "aligned")
    expected = [plain_alignment(t, files) for t in TEXTS]
    total = sum((links for *_, links in expected), Counter())
    highest = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    found = {r["doc_id"]: r for r in aligned.collect()}
    rated = {r["doc_id"]: r for r in token_alignment.rate_links(aligned).collect()}
    assert len(found) == len(rated) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["groups"]) == (n_a, n_b, groups)
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == dict(links)
        assert rated[i]["n_links"] == sum(links.values()) == row["n_groups"]
        assert rated[i]["n_best"] == sum(n for pair, n in links.items() if total[pair] == highest[pair[1]])
        assert rated[i]["count_sum"] == sum(n * total[pair] for pair, n in links.items())


def test_no_rows_and_rows_without_text_have_no_links(spark, files):
    docs = spark.createDataFrame([(None, None, None, None)], SCHEMA)
    rated = [token_alignment.rate_links(stage(token_alignment.align_tokens(d, *files), "aligned")).collect() for d in (docs.limit(0), docs)]
    assert rated[0] == [] and [(r["n_a"], r["n_links"], r["n_best"], r["count_sum"]) for r in rated[1]] == [(0, 0, 0, 0)]


def test_memory_of_windows_and_words_starts_anew(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "MOST_REMEMBERED", 3)
    encoder = token_alignment.PieceEncoder(files[1])
    first = encoder.encode([" one two three four five"])[0].tolist()
    encoder.encode([" six seven"])
    assert len(encoder.known) == 2 and encoder.encode([" one two three four five"])[0].tolist() == first
