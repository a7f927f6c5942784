"""The queries over whole tables, against plain versions of what they return."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from hitrank.llm import queries
from hitrank.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


def _texts(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()}


def _counts(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_every_document_is_counted_whole(spark, tables):
    found = queries.ruled_documents(spark, tables).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in found} == {i: _counts(t) for i, t in _texts(spark, tables).items()}
    assert not any(r["kept"] and r["base_failed"] for r in found) and any(r["kept"] for r in found)


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark, tables):
    prints = {i: _fingerprint(t) for i, t in _texts(spark, tables).items()}
    component = {i: i for i in prints}
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    close = [(int(ids[a]), int(ids[b])) for a in range(len(ids)) for b in a + 1 + np.flatnonzero(np.bitwise_count(values[a] ^ values[a + 1 :]) <= 3)]
    changed = True
    while changed:
        changed = False
        for a, b in close:
            least = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = least
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_documents(spark, tables).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_packed_pieces_hold_every_token_once(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    pieces = queries.packed_documents(spark, tables).collect()
    of_document, of_sequence = {}, {}
    for p in pieces:
        of_document.setdefault(p["doc_id"], []).append(p)
        of_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    total = 0
    texts = _texts(spark, tables)
    assert set(of_document) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        mine = sorted(of_document[doc_id], key=lambda p: p["piece"])
        assert [p["piece"] for p in mine] == list(range(-(-len(ids) // 2048)))
        ends = list(itertools.accumulate(p["length"] for p in mine))
        assert [p["start"] for p in mine] == [0, *ends[:-1]] and ends[-1] == len(ids)
        assert [p["ids_crc32"] for p in mine] == [zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in mine]
        total += len(ids)
    for places in of_sequence.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(of_sequence) <= 1.02 * total / 2048 + 1


@pytest.mark.parametrize("query, label, modulus, remainder", [
    (queries.quality_scores, "quality", 3, 1), (queries.toxicity_scores, "toxic", 4, 2),
])
def test_labels_never_learned_from_are_predicted(spark, sf001, query, label, modulus, remainder):
    scores = {r["doc_id"]: r for r in query(spark, sf001).collect()}
    assert set(scores) == set(_texts(spark, sf001))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % modulus == remainder) for i, r in scores.items())
    known = [(scores[r["doc_id"]], r[label]) for r in read_table(spark, sf001, "labels").collect() if r["doc_id"] in scores]
    right = [s["predicted"] == truth for s, truth in known if s["held_out"] and truth is not None]
    assert len(right) > 20 and sum(right) >= 0.9 * len(right)
