"""Each corpus operator on small made-up rows, against a plain version or an exact round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hitrank.llm import archives, byte_pair, line_dedup, packing, quality_rules, simhash, topk_search, toxicity, url_filters
from hitrank.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string"
TEXT = " ".join(f"word{i} and{i % 7}" for i in range(60))  # made-up text


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def docs(spark):
    rows = [(1, TEXT), (2, TEXT), (3, None), (4, ""), (5, "it's  odd\n\n x"), (6, "y" * 9000), (None, TEXT + " end"), (1, TEXT)]
    return spark.createDataFrame([(i, t, None, "a") for i, t in rows], DOCS)


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = load_tiktoken_bpe(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = byte_pair.decode_ids(byte_pair.encode_texts(docs.withColumn("again", F.col("text")), path), path).collect()
    assert len(found) == 8
    for row in found:
        assert row["token_ids"] == library.encode_ordinary(row["again"] or "")
        assert bytes(row["decoded"]).decode() == (row["again"] or "")


def test_packed_pieces_fill_sequences_without_gaps(docs):
    placed = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 64).toPandas()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 64


def test_planned_sequences_hold_every_piece_once():
    histogram = {1: 5, 30: 7, 33: 7, 64: 2, 40: 3}
    plan = packing.plan_sequences(histogram, 64)
    held = {n: sum(times * dict(p).get(n, 0) for p, times in plan.items()) for n in histogram}
    assert held == histogram and sum(plan.values()) == 12


def test_near_duplicates_keep_the_smallest_id(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[2] == 1 and found[4] == 3 and found[5] == 5
    assert {r["doc_id"] for r in simhash.keep_one(docs).collect()} == {1, 3, 5, 6, None}


def test_one_row_of_each_group_stays(spark):
    other = " ".join(f"other{i}" for i in range(80))  # made-up text
    rows = [(None, TEXT), (2, TEXT), (1, TEXT), (1, TEXT), (None, other), (None, other)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, TEXT), (None, other)]


def test_close_links_equal_all_pairs():
    random = np.random.default_rng(1)
    prints = random.integers(0, 2**63, 1500, dtype=np.uint64)
    prints[1000:] = prints[:500] ^ (np.uint64(1) << random.integers(0, 63, 500).astype(np.uint64))
    pairs = {frozenset((int(a), int(b))) for x, y in simhash.links_within(prints, np.arange(1500), 3) for a, b in zip(x, y)}
    assert {frozenset((i, i + 1000)) for i in range(500)} <= pairs


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 31)}, 101: 100}


def test_repeated_lines_go_and_short_ones_if_equal(spark):
    line = "A line that occurs in more than one of these documents, nearly unchanged."
    rows = [(1, f"new\n{line}"), (2, f"{line}!\n\nnew\nnew!"), (3, None), (4, line), (5, "\nnew")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {1: (f"new\n{line}", 0), 2: ("\nnew!", 2), 3: (None, 0), 4: ("", 1), 5: ("", 1)}
    assert {r["doc_id"]: (r["text"], r["n_dropped"]) for r in found} == want


def test_rows_that_share_an_id_or_have_none_lose_only_their_own_lines(spark):
    a, b, c, d, e = (f"{w} is what this made-up line of the test is about, {w}." for w in ("river", "mountain", "harbour", "orchard", "railway"))
    rows = [(7, f"{a}\n{b}"), (7, f"{b}\n{c}"), (None, f"{d}\n{a}"), (None, f"{e}\n{a}"), (None, f"{d}\n{b}")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(7, f"{a}\n{b}", 0), (7, c, 1), (None, d, 1), (None, e, 1), (None, "", 2)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_crowded_bands_lose_no_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 40)  # several blocks a band
    monkeypatch.setattr(line_dedup, "COLUMNS", 64)
    random = np.random.default_rng(3)
    lines = set()
    for _ in range(400):  # made-up lines with one beginning and ends of different likeness
        words = [f"common{i}" for i in range(30)] + [f"w{random.integers(4)}x{i}" for i in range(12)]
        lines.add(" ".join(words))
    lines = sorted(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r["line"]: r["root"] for r in line_dedup.line_components(docs, line_dedup.sketched_lines(docs)).collect()}
    runs = [{line[i : i + line_dedup.RUN] for i in range(len(line) - line_dedup.RUN + 1)} for line in lines]
    bands = [set(b) for b in line_dedup.sketches(lines).tolist()]
    ids = [line_dedup._line_id(line) for line in lines]
    label = dict(zip(ids, ids))
    pairs = [(i, j) for i in range(len(lines)) for j in range(i) if bands[i] & bands[j] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            least = min(label[ids[i]], label[ids[j]])
            changed |= label[ids[i]] != label[ids[j]]
            label[ids[i]] = label[ids[j]] = least
    assert 1 < len(set(label.values())) < len(lines)
    assert {i: found.get(i, i) for i in ids} == label


def test_rules_count_repeats_and_fail_short_texts(docs):
    judged = {r["doc_id"]: r for r in quality_rules.judge(quality_rules.counts_table(docs)).collect()}
    assert judged[3]["n_words"] == 0 and judged[3]["base_failed"] and not judged[3]["kept"]
    assert judged[1]["n_words"] == 120 and judged[1]["n_repeat_words"] == 0 and judged[1]["kept"]


def test_a_text_with_many_duplicate_lines_is_unusual(spark):
    def text(i, repeats):  # made-up lines, of which some repeat
        return "\n".join(f"line{i}x{k} has six words of{k} text{k}" + "\nsee below" * (k < repeats) for k in range(20))

    rows = [(i, text(i, 15 if i == 7 else 1), None, "a") for i in range(20)]
    assert {r["doc_id"] for r in quality_rules.passing(spark.createDataFrame(rows, DOCS)).collect()} == set(range(20)) - {7}


def test_bad_documents_go_though_no_labelled_one_is_left(spark, scratch):
    good, bad = "a calm report about rivers and towns", "zzkq vvxj qqqq jjxz"  # made-up texts
    rows = [(i, f"{(bad, good)[i % 2]} {i}") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(180)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    left = spark.createDataFrame([r for r in rows if r[0] % 2 or r[0] >= 180], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.good_documents(spark, left, scratch).collect()} == set(range(1, 200, 2))


def test_best_matches_equal_sorting_all_scores(spark):
    vectors = np.random.default_rng(2).normal(0, 0.3, (300, 8))
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    found = topk_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    ints = np.floor(256 * vectors).astype(int)
    want = set()
    for i in range(0, 300, 50):
        scores = ints @ ints[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        want |= {(i, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_a_telling_term_is_learned():
    clean, rude = "the day was long", "the day was vile"  # made-up examples
    texts = [f"{t} {i}" for i in range(60) for t in (clean, rude)]
    machine = toxicity.learn(list(toxicity.document_terms(texts)), np.array([0, 1] * 60), np.array([0.5, 0.5]))
    low, high, empty = machine.score([clean, rude, None])
    assert low < 0.5 < high  # both classes are equally frequent and 0 <= empty <= 1


def test_terms_that_tell_only_together_are_learned():
    random = np.random.default_rng(3)
    usual = ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(200)]
    pairs = [("zebra", "yonder"), (), ("zebra",), ("yonder",)]  # made up: each word is as frequent in both classes
    texts = [" ".join([*random.choice(usual, 30), *pairs[i % 4]]) for i in range(2000)]
    labels = np.array([1, 1, 0, 0] * 500)
    machine = toxicity.learn(list(toxicity.document_terms(texts[:1600])), labels[:1600], np.array([0.5, 0.5]))
    assert ((machine.score(texts[1600:]) > 0.5) == labels[1600:]).mean() >= 0.9


def test_vectors_with_large_components_are_scored_exactly(spark):
    vectors = {0: [1.0, -2.0], 1: [2.0**21, 0.5], 2: [2.0**40, -(2.0**41)], 3: [1e300, 0.0], 4: [0.25, 0.75], 50: [-3.0, 2.0**30]}
    rows = [*vectors.items(), (5, [float("inf"), 1.0])]
    found = topk_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    ints = {i: [int(256 * int(x) if abs(x) > 2**50 else 256 * x // 1) for x in v] for i, v in vectors.items()}
    want = set()
    for q in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
        want |= {(q, k, i, -s) for k, (s, i) in enumerate([x for x in scores if abs(x[0]) < 2**63][:5], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_columns_of_the_documents_never_clash(spark, scratch):
    names = ["_row", "row", "document", "score", "kept", "n_words", "n_dropped", "_document", "dropped", "_id"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names)
    rows = [(i, f"{TEXT}\nline {i} of document {i * 7919}, made up for number {i * 104729}", None, "a", *range(10)) for i in range(6)]
    docs = spark.createDataFrame(rows, schema)
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(6)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert kept.count() > 0 and {tuple(r)[4:] for r in kept.collect()} == {tuple(range(10))}


def test_every_stage_takes_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    tokenizer("byte_bpe_50k.json")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_archives_convert_and_share_payloads(spark, scratch):
    def record(url, body):
        body = b"HTTP/1.1 200 OK\r\n\r\n" + body
        return f"{url} 192.0.2.1 20240504101500 text/html {len(body)}\n".encode() + body + b"\n"

    head = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n\n"
    large = b"<p>" + b"x" * 2000
    content = f"filedesc://a.arc 0.0.0.0 20240504000000 text/plain {len(head)}\n".encode() + head + b"\n"
    content += record("http://a.example/1", large) + b"damaged line\n" + record("http://a.example/2", large) + record("http://a.example/3", b"")
    records = archives.arc_records(spark.createDataFrame([("a.arc", content), ("b.arc", None)], "name string, content binary"))
    archives.write_warc(archives.share_payloads(records.withColumn("n", F.col("target")), "n"), f"{scratch}/warc")
    found = {r["target"][-1]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert [found[k]["type"] for k in "123"] == ["revisit", "response", "response"]
    assert found["1"]["refers_to"] == found["2"]["record_id"] and bytes(found["2"]["payload"]) == large
    assert found["1"]["payload_digest"] == found["2"]["payload_digest"] and found["2"]["date"] == "2024-05-04T10:15:00Z"


def test_captures_meet_the_list_of_their_day(spark):
    captures = spark.createDataFrame([(1, "http://x.bad.example/a", 5), (2, "http://bad.example", 15), (3, None, 5), (4, "no url", 5)], "id long, url string, fetched_at int")
    entries = spark.createDataFrame([("bad.example", 1, True), ("bad.example", 10, False), ("bad.example", None, True)], "host string, changed_at int, listed boolean")
    found = url_filters.listed_captures(captures, entries, "id").collect()
    assert {r["id"]: r["listed_host"] for r in found} == {1: "bad.example", 2: None, 3: None, 4: None}
