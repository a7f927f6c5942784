"""The log tokenizer against a plain reading of its quoting rule."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hitrank.functions.columns import _usual_tokens, log_timestamp, tokenize


def split_line(line: str) -> list[str | None]:
    """Eight tokens, character by character."""
    tokens, at = [], 0
    while at < len(line):
        token = ""
        if line[at] == '"':
            at += 1
            while at < len(line) and line[at] != '"':
                at += line.startswith('\\"', at)
                token += line[at]
                at += 1
            at += 1
        end = line.find(" ", at)
        end = len(line) if end < 0 else end
        tokens.append(token + line[at:end] or None)
        at = end + 1
    return (tokens + [None] * 8)[:8]


def _differences(lines):
    rows = lines.select("line", tokenize("line").alias("tokens")).collect()
    return [(r["line"], tuple(r["tokens"])) for r in rows if list(r["tokens"]) != split_line(r["line"])]


def test_random_quotes_and_backslashes(spark):
    # Invented lines, most of them malformed on purpose.
    pick = random.Random(7)
    parts = ["a", "1", " ", '"', "\\", ' "', '" ']
    lines = {"".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(20_000)}
    lines |= {'h - - [t z] "GET /s?q="x" HTTP/1.0" 200 1', '"' + 'a\\"b' * 20_000, '"' + "a b" * 20_000 + '"x', "a" * 60_000}
    assert _differences(spark.createDataFrame([(x,) for x in lines if x.strip()], "line string")) == []


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_lines_of_the_tables(spark, request, tables):
    lines = spark.read.parquet(f"{request.getfixturevalue(tables)}/access_lines.parquet").select("line")
    ordinary = lines.where(~F.col("line").endswith("\r") & (F.btrim("line", F.lit(" \t")) != ""))
    assert _differences(ordinary) == []


def test_only_lines_of_the_usual_form_are_split_without_the_parser(spark):
    # Made-up lines.
    usual = ['h - - [t z] "GET /a HTTP/1.0" 200 1', 'h  - [t z] "" 200', 'h - - [t z] "GET /a"', 'h - - [t z] "-" 200 1 "r" "a b"']
    others = ['h - - [t z] "GET /a"b" 200 1', 'h - - [t z] "GET /a" "404" 1', 'h - - [t z] "a\\" 200 1', 'h - - - [t z] "a" 200 1', "h - -", "", '"h" - - [t z] "a" 200 1']
    lines = spark.createDataFrame([(line,) for line in usual + others], "line string")
    is_usual, tokens = _usual_tokens(F.col("line"))
    found = {r[0]: r[1:] for r in lines.select("line", is_usual, *(t.alias(f"t{i}") for i, t in enumerate(tokens))).collect()}
    assert [line for line in usual + others if found[line][0]] == usual
    assert [list(found[line][1:]) for line in usual] == [split_line(line) for line in usual]


def test_a_printed_time_is_matched_once(spark):
    plan = spark.range(1).select(log_timestamp(F.col("id").cast("string")).alias("at"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1
