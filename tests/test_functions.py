"""Tokenizer, date, URL and status rules on small hand-built lines, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hitrank.functions.columns import RAW_COLUMNS, is_rejected, log_date, request_url, status_allowed
from hitrank.operators import ranking as R
from hitrank.operators.hits import complete_hits, to_hits, unprocessed_records
from hitrank.sources.logs import scan_lines

# Invented log lines covering the edge cases of the format.
EDGE_LINES = [
    'a.example - - [01/Mar/2024:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
    'a.example - - [01/Mar/2024:23:59:59 -0400] "GET /a?x=1 HTTP/1.0" 404 -',
    'b.example - - [01/Mar/2024:10:00:02 -0400] "GET /a" 304 0',
    'c.example - - [01/Mar/2024:10:00:03 -0400] "GET /b" "HTTP/1.0\\"" 404',
    'd.example - - [01/Mar/2024:10:00:04 -0400] "POST /b HTTP/1.0"',
    'e.example - - [01/Mar/2024:10:00:05 -0400] "-" 400 0',
    'f.example - - [01/Mar/2024:10:00:06 -0400] "GET  /a HTTP/1.0" 200 10',
    'g.example  - - [01/Mar/2024:10:00:07 -0400] "GET /a HTTP/1.0" 200 10',
    'h.example - - [01/Mar/2024:10:00:08 -0400] "GET /a HTTP/1.0" 1200 10',
    'i.example - - [01/Mar/2024:10:00:09 -0400] "GET /a HTTP/1.0" 600 10',
    'j.example - - [01/Xxx/2024:10:00:10 -0400] "GET /a HTTP/1.0" 200 10',
    'k.example - - [31/Apr/2024:10:00:11 -0400] "GET /a HTTP/1.0" 200 10',
    'l.example - - [01/Mar/2024:10:00:12 -0400] "GET /a HTTP/1.1" 200 10 "http://r.example/" "Agent 1.0"',
    'm.example  - - [01/Mar/2024:10:00:13 -0400] "GET /p/404 HTTP/1.0" 200 10',
    'n.example - - [01/Mar/2024:10:00:14 -0400] "GET /b" HTTP/1.0" 404 -',
    "junk",
    "",
    " \t ",
    'o.example - - [01/Mar/2024:10:00:15 -0400] "GET /c HTTP/1.0" 200 10\r',
    "\x00\x00",
]


def _lines(spark):
    rows = [(1, i + 1, s) for i, s in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


def _records(spark):
    return {r["line_no"]: r for r in scan_lines(_lines(spark)).collect()}


def test_blank_lines_give_no_record(spark):
    recs = _records(spark)
    assert 17 not in recs and 18 not in recs
    assert len(recs) == len(EDGE_LINES) - 2


def test_tokens(spark):
    recs = _records(spark)
    assert recs[4]["request"] == "GET /b" and recs[4]["status"] == 'HTTP/1.0"' and recs[4]["bytes_token"] == "404"
    assert recs[5]["status"] is None and recs[5]["bytes_token"] is None
    assert recs[8]["ident"] is None and recs[8]["status"] == "GET /a HTTP/1.0"
    assert recs[15]["request"] == "GET /b" and recs[15]["status"] == 'HTTP/1.0"' and recs[15]["bytes_token"] == "404"
    assert recs[16]["visitor"] == "junk" and all(recs[16][c] is None for c in RAW_COLUMNS[1:])
    assert recs[13]["bytes_token"] == "10"
    assert recs[19]["bytes_token"] == "10", "one trailing carriage return is dropped"
    assert recs[20]["visitor"] == "\x00\x00"


def test_dates_urls_and_rejects(spark):
    hits = {r["line_no"]: r for r in to_hits(scan_lines(_lines(spark))).collect()}
    day = dt.date(2024, 3, 1)
    assert hits[2]["visitor_time"] == day, "the printed day is kept whatever the offset"
    assert hits[11]["visitor_time"] is None and hits[12]["visitor_time"] is None
    assert hits[8]["visitor_time"] is None
    assert hits[7]["url"] == "" and hits[6]["url"] is None and hits[2]["url"] == "/a?x=1"
    flags = {
        r["line_no"]: r["rej"]
        for r in scan_lines(_lines(spark)).select("line_no", is_rejected("status").alias("rej")).collect()
    }
    assert [n for n, rej in sorted(flags.items()) if rej] == [4, 5, 8, 10, 15, 16, 20]


def test_log_date_strictness(spark):
    tokens = ["[01/Mar/2025:10:00:00", "[1/Mar/2025:10:00:00", "[01/Mär/2025:10:00:00",
              "[29/Feb/2024:23:59:59", "[29/Feb/2025:23:59:59", "[01/Mar/2025:24:00:00",
              "[01/Mar/2025:10:00:00x", "01/Mar/2025:10:00:00", None]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(log_date("t")).collect()]
    assert got == [dt.date(2025, 3, 1), None, None, dt.date(2024, 2, 29), None, None, None, None, None]


def test_request_url_and_status_helpers(spark):
    df = spark.createDataFrame([("GET /a HTTP/1.0",), ("GET  /a",), ("-",), (None,), ("GET /A%20b?q=1",)], "r string")
    assert [r[0] for r in df.select(request_url("r")).collect()] == ["/a", "", None, None, "/A%20b?q=1"]
    st = spark.createDataFrame([("404",), (" 404",), ("1200",), (None,)], "s string")
    assert [r[0] for r in st.select(status_allowed("s")).collect()] == [True, False, False, False]


def test_top_visitors_keeps_ties_and_counts_rejects(spark):
    tv = R.top_visitors(to_hits(scan_lines(_lines(spark))), 3).collect()
    got = {(r["visitor"], r["HITS"], r["RANK"]) for r in tv}
    assert ("a.example", 2, 1) in got
    tied = {v for v, h, rank in got if rank == 2}
    assert tied == {"b.example", "c.example", "f.example", "h.example", "i.example", "l.example", "n.example", "o.example"}


def test_unprocessed_records_are_distinct(spark):
    lines = _lines(spark).unionByName(_lines(spark))
    rows = unprocessed_records(scan_lines(lines)).collect()
    visitors = sorted(r["visitor"] for r in rows)
    assert visitors == ["b.example", "e.example", "h.example", "m.example"]


def test_dense_rank_cut_counts_distinct_totals(spark):
    # Day totals 5, 5, 4, 3, 3, 2, 1: N=3 keeps the five rows with totals 5, 4 and 3.
    counts = [("v1", 5), ("v2", 5), ("v3", 4), ("v4", 3), ("v5", 3), ("v6", 2), ("v7", 1)]
    rows = [(v, dt.date(2025, 3, 1), "/x", "200") for v, n in counts for _ in range(n)]
    hits = spark.createDataFrame(rows, "visitor string, visitor_time date, url string, status string")
    got = sorted((r["visitor"], r["HITS"], r["RANK"]) for r in R.top_visitors(hits, 3).collect())
    assert got == [("v1", 5, 1), ("v2", 5, 1), ("v3", 4, 2), ("v4", 3, 3), ("v5", 3, 3)]
    full = R.daily_rank(hits).collect()
    assert sorted(r["RANK"] for r in full) == [1, 1, 2, 3, 3, 4, 5]


def test_complete_hits_drops_only_nulls(spark):
    hits = to_hits(scan_lines(_lines(spark)))
    kept = {r["line_no"] for r in complete_hits(hits).collect()}
    assert 7 in kept and 9 in kept and 4 in kept
    assert not ({5, 6, 8, 11, 12, 16} & kept)
    assert complete_hits(hits).where(F.col("url").isNull()).count() == 0
