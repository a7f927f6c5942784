"""A small log written for these tests: split requests, cut lines, POST, ties and a cut-off.

All hosts and requests are made up; the expected rows were counted by hand.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hitrank.operators import ranking as R
from hitrank.operators.hits import rejected_records, status_filter, to_hits, unprocessed_records
from hitrank.sources.logs import read_log_files

LINE = '{host} - - [{day:02d}/May/2024:10:00:00 +0200] "{method} {url} HTTP/1.1" {status} 10'
HITS = [  # host, day, method, url, status, how often
    ("ant", 4, "GET", "/shop", 200, 3),
    ("bee", 4, "GET", "/shop", 304, 2),
    ("cat", 4, "POST", "/cart", 302, 2),
    ("dog", 4, "GET", "/help", 404, 1),
    ("ant", 5, "GET", "/help", 200, 1),
    ("bee", 5, "GET", "/cart", 304, 4),
]
BROKEN = [
    'eel - - [05/May/2024:10:00:00 +0200] "GET /shop" "HTTP/1.1\\"" 200',  # request split in two
    'fox - - [05/May/2024:10:00:00 +0200] "POST /cart HTTP/1.1"',  # ends after the request
]


@pytest.fixture()
def records(spark, scratch):
    lines = [LINE.format(host=h, day=d, method=m, url=u, status=s) for h, d, m, u, s, n in HITS for _ in range(n)]
    path = os.path.join(scratch, "small.log")
    with open(path, "w", newline="") as out:
        out.write("\r\n".join(lines + BROKEN))
    return read_log_files(spark, path)


def rows(report, key):
    return {(r[key], r["visitor_time"].day, r["HITS"], r["RANK"]) for r in report.collect()}


def test_broken_lines_are_rejected(records):
    assert {r["visitor"] for r in rejected_records(records).collect()} == {"eel", "fox"}


def test_ties_share_a_rank_and_the_cut_drops_lower_ones(records):
    got = rows(R.top_visitors(to_hits(records), 2), "visitor")
    assert {("ant", 4, 3, 1), ("bee", 4, 2, 2), ("cat", 4, 2, 2), ("bee", 5, 4, 1), ("ant", 5, 1, 2)} <= got
    assert not any(visitor == "dog" for visitor, *_ in got)


def test_allowing_304_changes_the_url_report(records):
    hits = to_hits(records)
    assert rows(R.top_urls(hits, 1), "url") == {("/shop", 4, 3, 1), ("/help", 5, 1, 1)}
    assert rows(R.top_urls(hits, 1, ("200", "302", "304")), "url") == {("/shop", 4, 5, 1), ("/cart", 5, 4, 1)}
    assert status_filter(hits).count() == 7
    assert {r["status"] for r in unprocessed_records(records).collect()} == {"304"}
