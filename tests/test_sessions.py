"""Sessions, page paths and report corrections on small logs counted by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from hitrank.operators.hits import to_hits
from hitrank.operators.sessions import frequent_paths, session_list
from hitrank.plans.corrections import report_corrections
from hitrank.sources.logs import scan_lines


def _line(visitor, time, url="/a", day=1, status=200):
    return f'{visitor} - - [{day:02}/Mar/2025:{time} -0400] "GET {url} HTTP/1.0" {status} 10'  # made-up log line


def _records(spark, lines):
    return scan_lines(spark.createDataFrame([(text,) for text in lines], "line string"))


def _found(df):
    return sorted((r["visitor"], f"{r['started_at']:%d %H:%M:%S}", f"{r['ended_at']:%H:%M:%S}", r["hits"]) for r in df.collect())


def test_half_an_hour_without_hits_ends_a_session(spark):
    times = ["10:00:00", "10:29:59", "10:59:59", "10:59:59"]
    lines = [_line("a", t) for t in times] + [_line("A", "23:59:59"), _line("A", "00:00:00", day=2), "torn"]
    assert _found(session_list(_records(spark, lines))) == [
        ("A", "01 23:59:59", "23:59:59", 1), ("A", "02 00:00:00", "00:00:00", 1),
        ("a", "01 10:00:00", "10:29:59", 2), ("a", "01 10:59:59", "10:59:59", 2),
    ]


def test_paths_equal_those_found_by_trying_all(spark):
    pick = random.Random(5)
    visits = {f"v{v}": [(pick.randint(0, 9), pick.choice(["/a", "/b", "/c", "", "/rare%d" % v])) for _ in range(pick.randint(1, 7))] for v in range(40)}
    lines = [_line(v, f"10:00:{s:02}", url) for v, views in visits.items() for s, url in views]
    moving = [views for views in visits.values() if len({s for s, _ in views}) > 1]
    followed = {}
    for n, views in enumerate(moving):
        for length in (2, 3):
            for steps in itertools.permutations(set(views), length):
                if all(x[0] < y[0] for x, y in itertools.pairwise(steps)):
                    followed.setdefault(" ".join(url for _, url in steps), set()).add(n)
    want = {path: len(who) for path, who in followed.items() if 100 * len(who) >= 8 * len(moving)}
    found = frequent_paths(_records(spark, lines + lines[:9]), percent=8)
    assert {r["path"]: r["sessions"] for r in found.collect()} == want and len(want) > 10
    assert frequent_paths(_records(spark, ["torn", _line("a", "10:00:00")])).isEmpty()
