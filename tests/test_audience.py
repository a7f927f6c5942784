"""Stored hits, shareable copies, returning visitors and unique visitors from summaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from hitrank.operators import audience
from hitrank.operators.hits import complete_hits, to_hits
from hitrank.operators.pseudonyms import shareable_records
from hitrank.operators.ranking import top_urls, top_visitors
from hitrank.plans import core
from hitrank.plans.hit_table import read_hits, store_hits
from hitrank.sources.logs import scan_lines

FILES = "file_id long, path string, landed_at timestamp_ntz, server string"


def _line(visitor, day, time="10:00:00", zone="-0400", rest='"GET /a HTTP/1.0" 200 10'):
    return f"{visitor} - - [{day:02}/Mar/2025:{time} {zone}] {rest}"  # made-up log line


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_hits_are_typed_and_a_second_run_changes_nothing(spark, scratch):
    lines = [
        (1, 1, _line("a", 1, "23:30:00")), (1, 1, _line("a", 1, "23:30:00")), (1, 2, _line("b", 2, zone="+0530", rest='"POST /b" 404 -')),
        (1, 3, _line("c", 2, zone="0400", rest='"GET /c" 200 99999999999999999999')), (1, 4, _line("d", 32)), (1, 5, "torn"),
        (2, 1, _line("a", 1, "23:30:00")),
    ]
    files = [(1, "/log", dt.datetime(2025, 3, 3), "s"), (2, "/log", dt.datetime(2025, 3, 4), "s")]
    landed = spark.createDataFrame(files, FILES)
    day = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    want = [
        (1, 1, "a", day[0], dt.datetime(2025, 3, 2, 3, 30), "GET", "/a", "200", 10),
        (1, 2, "b", day[1], dt.datetime(2025, 3, 2, 4, 30), "POST", "/b", "404", None),
        (1, 3, "c", day[1], None, "GET", "/c", "200", None),
    ]
    for _ in range(2):
        store_hits(spark.createDataFrame(lines, "file_id long, line_no long, line string"), landed, f"{scratch}/hits", f"{scratch}/rest")
        assert _rows(read_hits(spark, f"{scratch}/hits")) == want
        assert [r["line_no"] for r in spark.read.parquet(f"{scratch}/rest").orderBy("line_no").collect()] == [4, 5]


def test_returning_visitors_counted_by_hand(spark):
    visits = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("B", 2), ("c", 2), ("c", 3)]
    hits = to_hits(scan_lines(spark.createDataFrame([(_line(v, d),) for v, d in visits], "line string")))
    found = {(r["first_day"].day, r["days_later"]): (r["visitors"], r["share"]) for r in audience.visitor_retention(hits).collect()}
    assert found == {(1, 0): (2, 1.0), (1, 2): (1, 0.5), (2, 0): (2, 1.0), (2, 1): (1, 0.5)}


def test_a_later_review_leaves_earlier_days_alone(spark):
    records = scan_lines(spark.createDataFrame([(_line("a", d, t),) for d, t in [(1, "09:59:59"), (1, "10:00:00"), (2, "10:00:00"), (4, "10:00:00")]], "line string"))
    at = dt.datetime(2025, 3, 1, 10)
    labels = [("a", "human", at), ("a", "robot", at), ("a", "human", dt.datetime(2025, 3, 3))]
    found = audience.robot_share_at_hit_time(records, spark.createDataFrame(labels, "visitor string, label string, labelled_at timestamp_ntz"))
    assert [(d.day, *n) for d, *n in _rows(found)] == [(1, 2, 1, 0, 1), (2, 1, 1, 0, 0), (4, 1, 0, 1, 0)]


def test_rolling_estimates_stay_close_though_a_batch_comes_twice(spark, sf001, scratch):
    hits = complete_hits(core.hits(spark, sf001))
    for batch in (0, 1, 1):
        audience.add_daily_visitors(hits.where(F.col("file_id") % 2 == batch), f"{scratch}/days")
    found = {r["visitor_time"]: r for r in audience.rolling_unique_visitors(spark, f"{scratch}/days").collect()}
    visits = {tuple(r) for r in hits.select("visitor", "visitor_time").distinct().collect()}
    assert set(found) == {d for _, d in visits}
    for day, row in found.items():
        for days in (7, 30):
            exact = len({v for v, d in visits if day - dt.timedelta(days - 1) <= d <= day})
            assert abs(row[f"visitors_{days}d"] - exact) <= 0.05 * exact
