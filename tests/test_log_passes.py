"""How often reports read the log, and that trailing totals stay right without collecting spread counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from hitrank.operators.sessions import frequent_paths
from hitrank.operators.traffic import top_trailing_days
from hitrank.plans.hit_table import traffic_summary
from hitrank.plans.incremental import report_deltas

HIT_SCHEMA = "visitor string, visitor_time date, url string, status string"


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_both_reports_count_from_one_pass(spark):
    day = dt.date(2025, 3, 1)
    hits = spark.createDataFrame([("a", day, "/x", "200"), ("a", day, "/x", "304"), ("b", day, "/x", "200")], HIT_SCHEMA)
    deltas = report_deltas(hits, ["200"])
    assert sorted((r["report"], r["key"], r["hits"]) for r in deltas.collect()) == [("urls", "/x", 2), ("visitors", "a", 2), ("visitors", "b", 1)]
    assert _optimized(deltas).count("LogicalRDD") == 1


def test_page_paths_parse_each_record_once(spark):
    # Made-up records.
    rows = [(f"v{v}", f"[01/Mar/2025:10:00:{s:02}", f"GET /{s} HTTP/1.0", "200") for v in range(5) for s in range(4)]
    read = spark.sparkContext.accumulator(0)

    def seen(status):
        read.add(1)
        return status

    records = spark.createDataFrame(rows, "visitor string, time_token string, request string, status string")
    records = records.withColumn("status", F.udf(seen, "string").asNondeterministic()("status"))
    assert {r["path"]: r["sessions"] for r in frequent_paths(records).collect()}["/0 /3"] == 5
    assert read.value == len(rows)


def test_trailing_totals_over_gaps(spark):
    pick = random.Random(3)
    first = dt.date(2025, 2, 20)
    made = [(pick.choice("abcdefgh"), pick.choice([0, 1, 2, 5, 9, 10, 17, 30])) for _ in range(300)] + [("rare", 0), ("rare", 10)]
    rows = [(visitor, first + dt.timedelta(days=day), "/", "200") for visitor, day in made]
    report = top_trailing_days(spark.createDataFrame(rows, HIT_SCHEMA), "visitor", 3)
    want = set()
    for end in {day for _, day in made}:
        totals = Counter(visitor for visitor, day in made if end - 7 < day <= end)
        ranks = {hits: rank for rank, hits in enumerate(sorted(set(totals.values()), reverse=True), 1)}
        want |= {(v, first + dt.timedelta(days=end), hits, ranks[hits]) for v, hits in totals.items() if ranks[hits] <= 3}
    assert sorted(tuple(r) for r in report.collect()) == sorted(want)
    # Visitors are counted before their totals are spread over days, and not again afterwards.
    plan = _optimized(report)
    assert plan.count("Aggregate [visitor#") == plan.count("Generate explode") > 0


def _parsing_filters(df):
    """Filters that match a printed time themselves, so that it is read again for the rows they keep."""
    return [line for line in _optimized(df).splitlines() if "Filter" in line and "RLIKE" in line]


def test_traffic_totals_count_each_visitor_once(spark):
    pick = random.Random(5)
    first = dt.date(2025, 3, 1)
    servers = {1: "a", 2: "a", 3: "b", 4: "c"}
    # Made-up hits; visitors come back on other days and servers.
    rows = [(pick.choice(list(servers)), first + dt.timedelta(days=pick.randrange(4)), f"v{pick.randrange(30)}", pick.choice([None, 1, 7])) for _ in range(200)]
    stored = spark.createDataFrame(rows, "file_id long, visitor_time date, visitor string, bytes long")
    report = traffic_summary(stored, spark.createDataFrame(list(servers.items()), "file_id long, server string"))
    want = {}
    for file_id, day, visitor, size in rows:
        for place in ((servers[file_id], day), (servers[file_id], None), (None, day), (None, None)):
            hits, visitors, total = want.get(place, (0, set(), 0))
            want[place] = hits + 1, visitors | {visitor}, total + (size or 0)
    assert {(r["server"], r["visitor_time"]): (r["hits"], r["visitors"], int(r["bytes"])) for r in report.collect()} == {
        place: (hits, len(visitors), total) for place, (hits, visitors, total) in want.items()
    }
    assert report.count() == len(want)
    # Rows copied for the totals carry no visitors, so tasks keep no set of them.
    copied = [line for line in _optimized(report).splitlines() if "Expand" in line]
    assert copied and not any("visitor#" in line for line in copied)
