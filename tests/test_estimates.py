"""Approximate and learned queries, checked against exact answers and held-out labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES
from hitrank.operators import robots, sketches
from hitrank.operators.hits import complete_hits, status_filter, to_hits
from hitrank.operators.traffic import distinct_visitors_per_day
from hitrank.plans import core


def test_approx_distinct_within_five_percent(spark, sf001):
    hits = core.hits(spark, sf001)
    est = {r[0]: r[1] for r in sketches.approx_distinct_visitors_per_day(hits).collect()}
    exact = {r[0]: r[1] for r in distinct_visitors_per_day(hits).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


def _check_heavy_hitters(spark, hits, counters=8192, share=0.0075):
    rows = status_filter(complete_hits(hits), ALLOWED_STATUSES)
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy("url", "visitor_time").count().collect()}
    totals = {r[0]: r[1] for r in rows.groupBy("visitor_time").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sketches.approx_top_urls(hits, counters=counters, report_share=share).collect()}
    for (url, day), h in exact.items():
        t = totals[day]
        if h >= 0.01 * t:
            assert (url, day) in got, (url, day, h, t)
        if h < 0.005 * t:
            assert (url, day) not in got, (url, day, h, t)
    for (url, day), est in got.items():
        assert abs(est - exact[(url, day)]) <= 0.005 * totals[day]


def test_approx_top_urls_bounds(spark, sf001):
    _check_heavy_hitters(spark, core.hits(spark, sf001))


def test_approx_top_urls_small_summaries_many_partitions(spark, sf001):
    # Few counters and many partitions make the sketches drop URLs and merge.
    hits = core.hits(spark, sf001).repartition(16)
    rows = status_filter(complete_hits(hits), ALLOWED_STATUSES)
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy("url", "visitor_time").count().collect()}
    totals = {r[0]: r[1] for r in rows.groupBy("visitor_time").count().collect()}
    k = 256
    got = {(r[0], r[1]): r[2] for r in sketches.approx_top_urls(hits, counters=k, report_share=0.0).collect()}
    assert got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 3.5 * totals[key[1]] / k


def test_robot_scores_held_out_auc(spark, sf001):
    records = core.records(spark, sf001)
    labels = robots.current_labels(spark.read.parquet(f"{sf001}/host_labels.parquet"))
    features = robots.visitor_features(records).cache()
    train, held = labels.randomSplit([0.8, 0.2], seed=7)
    model = robots.train_robot_model(features, train)
    scored = robots.score_visitors(model, features.join(held, "visitor", "left_semi")).join(held, "visitor")
    pdf = scored.toPandas()
    pos = pdf[pdf.label == "robot"].robot_score.to_numpy()
    neg = pdf[pdf.label == "human"].robot_score.to_numpy()
    assert len(pos) and len(neg)
    wins = sum((p > neg).sum() + 0.5 * (p == neg).sum() for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.8, auc
    features.unpersist()


def test_robot_scores_cover_every_complete_visitor(spark, sf001):
    from hitrank.plans import analytics

    scores = analytics.robot_visitor_scores(spark, sf001)
    visitors = complete_hits(to_hits(core.records(spark, sf001))).select("visitor").distinct()
    assert scores.count() == visitors.count() == scores.select("visitor").distinct().count()
    bad = scores.where((F.col("robot_score") < 0) | (F.col("robot_score") > 1) | F.col("robot_score").isNull())
    assert bad.count() == 0
