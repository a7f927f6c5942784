"""Incremental merges: once per file, any batch split, and recovery after a stop."""

from __future__ import annotations

import os

from hitrank.plans import core
from hitrank.plans import incremental
from hitrank.plans.incremental import (
    CountStore,
    current_reports,
    merge_daily_hits,
    merged_daily_hits,
    update_top_reports,
)
from hitrank.operators.ranking import DAY, count_by
from hitrank.operators.hits import complete_hits, to_hits
from hitrank.sources.logs import scan_lines
from pyspark.sql import functions as F


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_any_split_repeated_and_stopped(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    ids = sorted(r[0] for r in lines.select("file_id").distinct().collect())
    root = os.path.join(scratch, "store")
    # Reverse order, uneven batches, and the first batch submitted twice.
    chunks = [ids[::-1][:3], ids[::-1][:3], ids[::-1][3:20], ids[::-1][20:]]
    # A snapshot after every second batch exercises reads that start from one.
    merged = [
        merge_daily_hits(spark, root, lines, spark.createDataFrame([(i,) for i in c], "file_id bigint"), snapshot_every=2)
        for c in chunks
    ]
    assert merged[1] == 0
    # A batch that stopped before its commit leaves stray deltas behind; they must not count.
    store = CountStore(spark, root, ["visitor"], "hits")
    stray = count_by(complete_hits(to_hits(scan_lines(lines))), ["visitor", DAY], "hits")
    store.write_batch(99, stray, lines.select("file_id").distinct())
    expected = core.daily_hits(spark, odd)
    assert _rows(merged_daily_hits(spark, root)) == _rows(expected)
    assert merge_daily_hits(spark, root, lines, lines.select("file_id")) == 0
    assert _rows(merged_daily_hits(spark, root)) == _rows(expected)


def test_incremental_reports_resume(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    landed = spark.read.parquet(f"{odd}/landed_files.parquet")
    root = os.path.join(scratch, "reports")
    assert update_top_reports(spark, root, lines, landed, max_files=5, snapshot_every=1) == 5
    # Later runs pick up where the last commit ended, whatever their size.
    while update_top_reports(spark, root, lines, landed, max_files=17, snapshot_every=1):
        pass
    assert os.path.isdir(os.path.join(root, "snapshot_commits"))
    got = current_reports(spark, root)
    visitors = core.top_visitors(spark, odd).select(F.lit("visitors"), "visitor", DAY, "HITS", "RANK")
    urls = core.top_urls(spark, odd).select(F.lit("urls"), "url", DAY, "HITS", "RANK")
    assert _rows(got) == _rows(visitors.union(urls))


def test_unpublished_batch_is_rebuilt_on_resume(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    ids = sorted(r[0] for r in lines.select("file_id").distinct().collect())
    root = os.path.join(scratch, "store")
    # Commit a batch but stop before the merged table is rebuilt, as a crash would.
    store = CountStore(spark, root, ["visitor"], "hits")
    first = spark.createDataFrame([(i,) for i in ids[:4]], "file_id bigint")
    counts = count_by(complete_hits(to_hits(scan_lines(lines.join(first, "file_id", "left_semi")))), ["visitor", DAY], "hits")
    store.write_batch(0, counts, first)
    store.commit(0)
    merge_daily_hits(spark, root, lines, spark.createDataFrame([(i,) for i in ids[4:]], "file_id bigint"))
    assert _rows(merged_daily_hits(spark, root)) == _rows(core.daily_hits(spark, odd))


def test_batches_stay_small_however_many_files_land():
    assert [incremental.batch_size_for(n, 4) for n in (0, 3, 10, 10**7)] == [1, 1, 3, incremental.MOST_FILES]
