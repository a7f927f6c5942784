"""Traffic summaries over complete hits: daily totals, spans and per-server reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES, log_timestamp, request_url, status_allowed
from hitrank.operators.hits import complete_hits
from hitrank.operators.ranking import DAY, _check_n, count_by, rank_totals


def distinct_visitors_per_day(hits: DataFrame) -> DataFrame:
    """Exact distinct visitors and hits per day.

    Spark plans the distinct count as two aggregations: first de-duplicating
    (day, visitor) pairs, hashed on both columns, then counting per day with
    partial aggregation, so a busy day or visitor never lands in one task.
    """
    return complete_hits(hits).groupBy(DAY).agg(
        F.countDistinct("visitor").alias("visitors"), F.count(F.lit(1)).alias("hits")
    )


def _timed_hits(records: DataFrame) -> DataFrame:
    """Complete hits with their printed local time ``_t``."""
    hits = records.select(
        "visitor",
        log_timestamp("time_token").alias("_t"),
        request_url("request").alias("url"),
        "status",
    )
    return hits.where(
        F.col("visitor").isNotNull() & F.col("_t").isNotNull() & F.col("url").isNotNull() & F.col("status").isNotNull()
    )


def visitor_sessions(records: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessions per visitor and printed day, and their mean length in seconds.

    A session ends where no hit follows for ``idle_seconds``.  Hits of one
    visitor in the same second are merged first, so even the busiest visitor
    brings at most 86,400 rows a day to the ordered window.  The lengths of a
    day's sessions add up to its gaps shorter than ``idle_seconds``.
    """
    seconds = _timed_hits(records).select(
        "visitor", F.to_date("_t").alias(DAY), (F.hour("_t") * 3600 + F.minute("_t") * 60 + F.second("_t")).alias("_s")
    ).distinct()
    gap = F.col("_s") - F.lag("_s").over(Window.partitionBy("visitor", DAY).orderBy("_s"))
    gaps = seconds.select("visitor", DAY, gap.alias("_gap"))
    inside = F.coalesce(F.sum(F.when(F.col("_gap") < idle_seconds, F.col("_gap"))), F.lit(0))
    sessions = F.count(F.when(F.col("_gap").isNull() | (F.col("_gap") >= idle_seconds), 1))
    return gaps.groupBy("visitor", DAY).agg(
        sessions.alias("sessions"), (inside.cast("double") / sessions).alias("mean_seconds")
    )


def hourly_hits(records: DataFrame) -> DataFrame:
    """Complete hits per printed day and hour of the day (0-23).

    The hour is the one printed in the time token, like the day, so peaks
    line up with each server's local clock.
    """
    complete = _timed_hits(records)
    return complete.groupBy(F.to_date("_t").alias(DAY), F.hour("_t").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits")
    )


def daily_totals(hits: DataFrame, codes: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """Per day: complete hits and those with an allow-listed status."""
    return complete_hits(hits).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(status_allowed("status", codes), 1)).alias("allowed_hits"),
    )


def top_over_span(hits: DataFrame, key: str, n: int) -> DataFrame:
    """Top-``n`` keys by hits over the whole log span, ties kept.

    The distinct totals are few (at most about sqrt(2 * hits)), so ranking
    them in one window and broadcasting the top ``n`` is cheap.
    """
    n = _check_n(n)
    counts = count_by(complete_hits(hits), key)
    return rank_totals(counts, [], n=n).select(key, "HITS", F.col("RANK").cast("int"))


def top_per_server(hits: DataFrame, landed_files: DataFrame, key: str, n: int) -> DataFrame:
    """Top-``n`` keys per (server, day), taking the server of each hit's file.

    Hits are first counted per (file, key, day) so the join with the file
    table sees one row per combination instead of one per hit, and a heavy
    visitor is already collapsed by partial aggregation before any shuffle.
    Hits whose file has no landing row are left out.
    """
    n = _check_n(n)
    per_file = count_by(complete_hits(hits), ["file_id", key, DAY], "n")
    files = landed_files.select("file_id", "server")
    counts = (
        per_file.join(files, "file_id")
        .groupBy("server", key, DAY)
        .agg(F.sum("n").alias("HITS"))
    )
    return rank_totals(counts, ["server", DAY], n=n).select(
        "server", key, DAY, "HITS", F.col("RANK").cast("int")
    )


def top_trailing_days(hits: DataFrame, key: str, n: int, days: int = 7) -> DataFrame:
    """Top-``n`` keys over the ``days`` days ending on each day that has hits.

    A key's total only changes on its own days and when one of them leaves the
    span, so each of its days brings the totals from that day to the next one,
    at most ``days`` of them.  They are read off the last daily counts in
    order, without collecting the spread counts again.  Whether a key has hits
    on the end date itself rides along, so the days that occur in the log are
    read off the same table instead of a second scan.
    """
    n = _check_n(n)
    daily = count_by(complete_hits(hits), [key, DAY], "n").select(key, F.unix_date(DAY).alias("_day"), "n")
    in_order = Window.partitionBy(key).orderBy("_day")
    recent = F.collect_list(F.struct("_day", "n")).over(in_order.rangeBetween(1 - days, 0))
    last = F.least(F.col("_day") + (days - 1), F.lead("_day").over(in_order) - 1)
    ends = daily.select(key, "_day", recent.alias("_recent"), last.alias("_last")).select(
        key, "_day", "_recent", F.explode(F.sequence("_day", "_last")).alias("_end")
    )
    inside = F.filter("_recent", lambda d: d["_day"] > F.col("_end") - days)
    window_counts = ends.select(
        key,
        F.date_from_unix_date("_end").alias(DAY),
        F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, d: total + d["n"]).alias("HITS"),
        (F.col("_end") == F.col("_day")).alias("_own"),
    )
    observed = window_counts.groupBy(DAY).agg(F.max(F.when(F.col("_own"), F.col("HITS"))).alias("_own")).where(F.col("_own") > 0).select(DAY)
    kept = window_counts.join(F.broadcast(observed), DAY, "left_semi").drop("_own")
    return rank_totals(kept, DAY, n=n, broadcast=True).select(key, DAY, "HITS", F.col("RANK").cast("int"))
