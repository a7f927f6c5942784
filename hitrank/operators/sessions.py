"""Visitor sessions as rows, and the page sequences that many sessions follow.

A session is a run of one visitor's complete hits on one printed day without
a pause of ``IDLE_SECONDS`` or more.  Sessions made from parts of a log merge
into those of the whole log, so they can be kept up to date without reading
old hits again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES, log_timestamp, status_allowed
from hitrank.operators.hits import complete_hits, to_hits
from hitrank.operators.ranking import DAY
from hitrank.sources.workspace import checkpoint_root

#: A pause of this length ends a session.
IDLE_SECONDS = 1800


def merge_sessions(parts: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Join sessions of one visitor and day that overlap or have a shorter pause than ``idle_seconds`` between them.

    Each part must itself be free of longer pauses; a single hit is one.
    """
    ordered = Window.partitionBy("visitor", DAY).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.make_dt_interval(secs=F.lit(idle_seconds))
    first = F.coalesce(F.col("started_at") - F.col("_reached") >= pause, F.lit(True)).cast("int")
    numbered = parts.withColumn("_reached", reached).withColumn("_session", F.sum(first).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("visitor", DAY, "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits")
    ).drop("_session")


def _timed_hits(records: DataFrame) -> DataFrame:
    return complete_hits(to_hits(records.withColumn("at", log_timestamp("time_token")), keep=("at",)))


def session_list(records: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """``visitor, visitor_time, started_at, ended_at, hits`` of every session, in printed times.

    Hits of one visitor in the same second are counted first, so that the
    busiest visitor brings at most 86,400 rows a day to the ordered window.
    """
    seconds = _timed_hits(records).groupBy("visitor", DAY, "at").agg(F.count("*").alias("hits"))
    return merge_sessions(seconds.select("visitor", DAY, F.col("at").alias("started_at"), F.col("at").alias("ended_at"), "hits"), idle_seconds)


def frequent_paths(
    records: DataFrame, codes: Sequence[str] = ALLOWED_STATUSES, percent: int = 1, longest: int = 3, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Paths of 2 to ``longest`` pages that at least ``percent`` % of the sessions follow: ``path, sessions``.

    Pages are the URLs of hits with an allow-listed status.  A session follows
    a path if it views its pages at later and later times, whatever lies
    between; sessions that view pages at one time only are not counted at all.

    Spark's PrefixSpan finds the paths.  A page rarer than the limit is in no
    such path, so rare pages go first: the sequence of a session then holds no
    more than the frequent pages of each second of a day.
    """
    from pyspark.ml.fpm import PrefixSpan

    checkpoint_root(records.sparkSession)  # makes sure that there is a checkpoint folder
    session = ["visitor", "started_at"]
    # Stored, as sessions and pages both follow from it: the log is parsed once. Hits that are no page views have no page.
    page = F.when(status_allowed("status", codes), F.col("url"))
    seen = _timed_hits(records).select("visitor", DAY, "at", page.alias("url")).distinct().checkpoint()
    seconds = seen.select("visitor", DAY, F.col("at").alias("started_at"), F.col("at").alias("ended_at")).distinct()
    # A day has at most 48 sessions of a visitor, as half an hour lies between their starts.
    sessions = merge_sessions(seconds.withColumn("hits", F.lit(1)), idle_seconds)
    starts = sessions.groupBy("visitor", DAY).agg(F.collect_list("started_at").alias("starts"))
    pages = seen.where(F.col("url").isNotNull())
    started = F.array_max(F.filter("starts", lambda s: s <= F.col("at")))
    views = pages.join(starts, ["visitor", DAY]).select("visitor", started.alias("started_at"), "at", "url").checkpoint()

    moving = F.min("at") < F.max("at")
    n_sessions = views.groupBy(*session).agg(moving.alias("moving")).where("moving").count()
    least = max(1, -(-n_sessions * percent // 100))
    frequent = views.select(*session, "url").distinct().groupBy("url").count().where(F.col("count") >= least)
    seconds = views.join(frequent.select("url"), "url").groupBy(*session, "at").agg(F.collect_set("url").alias("urls"))
    steps = F.sort_array(F.collect_list(F.struct("at", "urls")))
    sequences = seconds.groupBy(*session).agg(steps.alias("steps"), moving.alias("moving")).where("moving")
    sequences = sequences.select(F.col("steps.urls").alias("sequence")).checkpoint()

    # PrefixSpan takes a share of the sequences and rounds up; half a session less keeps that exact.
    share = min(1.0, (least - 0.5) / max(1, sequences.count()))
    found = PrefixSpan(minSupport=share, maxPatternLength=longest, sequenceCol="sequence").findFrequentSequentialPatterns(sequences)
    one_by_one = (F.size("sequence") > 1) & (F.size(F.flatten("sequence")) == F.size("sequence"))
    return found.where(one_by_one & (F.col("freq") >= least)).select(
        F.array_join(F.flatten("sequence"), " ").alias("path"), F.col("freq").alias("sessions")
    )
