"""Bounded-memory estimates for very large logs: distinct visitors, heavy URLs.

Both are Spark's own sketches: partial ones are built by each task and merged
in one aggregation, so no task holds more than one sketch per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES
from hitrank.operators.hits import complete_hits, status_filter
from hitrank.operators.ranking import DAY


def approx_distinct_visitors_per_day(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day.

    With a relative standard deviation of 1% the 5% error allowance is five
    standard deviations; the sketch is a few kilobytes per day and merges
    across tasks.
    """
    return complete_hits(hits).groupBy(DAY).agg(
        F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors_est")
    )


def approx_top_urls(
    hits: DataFrame,
    codes: Sequence[str] = ALLOWED_STATUSES,
    report_share: float = 0.0075,
    counters: int = 8192,
) -> DataFrame:
    """Heavy-hitter URLs per day with estimated hits, in bounded memory.

    An estimate is off by at most 3.5 * T / counters, where T is the day's
    allow-listed hits, and a URL is reported when its estimate reaches
    ``report_share`` of T.  With the defaults (0.75% and 0.05%) every URL
    with 1% of the day is in and none with under 0.5% is.
    """
    # No more URLs than this can reach the share, even if all are overestimated.
    most = int(1 / max(report_share - 3.5 / counters, 2 / counters)) + 1
    days = status_filter(complete_hits(hits), codes).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(url, {most}, {counters})").alias("_top")
    )
    return (
        days.select(DAY, "_total", F.inline("_top").alias("url", "_est"))
        .where(F.col("_est") >= F.lit(report_share) * F.col("_total"))
        .select("url", DAY, F.col("_est").cast("double").alias("hits_est"))
    )
