"""Daily counts and dense-rank top-N reports with every tie kept.

A report counts rows per (key, group) -- by default the group is the printed
day -- and keeps the keys whose count is among the group's N highest
*distinct* counts.  N counts distinct totals, not rows, so a day with at most
N distinct totals keeps every key.

Two plans, chosen by the shape of the group:

* **Few, large groups** (days).  Ranking all keys of a day in one window would
  put the whole day in one task.  Instead the distinct totals of each day are
  ranked -- a day has at most about sqrt(2 * hits) distinct totals, and only
  N of them are kept -- and that small table is joined back to the counts by
  (day, total).  With a cut the joined table holds at most N rows per day, so
  it is broadcast and the counts are never shuffled again.
* **Many, small groups** (for example each URL's days).  A window partitioned
  by the group is bounded by the number of days, and Spark's rank-limit
  pushdown drops losing rows before the window shuffle.

Both give the rank Spark's ``dense_rank`` would, ordered by count descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES, status_allowed
from hitrank.operators.hits import complete_hits, status_filter

DAY = "visitor_time"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "HITS") -> DataFrame:
    """Rows per distinct key tuple; partial aggregation runs before the shuffle."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def daily_counts(hits: DataFrame, key: str, by: str | Sequence[str] = DAY) -> DataFrame:
    """``HITS`` per (key, day) over complete hits; repeated lines each count."""
    by = _names(by)
    return count_by(complete_hits(hits), [key, *by])


def report_keys(complete: DataFrame, codes: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """``report, key, visitor_time`` of complete hits: ``visitors`` of every hit, ``urls`` of those with an allowed status.

    Each hit brings the keys of both reports at once, so that the log is read and parsed once.
    """
    counted = F.array(
        F.struct(F.lit("visitors").alias("report"), F.col("visitor").alias("key")),
        F.when(status_allowed("status", codes), F.struct(F.lit("urls").alias("report"), F.col("url").alias("key"))),
    )
    return complete.select(F.explode(counted).alias("_r"), DAY).where(F.col("_r").isNotNull()).select("_r.report", "_r.key", DAY)


def rank_totals(
    counts: DataFrame,
    group: str | Sequence[str] = DAY,
    value: str = "HITS",
    n: int | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Dense rank of each count within its group, for few, large groups.

    Ranks the distinct totals per group, keeps ranks up to ``n`` when given,
    and joins them back on (group, total).  See the module notes for why
    this avoids a whole-day window.  Set ``broadcast`` only where groups are
    days, so that the kept totals are at most ``n`` a day.
    """
    group = _names(group)
    levels = counts.select(*group, value).distinct()
    order = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = levels.withColumn("RANK", F.dense_rank().over(order))
    if n is not None:
        ranked = ranked.where(F.col("RANK") <= n)
        if broadcast:
            ranked = F.broadcast(ranked)
    return counts.join(ranked, [*group, value])


def rank_within(
    counts: DataFrame,
    group: str | Sequence[str],
    value: str = "HITS",
    n: int | None = None,
) -> DataFrame:
    """Dense rank of each count within its group, for many, small groups."""
    order = Window.partitionBy(*_names(group)).orderBy(F.col(value).desc())
    ranked = counts.withColumn("RANK", F.dense_rank().over(order))
    return ranked.where(F.col("RANK") <= n) if n is not None else ranked


def _check_n(n: int) -> int:
    if n is None or int(n) <= 0:
        raise ValueError(f"N must be a positive integer, got {n!r}")
    return int(n)


def top_n_by_key(
    hits: DataFrame,
    key: str,
    n: int,
    group: str | Sequence[str] = DAY,
    many_groups: bool = False,
) -> DataFrame:
    """Top-``n`` keys per group by hits, ties kept: ``key, group..., HITS, RANK``.

    Counts complete hits per (key, group), dense-ranks counts highest first
    within each group and keeps ``RANK <= n``.  Pass ``many_groups=True``
    when the group has many values with few keys each (such as ranking each
    URL's days).
    """
    n = _check_n(n)
    group = _names(group)
    counts = daily_counts(hits, key, group)
    ranked = rank_within(counts, group, n=n) if many_groups else rank_totals(counts, group, n=n, broadcast=group == [DAY])
    return ranked.select(key, *group, "HITS", F.col("RANK").cast("int").alias("RANK"))


def daily_rank(hits: DataFrame, key: str = "visitor") -> DataFrame:
    """Every (key, day) with its ``HITS`` and dense ``RANK`` within the day, no cut."""
    counts = daily_counts(hits, key)
    return rank_totals(counts).select(key, DAY, "HITS", F.col("RANK").cast("int"))


def top_visitors(hits: DataFrame, n: int = 10) -> DataFrame:
    """Top-``n`` visitors of each day over all statuses, ties kept."""
    return top_n_by_key(hits, "visitor", n)


def top_urls(hits: DataFrame, n: int = 10, codes: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """Top-``n`` URLs of each day, counting only allow-listed statuses."""
    return top_n_by_key(status_filter(hits, codes), "url", n)


def top_days_per_url(hits: DataFrame, n: int = 10, codes: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """Each URL's busiest days by allow-listed hits, ties kept.

    The group is the URL: many groups, each no larger than the number of
    days, so a plain window partitioned by URL is the right plan.
    """
    return top_n_by_key(status_filter(hits, codes), DAY, n, group="url", many_groups=True).select(
        "url", DAY, "HITS", "RANK"
    )


def report_order_columns(key: str) -> list[Column]:
    """Report order: day ascending, hits descending, key ascending."""
    return [F.col(DAY).asc(), F.col("HITS").desc(), F.col(key).asc()]


def with_report_position(report: DataFrame, key: str) -> DataFrame:
    """Add ``pos``: 1-based place of each row within its day in report order.

    A window per day (or per tied total) would put a whole day's tied rows
    in one task, and ties can be most of a day's keys.  Instead the report
    is sorted once with a distributed range sort, each row gets its index in
    that global order, and ``pos`` is that index minus the first index of its
    day.  The global index is the row's place in its sorted partition (the
    low 33 bits of ``monotonically_increasing_id``) plus the rows in all
    earlier partitions, taken from a table with one row per partition.  The
    sorted report is checkpointed first so every use sees the same
    partitioning.
    """
    from hitrank.sources.workspace import checkpoint_root

    checkpoint_root(report.sparkSession)
    ordered = (
        report.orderBy(*report_order_columns(key))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    indexed = ordered.join(F.broadcast(offsets), "_part").withColumn("_index", F.col("_offset") + F.col("_local"))
    starts = indexed.groupBy(DAY).agg(F.min("_index").alias("_start"))
    return (
        indexed.join(F.broadcast(starts), DAY)
        .withColumn("pos", (F.col("_index") - F.col("_start") + 1).cast("int"))
        .drop("_part", "_local", "_offset", "_index", "_start")
    )
