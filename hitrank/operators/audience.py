"""Who visits and where from: returning visitors, referrers, robots by label history, unique visitors from sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitrank.functions.columns import RAW_COLUMNS, log_timestamp
from hitrank.operators.hits import complete_hits, to_hits
from hitrank.operators.ranking import DAY, top_n_by_key
from hitrank.sources.logs import scan_lines

#: Registers of a daily summary, as a power of two: a standard error of 0.6 %.
SKETCH_BITS = 14

#: Days that the rolling estimates cover, the day itself included.
WEEK, MONTH = 7, 30


def visitor_retention(hits: DataFrame) -> DataFrame:
    """For each day's new visitors, how many came ``days_later`` and what share of them that is.

    Hits shrink to one row a visitor and day first, so the windows hold no
    more rows than the log has days.
    """
    days = complete_hits(hits).select("visitor", DAY).distinct()
    first = days.withColumn("first_day", F.min(DAY).over(Window.partitionBy("visitor")))
    counts = first.groupBy("first_day", F.datediff(DAY, "first_day").alias("days_later")).agg(F.count("*").alias("visitors"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / new)


def referrer_host(referrer: str | Column) -> Column:
    """Host of a web address in lower case, without user and port; null if there is none."""
    address = F.regexp_extract(referrer, r"(?i)^https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.substring_index(address, "@", -1), r":[0-9]+\z", "")
    return F.nullif(F.lower(host), F.lit(""))


def top_referrers(lines: DataFrame, n: int = 10) -> DataFrame:
    """Top-``n`` referrer hosts of each day, ties kept, from the ninth token of combined-format ``lines``."""
    records = scan_lines(lines, keep=(), names=(*RAW_COLUMNS, "referrer"))
    named = records.withColumn("referrer_host", referrer_host("referrer")).where("referrer_host IS NOT NULL")
    return top_n_by_key(to_hits(named, keep=("referrer_host",)), "referrer_host", n)


def robot_share_at_hit_time(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily hits by the label that each visitor had when the hit was made.

    A label holds from ``labelled_at`` until the visitor's next one; of
    several at one moment, ``robot`` wins.  Hits are counted by visitor and
    second before they meet the visitor's label history, a short array, so
    that no hit is compared with labels one by one across a join.
    """
    printed = log_timestamp("time_token").alias("at")
    timed = records.select("*", printed)
    hits = complete_hits(to_hits(timed, keep=("at",))).groupBy("visitor", DAY, "at").agg(F.count("*").alias("n"))
    history = labels.dropna(subset=["visitor", "labelled_at", "label"]).groupBy("visitor", "labelled_at").agg(F.max("label").alias("label"))
    history = history.groupBy("visitor").agg(F.sort_array(F.collect_list(F.struct("labelled_at", "label"))).alias("history"))
    known = F.filter("history", lambda h: h["labelled_at"] <= F.col("at"))
    label = F.get(known, F.size(known) - 1)["label"]
    labelled = hits.join(history, "visitor", "left").select(DAY, "n", F.coalesce(label, F.lit("")).alias("label"))

    def hits_of(*names: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label").isin(*names), F.col("n"))), F.lit(0)).cast("bigint")

    return labelled.groupBy(DAY).agg(
        F.sum("n").alias("hits"), hits_of("robot").alias("robot_hits"), hits_of("human").alias("human_hits"),
        hits_of("").alias("unlabelled_hits"),
    )


def add_daily_visitors(hits: DataFrame, summaries_dir: str) -> None:
    """Add the visitors of a batch of ``hits`` to the stored summaries: one small sketch a day and batch.

    Sketches merge without counting a visitor twice, so a batch may come again and late hits find their day.
    """
    summary = complete_hits(hits).groupBy(DAY).agg(F.hll_sketch_agg("visitor", F.lit(SKETCH_BITS)).alias("sketch"))
    summary.write.mode("append").parquet(summaries_dir)


def rolling_unique_visitors(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Estimated distinct visitors of the 7 and 30 days up to each day, from the stored summaries alone."""
    stored = spark.read.schema(f"{DAY} date, sketch binary").parquet(summaries_dir)
    daily = stored.groupBy(DAY).agg(F.hll_union_agg("sketch").alias("sketch"))
    reached = daily.select(F.col(DAY).alias("_from"), "sketch", F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("later"))
    reached = reached.withColumn(DAY, F.date_add("_from", F.col("later"))).join(daily.select(DAY), DAY, "left_semi")

    def estimate(days: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < days, F.col("sketch")))).cast("double").alias(f"visitors_{days}d")

    return reached.groupBy(DAY).agg(estimate(WEEK), estimate(MONTH))
