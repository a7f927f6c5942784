"""Ready-made queries on the stored hits, visitors' habits and shareable copies."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.operators import audience, pseudonyms, sessions
from hitrank.plans import corrections
from hitrank.plans import hit_table as hit_tables
from hitrank.plans.core import hits, log_scan
from hitrank.sinks.delimited import write_log_lines
from hitrank.sources.tables import read_lines, read_table
from hitrank.sources.workspace import new_work_dir


def hit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all landed logs as typed hits by day, each line once, and read the table back."""
    root = new_work_dir(spark, "hit-table")
    hit_tables.store_hits(read_lines(spark, tables_dir), read_table(spark, tables_dir, "landed_files"), f"{root}/hits", f"{root}/quarantine")
    return hit_tables.read_hits(spark, f"{root}/hits")


def traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, distinct visitors and bytes per server and day, with totals."""
    return hit_tables.traffic_summary(hit_table(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


def shareable_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of the log with pseudonyms for visitors, under a secret made for this run and kept nowhere."""
    shared = pseudonyms.shareable_records(log_scan(spark, tables_dir), secrets.token_hex(32))
    write_log_lines(shared, new_work_dir(spark, "shareable-log"))
    return shared


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new visitors come back on each later day."""
    return audience.visitor_retention(hits(spark, tables_dir))


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 referrer hosts per day over the logs of web servers and edge caches, ties kept."""
    lines = read_lines(spark, tables_dir).select("line").union(read_table(spark, tables_dir, "edge_lines").select("line"))
    return audience.top_referrers(lines)


def robot_share_at_hit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits of robots, humans and unlabelled visitors, by the label valid at each hit."""
    return audience.robot_share_at_hit_time(log_scan(spark, tables_dir), read_table(spark, tables_dir, "host_labels"))


def rolling_unique_visitors(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Estimated weekly and monthly unique visitors, from daily summaries stored batch by batch."""
    folder = new_work_dir(spark, "daily-visitors")
    every = hits(spark, tables_dir)
    for batch in range(batches):
        audience.add_daily_visitors(every.where(F.pmod(F.xxhash64("file_id"), F.lit(batches)) == batch), folder)
    return audience.rolling_unique_visitors(spark, folder)


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of two or three pages that at least 1 % of all sessions follow."""
    return sessions.frequent_paths(log_scan(spark, tables_dir))


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late files changed in the daily top-10 reports after these were first published."""
    return corrections.report_corrections(hits(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))
