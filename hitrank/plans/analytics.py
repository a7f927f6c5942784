"""Analytical and data-quality queries over the landing tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitrank.operators import landing, quality, robots, sketches, traffic
from hitrank.operators import ranking as R
from hitrank.plans import settings
from hitrank.plans.core import TOP_N, hits, records
from hitrank.sources.tables import read_lines, read_table


def _table(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def distinct_visitors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors and hits per day."""
    return traffic.distinct_visitors_per_day(hits(spark, tables_dir))


def hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete hits per printed day and hour."""
    return traffic.hourly_hits(records(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per visitor and day, split at 30 idle minutes, and their mean length."""
    return traffic.visitor_sessions(records(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: complete hits and allow-listed hits."""
    return traffic.daily_totals(hits(spark, tables_dir))


def top_urls_whole_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 URLs over the whole log, six allow-listed codes, ties kept."""
    from hitrank.operators.hits import status_filter

    return traffic.top_over_span(status_filter(hits(spark, tables_dir)), "url", TOP_N)


def top_visitors_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 visitors per web server and day, ties kept."""
    return traffic.top_per_server(hits(spark, tables_dir), _table(spark, tables_dir, "landed_files"), "visitor", TOP_N)


def top_visitors_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 visitors over the seven days ending on each day, ties kept."""
    return traffic.top_trailing_days(hits(spark, tables_dir), "visitor", TOP_N, days=7)


def robot_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits of robot, human and unlabelled visitors."""
    return robots.robot_share_by_day(hits(spark, tables_dir), _table(spark, tables_dir, "host_labels"))


def robot_visitor_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned robot score for every visitor with complete hits."""
    return robots.robot_visitor_scores(records(spark, tables_dir), _table(spark, tables_dir, "host_labels"))


def approx_distinct_visitors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per day (HyperLogLog++)."""
    return sketches.approx_distinct_visitors_per_day(hits(spark, tables_dir))


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter URLs per day from bounded-memory summaries."""
    return sketches.approx_top_urls(hits(spark, tables_dir))


def reject_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rejected records per printed day, unparsable days as null."""
    return quality.reject_rate_by_day(records(spark, tables_dir))


def unknown_status_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted status tokens that are no known HTTP code."""
    return quality.unknown_status_codes(records(spark, tables_dir), _table(spark, tables_dir, "status_codes"))


def status_class_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily complete hits per status class."""
    return quality.status_class_by_day(hits(spark, tables_dir), _table(spark, tables_dir, "status_codes"))


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records and rejects of each landed file."""
    return quality.file_line_counts(read_lines(spark, tables_dir), _table(spark, tables_dir, "landed_files"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths landed more than once, the landing to keep and whether copies agree."""
    return landing.redelivered_files(_table(spark, tables_dir, "access_lines"), _table(spark, tables_dir, "landed_files"))


def doubled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once under the same file and line number."""
    return landing.doubled_rows(_table(spark, tables_dir, "access_lines"))


def arrival_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated records per printed day and days until their file landed."""
    return landing.arrival_lag_by_day(records(spark, tables_dir), _table(spark, tables_dir, "landed_files"))


def deduped_top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 visitors per day after dropping re-landed copies and doubled rows.

    Lines become hits first, so that the de-duplication shuffle moves these
    and not the text of the log.
    """
    return R.top_visitors(landing.deduplicated_lines(hits(spark, tables_dir), _table(spark, tables_dir, "landed_files")), TOP_N)


def run_settings_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up checks of every submitted report request."""
    return settings.validate_runs(_table(spark, tables_dir, "report_runs"))
