"""Queries over the access log: records, hits, filters and daily reports.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over the whole ``access_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.functions.columns import log_date, request_url
from hitrank.operators import hits as H
from hitrank.operators import ranking as R
from hitrank.sources.logs import scan_lines
from hitrank.sources.tables import read_lines, read_table

# Report parameters the daily job ships with.
TOP_N = 10


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-token records of every non-blank landed line, with file_id and line_no."""
    return scan_lines(read_lines(spark, tables_dir))


def hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record projected to visitor, day, URL and status."""
    return H.to_hits(records(spark, tables_dir))


def complete_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with all four hit columns present."""
    return H.complete_hits(hits(spark, tables_dir))


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize every landed line into the eight Common Log Format fields."""
    return records(spark, tables_dir)


def log_date_of_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed day of each record's time token, null when it does not parse."""
    return records(spark, tables_dir).select(
        "file_id", "line_no", "time_token", log_date("time_token").alias("visitor_time")
    )


def request_url_of_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL of each record: the second space-separated word of its request."""
    return records(spark, tables_dir).select(
        "file_id", "line_no", "request", request_url("request").alias("url")
    )


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose status is malformed, with all eight tokens."""
    return H.rejected_records(records(spark, tables_dir))


def status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose status is one of the six default codes."""
    return H.status_filter(hits(spark, tables_dir))


def daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per visitor per day over complete hits."""
    return R.daily_counts(hits(spark, tables_dir), "visitor").withColumnRenamed("HITS", "hits")


def daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each visitor's daily hits within its day, no cut."""
    return R.daily_rank(hits(spark, tables_dir), "visitor")


def top_n_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 status values per day over all complete hits."""
    return R.top_n_by_key(hits(spark, tables_dir), "status", TOP_N)


def top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 visitors per day over all statuses, ties kept."""
    return R.top_visitors(hits(spark, tables_dir), TOP_N)


def top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 URLs per day over the six allow-listed codes, ties kept."""
    return R.top_urls(hits(spark, tables_dir), TOP_N)


def top_days_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 days of each URL by allow-listed hits, ties kept."""
    return R.top_days_per_url(hits(spark, tables_dir), TOP_N)


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-visitor report rows with their position in report order."""
    positioned = R.with_report_position(top_visitors(spark, tables_dir), "visitor")
    return positioned.select("visitor", "visitor_time", "HITS", "RANK", "pos")


def unprocessed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records neither rejected nor allow-listed."""
    return H.unprocessed_records(records(spark, tables_dir))


def top_broken_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 URLs per day by 404 hits, ties kept."""
    return R.top_n_by_key(H.status_filter(hits(spark, tables_dir), ["404"]), "url", TOP_N)


def undated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose printed day does not parse."""
    return H.undated_records(records(spark, tables_dir))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the input and of each output of the report job.

    Two passes over the log, whatever the number of datasets: one aggregate
    over the records counts records, rejects and complete hits together, and
    the report counts come from the job's own grouping-sets aggregation,
    ranked and counted per report.  The input row count is read from the
    Parquet footers.
    """
    from hitrank.functions.columns import ALLOWED_STATUSES, HIT_COLUMNS, is_rejected
    from hitrank.plans.report_job import rank_reports, report_counts

    lines = read_table(spark, tables_dir, "access_lines")
    recs = H.to_hits(records(spark, tables_dir), keep=()).withColumn(
        "_rej", is_rejected("status")
    )
    complete = F.lit(True)
    for c in HIT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_record = recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_rej"), 1)).alias("rejects"),
        F.count(F.when(complete, 1)).alias("complete_hits"),
    )
    per_record = per_record.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("dataset"), F.col(name).alias("records"))
            for name in ("records", "rejects", "complete_hits")
        ])).alias("_d")
    ).select("_d.dataset", "_d.records")
    reports = rank_reports(report_counts(H.to_hits(records(spark, tables_dir)), ALLOWED_STATUSES), TOP_N)
    names = spark.createDataFrame([("visitors", "top_visitors"), ("urls", "top_urls")], "report string, dataset string")
    per_report = names.join(reports.groupBy("report").agg(F.count(F.lit(1)).alias("records")), "report", "left").select(
        "dataset", F.coalesce(F.col("records"), F.lit(0)).alias("records")
    )
    total = lines.agg(F.count(F.lit(1)).alias("records")).select(F.lit("input").alias("dataset"), "records")
    return total.unionByName(per_record).unionByName(per_report)
