"""Data-quality views of the records: reject rates, unknown codes, status classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.functions.columns import (
    is_blank_line,
    is_rejected,
    log_date,
    strip_carriage_return,
    tokenize,
)
from hitrank.operators.hits import complete_hits
from hitrank.operators.ranking import DAY, count_by


def reject_rate_by_day(records: DataFrame) -> DataFrame:
    """Records, rejects and their share per printed day; null day is a group."""
    return (
        records.select(log_date("time_token").alias(DAY), is_rejected("status").alias("_rej"))
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_rej"), 1)).alias("rejects"))
        .withColumn("reject_share", F.col("rejects").cast("double") / F.col("records"))
    )


def unknown_status_codes(records: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Accepted status tokens that are no known HTTP code, with their counts.

    Counting per status first leaves one row per distinct token before the
    anti join with the code list (a fixed reference list, broadcast).
    """
    counts = count_by(records.where(~is_rejected("status")), "status", "records")
    codes = status_codes.select(F.col("code").alias("status")).distinct()
    return counts.join(F.broadcast(codes), "status", "left_anti")


def status_class_by_day(hits: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Complete hits per (day, status class); unlisted statuses are ``unknown``."""
    counts = count_by(complete_hits(hits), [DAY, "status"], "n")
    classes = status_codes.select(F.col("code").alias("status"), "code_class").dropDuplicates(["status"])
    return (
        counts.join(F.broadcast(classes), "status", "left")
        .groupBy(DAY, F.coalesce(F.col("code_class"), F.lit("unknown")).alias("code_class"))
        .agg(F.sum("n").alias("hits"))
    )


def file_line_counts(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per landed file: its rows, the records they give and how many are rejected.

    Counts are taken per file_id straight from the lines (one partial
    aggregation) and joined to the file table; files without rows get 0 and
    rows of unknown files are ignored.  Only the status token is read from
    each line's parse.
    """
    clean = strip_carriage_return("line")
    per_file = (
        lines.select("file_id", clean.alias("_l"))
        .select(
            "file_id",
            (~is_blank_line("_l")).alias("_rec"),
            tokenize("_l").getField("status").alias("_st"),
        )
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_rec"), 1)).alias("records"),
            F.count(F.when(F.col("_rec") & is_rejected("_st"), 1)).alias("rejects"),
        )
    )
    return (
        landed_files.select("file_id", "server")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "server",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "records", "rejects")],
        )
    )
