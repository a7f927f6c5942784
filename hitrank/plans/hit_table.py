"""A stored table of typed hits by day, so that reports need not parse log text again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitrank.functions.columns import HIT_COLUMNS, RAW_COLUMNS, log_date, log_timestamp, printed_offset, request_url
from hitrank.operators.landing import deduplicated_lines
from hitrank.operators.ranking import DAY
from hitrank.sources.logs import scan_lines

HIT_SCHEMA = (
    "file_id bigint, line_no bigint, visitor string, requested_at timestamp_ntz, method string, "
    "url string, status string, bytes bigint, visitor_time date"
)


def typed_hits(records: DataFrame) -> DataFrame:
    """Records as hits with their UTC time, method and bytes; null where a token does not parse."""
    size = F.when(F.col("bytes_token").rlike(r"^[0-9]+\z"), F.col("bytes_token").try_cast("bigint"))
    return records.select(
        "file_id", "line_no", "visitor",
        (log_timestamp("time_token") - printed_offset("zone_token")).alias("requested_at"),
        F.substring_index("request", " ", 1).alias("method"),
        request_url("request").alias("url"), "status", size.alias("bytes"),
        log_date("time_token").alias(DAY),
    )


def _is_complete() -> Column:
    found = {"visitor": F.col("visitor"), DAY: log_date("time_token"), "url": request_url("request"), "status": F.col("status")}
    complete = F.lit(True)
    for name in HIT_COLUMNS:
        complete &= found[name].isNotNull()
    return complete


def store_hits(lines: DataFrame, landed_files: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write every complete hit of ``lines`` to ``table_dir`` by day, and all other records to ``quarantine_dir``.

    Each path counts once, by its first landing, and each line number of a
    file once.  Days that the lines hold replace those stored before, so a
    second run leaves the same table; the quarantine is replaced as a whole.
    Pass all lines of the days concerned.

    Lines become typed columns or are left out before anything is shuffled.
    Large days are written by several tasks and small ones by one.
    """
    records = scan_lines(lines)
    hits = deduplicated_lines(typed_hits(records.where(_is_complete())), landed_files)
    (
        hits.hint("rebalance", DAY)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY).parquet(table_dir)
    )
    unusable = records.where(~_is_complete()).select("file_id", "line_no", *RAW_COLUMNS)
    deduplicated_lines(unusable, landed_files).write.mode("overwrite").parquet(quarantine_dir)


def read_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored hits; filters on ``visitor_time`` read only the days that they need."""
    stored = spark.read.schema(HIT_SCHEMA).parquet(table_dir)
    return stored.select("file_id", "line_no", "visitor", DAY, "requested_at", "method", "url", "status", "bytes")


def traffic_summary(stored: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Hits, distinct visitors and bytes per server and day, and totals with null for what they cover.

    Hits are first counted by file, day and visitor, so that a busy visitor is few rows afterwards.
    All rows of a visitor then meet in one task, which marks the first of them in each total; the
    totals add up these marks, and no task keeps a set of visitors.
    """
    size = F.coalesce(F.col("bytes"), F.lit(0)).cast("decimal(38,0)")
    by_file = stored.groupBy("file_id", DAY, "visitor").agg(F.count("*").alias("hits"), F.sum(size).alias("bytes"))
    with_server = by_file.join(landed_files.select("file_id", "server"), "file_id").repartition("visitor")

    in_order = Window.partitionBy("visitor").orderBy("server", DAY)
    new_visitor = F.row_number().over(in_order) == 1
    new_server = new_visitor | ~F.lag("server").over(in_order).eqNullSafe(F.col("server"))
    new_cell = new_server | ~F.lag(DAY).over(in_order).eqNullSafe(F.col(DAY))
    new_day = F.row_number().over(Window.partitionBy("visitor", DAY).orderBy("server")) == 1
    # In the order of grouping_id: by server and day, by server, by day, over everything.
    marks = [(F.col("visitor").isNotNull() & new).cast("bigint") for new in (new_cell, new_server, new_day, new_visitor)]
    marked = with_server.select("server", DAY, "hits", "bytes", *(mark.alias(f"_first_{i}") for i, mark in enumerate(marks)))
    totals = marked.cube("server", DAY).agg(
        F.grouping_id().alias("_covers"), F.sum("hits").alias("hits"), F.sum("bytes").cast("decimal(38,0)").alias("bytes"),
        F.array(*(F.sum(f"_first_{i}") for i in range(len(marks)))).alias("_visitors"),
    ).where("hits IS NOT NULL")
    return totals.select("server", DAY, "hits", F.get("_visitors", F.col("_covers").cast("int")).alias("visitors"), "bytes")
