"""What late log files change in daily reports that are already published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES, status_allowed
from hitrank.operators.hits import complete_hits
from hitrank.operators.landing import deduplicated_lines
from hitrank.operators.ranking import DAY
from hitrank.plans.report_job import rank_reports
from hitrank.sources.workspace import checkpoint_root


def report_corrections(
    hits: DataFrame, landed_files: DataFrame, top_n: int = 10, codes: Sequence[str] = ALLOWED_STATUSES, published_after: int = 2
) -> DataFrame:
    """Rows of the top visitor and URL reports that differ between their first and their current edition.

    The first edition of a day counts the files that landed before the
    midnight ``published_after`` days later, the current one all files; each
    line counts once, however often it landed.  Old and new values are null
    where that edition lacks the row.

    Both editions come from one pass over the hits, which are counted before
    they are ranked; only report rows meet in the last join.
    """
    checkpoint_root(hits.sparkSession)  # makes sure that there is a checkpoint folder
    landed = landed_files.select("file_id", "landed_at")
    once = deduplicated_lines(complete_hits(hits), landed_files).join(landed, "file_id")
    in_time = F.col("landed_at") < F.date_add(DAY, published_after).cast("timestamp_ntz")
    visitor = F.struct(F.lit("visitors").alias("report"), F.col("visitor").alias("key"))
    url = F.when(status_allowed("status", codes), F.struct(F.lit("urls").alias("report"), F.col("url").alias("key")))
    keyed = once.select(DAY, in_time.alias("in_time"), F.inline(F.array_compact(F.array(visitor, url))))
    counts = keyed.groupBy("report", "key", DAY).agg(
        F.count("*").alias("now"), F.count(F.when(F.col("in_time"), 1)).alias("first")
    ).checkpoint()

    def edition(count: str, name: str) -> DataFrame:
        ranked = rank_reports(counts.where(F.col(count) > 0).select("report", "key", DAY, F.col(count).alias("HITS")), top_n)
        return ranked.withColumnsRenamed({"HITS": f"{name}_hits", "RANK": f"{name}_rank"})

    both = edition("first", "old").join(edition("now", "new"), ["report", "key", DAY], "full")
    same = F.col("old_hits").eqNullSafe(F.col("new_hits")) & F.col("old_rank").eqNullSafe(F.col("new_rank"))
    return both.where(~same)
