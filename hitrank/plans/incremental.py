"""Incremental daily counts and reports that survive stops without double counting.

Logs land file by file.  Instead of recounting everything, each run takes
the files not counted yet, counts their hits and merges them into stored
daily counts; reports are then rewritten only for the days those files
touched.

Storage layout under one root folder, all written through Spark so it can
live on any shared file system:

* ``deltas/batch=<n>/<day column>=<d>/`` -- counts contributed by batch n;
* ``files/batch=<n>/`` -- the file ids batch n counted;
* ``commits/batch=<n>/`` -- batch n is committed;
* ``published/batch=<n>/`` -- the table and reports include batch n;
* ``table/<day column>=<d>/`` -- merged counts, rebuilt per touched day from
  the committed deltas;
* ``report/<day column>=<d>/`` -- ranked reports, rebuilt per touched day;
* ``snapshots/upto=<n>/`` and ``snapshot_commits/upto=<n>/`` -- every few
  batches, all merged counts as of batch n, which later reads start from.

A batch that stops before its commit is simply redone: its delta and file
folders are overwritten with the same content, and uncommitted batches are
never read.  The merged table and reports are derived from committed deltas
only, so rebuilding them again is harmless; a resumed run rebuilds the days
of the last committed batch first when it was not marked published.
Counting scans the range of file ids that the batch spans; rebuilding reads only the touched
days' deltas after the newest snapshot (partition pruning).  Writes ask for
partitions balanced by day, so adaptive execution gives a busy day several tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hitrank.functions.columns import ALLOWED_STATUSES
from hitrank.operators.hits import complete_hits, to_hits
from hitrank.operators.ranking import DAY, count_by, rank_totals, report_keys
from hitrank.sources.logs import scan_lines
from hitrank.sources.workspace import path_exists

log = logging.getLogger(__name__)


class CountStore:
    """Batch-committed daily counts keyed by ``keys`` plus the day column."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], value: str = "hits"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.value = value
        self._committed: list[int] | None = None

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _read(self, part: str) -> DataFrame | None:
        if not path_exists(self.spark, self._path(part)):
            return None
        try:
            return self.spark.read.option("basePath", self._path(part)).parquet(self._path(part))
        except AnalysisException:
            return None

    def committed(self) -> list[int]:
        """Ids of committed batches (a short list, one entry per run).

        Read once per store object; :meth:`commit` keeps it current.
        """
        if self._committed is None:
            commits = self._read("commits")
            self._committed = [] if commits is None else sorted(r[0] for r in commits.select("batch").distinct().collect())
        return list(self._committed)

    def counted_files(self) -> DataFrame:
        """File ids counted by committed batches."""
        files = self._read("files")
        done = self.committed()
        if files is None or not done:
            return self.spark.createDataFrame([], "file_id bigint")
        return files.where(F.col("batch").isin(done)).select("file_id").distinct()

    def write_batch(self, batch: int, deltas: DataFrame, file_ids: DataFrame) -> list:
        """Store a batch's counts and file ids (replacing any earlier attempt); return its days."""
        deltas.hint("rebalance", F.col(DAY)).write.mode("overwrite").partitionBy(DAY).parquet(self._path(f"deltas/batch={batch}"))
        file_ids.coalesce(1).write.mode("overwrite").parquet(self._path(f"files/batch={batch}"))
        written = self.spark.read.parquet(self._path(f"deltas/batch={batch}"))
        return [r[0] for r in written.select(DAY).distinct().collect()]

    def commit(self, batch: int) -> None:
        self.spark.createDataFrame([(batch,)], "committed int").write.mode("overwrite").parquet(
            self._path(f"commits/batch={batch}")
        )
        self._committed = sorted(set(self.committed()) | {batch})

    def days_of(self, batch: int) -> list:
        deltas = self._read(f"deltas/batch={batch}")
        return [] if deltas is None else [r[0] for r in deltas.select(DAY).distinct().collect()]

    def latest_snapshot(self) -> int | None:
        """Batch id of the newest committed snapshot, if any."""
        marks = self._read("snapshot_commits")
        return None if marks is None else marks.agg(F.max("upto")).collect()[0][0]

    def totals(self, days: Sequence | None = None) -> DataFrame:
        """Merged counts over committed batches, optionally only for some days.

        Starts from the newest committed snapshot and adds only the deltas
        of later committed batches, so reads do not grow with the number of
        batches ever run.
        """
        deltas = self._read("deltas")
        if deltas is None:
            return self.spark.createDataFrame([], f"{', '.join(k + ' string' for k in self.keys)}, {DAY} date, {self.value} bigint")
        upto = self.latest_snapshot()
        later = [b for b in self.committed() if upto is None or b > upto]
        parts = deltas.where(F.col("batch").isin(later)).select(*self.keys, DAY, self.value)
        if upto is not None:
            parts = parts.unionByName(self._read(f"snapshots/upto={upto}").select(*self.keys, DAY, self.value))
        if days is not None:
            parts = parts.where(F.col(DAY).isin(list(days)))
        return parts.groupBy(*self.keys, DAY).agg(F.sum(self.value).cast("bigint").alias(self.value))

    def snapshot(self, upto: int) -> None:
        """Write the merged counts as of committed batch ``upto``, then mark it committed.

        Only called right after batch ``upto`` commits, so the counts are
        exactly those of batches up to it; rewriting it is harmless.
        """
        (
            self.totals()
            .hint("rebalance", F.col(DAY))
            .write.mode("overwrite")
            .partitionBy(DAY)
            .parquet(self._path(f"snapshots/upto={upto}"))
        )
        self.spark.createDataFrame([(upto,)], "upto int").write.mode("overwrite").parquet(
            self._path(f"snapshot_commits/upto={upto}")
        )

    def rebuild_table(self, days: Sequence) -> None:
        """Rewrite the merged table's partitions of ``days`` from committed deltas."""
        if not days:
            return
        (
            self.totals(days)
            .hint("rebalance", F.col(DAY))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(self._path("table"))
        )

    def mark_published(self, batch: int) -> None:
        """Record that the table and reports include batch ``batch``."""
        self.spark.createDataFrame([(batch,)], "published int").write.mode("overwrite").parquet(
            self._path(f"published/batch={batch}")
        )

    def published(self, batch: int) -> bool:
        return path_exists(self.spark, self._path(f"published/batch={batch}"))

    def table(self) -> DataFrame | None:
        return self._read("table")


def _batch_lines(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Lines of the batch; files land in the order of their ids, so the scan skips most others by their range."""
    first, last = file_ids.agg(F.min("file_id"), F.max("file_id")).collect()[0]
    return lines.where(F.col("file_id").between(first, last)).join(file_ids, "file_id", "left_semi")


def _pending_files(lines: DataFrame, landed_files: DataFrame | None, store: CountStore) -> DataFrame:
    """Uncounted file ids with their place in landing order (unlanded ones last)."""
    present = lines.select("file_id").distinct()
    if landed_files is not None:
        present = present.join(landed_files.select("file_id", "landed_at"), "file_id", "left")
    else:
        present = present.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    return present.join(store.counted_files(), "file_id", "left_anti")


def _take_batch(pending: DataFrame, max_files: int | None) -> DataFrame:
    """The first ``max_files`` pending files in landing order, or all of them.

    ``orderBy`` + ``limit`` keeps the best ``max_files`` rows per partition
    before merging, so no task ever holds more than one batch of file ids.
    """
    if max_files is None:
        return pending.select("file_id")
    ordered = pending.orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_id").asc())
    return ordered.limit(max_files).select("file_id")


def merge_daily_hits(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    file_ids: DataFrame,
    snapshot_every: int = 20,
) -> int:
    """Merge the daily visitor hits of ``file_ids`` into the table under ``root``.

    File ids already merged are skipped.  Returns the number of file ids
    merged by this call.
    """
    store = CountStore(spark, root, ["visitor"], "hits")
    _recover(store)
    new_ids = file_ids.select("file_id").distinct().join(store.counted_files(), "file_id", "left_anti").cache()
    n_files = new_ids.count()
    if n_files == 0:
        new_ids.unpersist()
        return 0
    batch = (max(store.committed()) + 1) if store.committed() else 0
    counts = count_by(complete_hits(to_hits(scan_lines(_batch_lines(lines, new_ids)))), ["visitor", DAY], "hits")
    days = store.write_batch(batch, counts, new_ids)
    store.commit(batch)
    store.rebuild_table(days)
    store.mark_published(batch)
    if snapshot_every and batch % snapshot_every == snapshot_every - 1:
        store.snapshot(batch)
    new_ids.unpersist()
    log.info("merged batch %d: %d files, %d days", batch, n_files, len(days))
    return n_files


def merge_next_files(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    landed_files: DataFrame | None = None,
    max_files: int | None = None,
    snapshot_every: int = 20,
) -> int:
    """Merge the next ``max_files`` unmerged files, in landing order; 0 when none are left."""
    store = CountStore(spark, root, ["visitor"], "hits")
    batch_ids = _take_batch(_pending_files(lines, landed_files, store), max_files)
    return merge_daily_hits(spark, root, lines, batch_ids, snapshot_every=snapshot_every)


def merged_daily_hits(spark: SparkSession, root: str) -> DataFrame:
    """The persisted ``visitor, visitor_time, hits`` table."""
    table = CountStore(spark, root, ["visitor"], "hits").table()
    if table is None:
        return spark.createDataFrame([], "visitor string, visitor_time date, hits bigint")
    return table.select("visitor", DAY, "hits")


def _recover(store: CountStore) -> None:
    """Rebuild the days of the last committed batch if a stop cut that short."""
    done = store.committed()
    if done and not store.published(done[-1]):
        store.rebuild_table(store.days_of(done[-1]))
        store.mark_published(done[-1])


def report_deltas(hits: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Hits per (report, key, day): ``visitors`` over all statuses, ``urls`` over allowed ones."""
    return count_by(report_keys(complete_hits(hits), codes), ["report", "key", DAY], "hits")


def _rewrite_reports(store: CountStore, days: Sequence, top_n: int) -> None:
    if not days:
        return
    counts = store.totals(days).withColumnRenamed("hits", "HITS")
    ranked = rank_totals(counts, ["report", DAY], n=top_n).select(
        "report", "key", DAY, "HITS", F.col("RANK").cast("int").alias("RANK")
    )
    (
        ranked.hint("rebalance", F.col(DAY))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(f"{store.root}/report")
    )


def update_top_reports(
    spark: SparkSession,
    root: str,
    lines: DataFrame,
    landed_files: DataFrame | None = None,
    top_n: int = 10,
    codes: Sequence[str] = ALLOWED_STATUSES,
    max_files: int | None = None,
    snapshot_every: int = 20,
) -> int:
    """Count the next files not counted yet and rewrite the reports of the days they touch.

    Files are taken in ``landed_at`` order (then file id), at most
    ``max_files`` per call.  Returns how many files were counted; 0 means
    the reports are current.
    """
    store = CountStore(spark, root, ["report", "key"], "hits")
    done = store.committed()
    if done and not store.published(done[-1]):
        _rewrite_reports(store, store.days_of(done[-1]), top_n)
        store.mark_published(done[-1])
    batch_ids = _take_batch(_pending_files(lines, landed_files, store), max_files).cache()
    n_files = batch_ids.count()
    if n_files == 0:
        batch_ids.unpersist()
        return 0
    batch = (done[-1] + 1) if done else 0
    deltas = report_deltas(to_hits(scan_lines(_batch_lines(lines, batch_ids))), codes)
    days = store.write_batch(batch, deltas, batch_ids)
    store.commit(batch)
    _rewrite_reports(store, days, top_n)
    store.mark_published(batch)
    if snapshot_every and batch % snapshot_every == snapshot_every - 1:
        store.snapshot(batch)
    batch_ids.unpersist()
    log.info("report batch %d: %d files, %d days rewritten", batch, n_files, len(days))
    return n_files


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored reports: ``report, key, visitor_time, HITS, RANK``."""
    if not path_exists(spark, f"{root.rstrip('/')}/report"):
        return spark.createDataFrame([], "report string, key string, visitor_time date, HITS bigint, RANK int")
    try:
        report = spark.read.parquet(f"{root.rstrip('/')}/report")
    except AnalysisException:
        return spark.createDataFrame([], "report string, key string, visitor_time date, HITS bigint, RANK int")
    return report.select("report", "key", DAY, "HITS", "RANK")


#: Most files of one batch, whose ids are put in landing order by a single task.
MOST_FILES = 100_000


def batch_size_for(n_files: int, batches: int) -> int:
    """Files per batch, so that all are taken in about ``batches``, or in more where these would be too large."""
    return min(MOST_FILES, max(1, -(-n_files // batches)))
