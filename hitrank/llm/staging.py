"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.sources.workspace import new_work_dir

_made: list[tuple[SparkSession, str]] = []


def stage(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The result no longer depends on the steps before it: losing an executor
    costs no more than reading the folder again.  The folder goes when the
    Python process ends, or earlier with ``drop_staged``.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    df.write.parquet(folder, compression=compression)
    _made.append((spark, folder))
    return spark.read.schema(df.schema).parquet(folder)


def stage_rows(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs``: ``row``, a number that no two rows share, and ``document``, all columns as one.

    Rows are numbered in the order in which they are read.  The numbers are
    stored, so they stay the same however often the copy is read.  Packed
    into one, the columns cannot clash with those that an operator adds.
    """
    return stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows", "zstd")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes for ``df`` to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def staged_by(step: Callable[[], DataFrame]) -> tuple[DataFrame, list[str]]:
    """The result of ``step``, and the folders that it staged and that ``drop_folders`` may delete later."""
    before = len(_made)
    result = step()
    return result, [folder for _, folder in _made[before:]]


def drop_folders(folders: list[str], still_read: DataFrame | None = None) -> None:
    """Delete those of ``folders``, staged by this process, that ``still_read`` does not read."""
    sources = still_read.inputFiles() if still_read is not None else []
    for entry in [e for e in _made if e[1] in folders]:
        if not any(entry[1].rsplit("/", 1)[-1] in source for source in sources):
            _delete(*entry)
            _made.remove(entry)


def drop_staged(df: DataFrame) -> None:
    """Delete the folder of a table that ``stage`` made in this process and nobody reads any more."""
    sources = {path.rsplit("/", 1)[0] for path in df.inputFiles()}
    for entry in [e for e in _made if any(s.endswith(e[1].split(":", 1)[-1]) for s in sources)]:
        _delete(*entry)
        _made.remove(entry)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _drop_all() -> None:
    for entry in _made:
        with contextlib.suppress(Exception):  # the session may have been stopped already
            _delete(*entry)
