"""The landing tables, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``access_lines``, ``landed_files``, ...) from a folder.

    Parquet keeps column pruning and filter pushdown for every query built on
    the result.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``access_lines`` table."""
    return read_table(spark, tables_dir, "access_lines")
