"""Turning raw access-log lines into eight-token records.

Two entry points share one tokenizer:

* :func:`scan_lines` works on lines already in a column (the landing table
  ``access_lines`` or any text read), keeping identifying columns beside the
  tokens.
* :func:`read_log_files` reads plain or compressed files and folders with
  the text reader, so plain files split across tasks and gzip files are
  decompressed by Hadoop's codecs.

The schema is fixed (eight nullable strings); nothing is inferred, so the
scan is a single pass and the result does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.functions.columns import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    TOKEN_OPTIONS,
    is_blank_line,
    strip_carriage_return,
    tokenize,
)


def scan_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("file_id", "line_no"),
    names: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """One record per non-blank line: ``keep`` columns then the tokens, by default eight.

    One trailing carriage return is dropped first; lines that are then empty
    or only spaces and tabs give no record.  Repeated lines give repeated
    records.

    The tokenizer runs once per line: ``inline`` over a one-element array
    turns the parsed struct into columns through a Generate node, which the
    optimizer does not merge into later projections (a plain ``r.*`` would be
    copied into every expression that reads a token).  The struct is made in a
    projection of its own, which Spark compiles, unlike what a generator holds.
    """
    keep = [c for c in keep if c in lines.columns]
    clean = strip_carriage_return(line_col)
    return (
        lines.select(*keep, clean.alias("_line"))
        .where(~is_blank_line("_line"))
        .select(*keep, tokenize("_line", names).alias("_tokens"))
        .select(*keep, F.inline(F.array("_tokens")))
    )


def read_log_files(
    spark: SparkSession,
    paths: str | Iterable[str],
    file_id_pattern: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Records of every log file under ``paths`` (files or folders).

    Plain and gzip files mix freely in one scan; CRLF and LF endings both
    work because lines are split at LF and one trailing CR is dropped.  When
    ``file_id_pattern`` is given, its first group, taken from each file's
    path, becomes a ``file_id`` bigint column (for example
    ``r"file_id=(\\d+)"`` for folders written with ``partitionBy``).
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(list(paths))
    keep: list[str] = []
    if file_id_pattern:
        raw = raw.withColumn(
            "file_id",
            F.regexp_extract(F.input_file_name(), file_id_pattern, 1).cast("bigint"),
        )
        keep.append("file_id")
    return scan_lines(raw, "value", keep)


def read_log_csv(
    spark: SparkSession,
    paths: str | Iterable[str],
    sep: str = " ",
    infer_schema: bool = False,
) -> DataFrame:
    """The CSV reader over log files, with positional token columns.

    With ``infer_schema`` the reader samples the data first and numeric
    tokens become numbers; the default keeps eight strings and reads once.
    """
    if isinstance(paths, str):
        paths = [paths]
    options = dict(TOKEN_OPTIONS, sep=sep)
    reader = spark.read.options(**options)
    if infer_schema:
        df = reader.option("inferSchema", "true").csv(list(paths))
        names = list(RAW_COLUMNS) + [f"extra_{i}" for i in range(len(df.columns))]
        return df.toDF(*names[: len(df.columns)])
    return reader.schema(RAW_SCHEMA).csv(list(paths))
