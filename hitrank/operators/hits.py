"""From records to hits: projection, completeness, status filters, quality splits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitrank.functions.columns import (
    ALLOWED_STATUSES,
    HIT_COLUMNS,
    RAW_COLUMNS,
    is_rejected,
    log_date,
    request_url,
    status_allowed,
)

ID_COLUMNS = ("file_id", "line_no")


def _ids(df: DataFrame, keep: Sequence[str]) -> list[str]:
    return [c for c in keep if c in df.columns]


def to_hits(records: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Project records to ``visitor, visitor_time, url, status``; drops no rows.

    The visitor and status tokens are unchanged; the day is the printed one
    and the URL the second word of the request.  ``keep`` columns (record
    identifiers by default) are carried in front.
    """
    return records.select(
        *_ids(records, keep),
        F.col("visitor"),
        log_date("time_token").alias("visitor_time"),
        request_url("request").alias("url"),
        F.col("status"),
    )


def select_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` so that later filters and projections read them instead of computing them again.

    Spark moves a filter below the projection that it follows, with a copy of
    each expression it reads, but not below the Generate node used here.
    """
    return df.select(F.struct(*columns).alias("_row")).select(F.inline(F.array("_row")))


def hits_to_count(records: DataFrame) -> DataFrame:
    """Complete hits of records, with the day and the URL of each taken from its tokens once."""
    hits = select_once(
        records, F.col("visitor"), log_date("time_token").alias("visitor_time"),
        request_url("request").alias("url"), F.col("status"),
    )
    return complete_hits(hits)


def complete_hits(hits: DataFrame) -> DataFrame:
    """Hits with all four hit columns present; the rows every count uses.

    An empty-string URL or a malformed status is a value and stays.
    """
    return hits.na.drop(how="any", subset=list(HIT_COLUMNS))


def status_filter(hits: DataFrame, codes: Iterable[str] = ALLOWED_STATUSES) -> DataFrame:
    """Rows whose status equals one of ``codes`` exactly, as text."""
    return hits.where(status_allowed("status", codes))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records whose status token is null or holds no ``[1-5][0-9][0-9]``.

    Rejects are copied out, not removed: callers keep using all records for
    hits.
    """
    return records.where(is_rejected("status"))


def unprocessed_records(records: DataFrame, codes: Iterable[str] = ALLOWED_STATUSES) -> DataFrame:
    """Distinct eight-token records neither rejected nor allow-listed.

    One filter and one ``distinct`` -- the same rows as subtracting the
    allowed and the rejected sets from the distinct records, in one shuffle.
    """
    return (
        records.where(~is_rejected("status") & ~status_allowed("status", codes))
        .select(*RAW_COLUMNS)
        .distinct()
    )


def undated_records(records: DataFrame) -> DataFrame:
    """Accepted records whose printed day does not parse.

    They pass the reject test yet drop out of every report, because every
    count needs a day.
    """
    return records.where(~is_rejected("status") & log_date("time_token").isNull()).select(
        *_ids(records, ID_COLUMNS), "visitor", "time_token", "status"
    )
