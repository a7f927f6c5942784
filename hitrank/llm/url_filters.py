"""URL lists as they were when a page was fetched.

Lists change: a host is added one day and taken off another.  Dated entries
become intervals of validity, and each capture is judged by the intervals
that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*)"


def intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``since`` and ``until`` (null: still) for each stretch in which a host is listed.

    ``entries`` has ``host``, ``changed_at`` and ``listed``; of changes at the
    same moment, listing wins.  Entries with a null do not count.
    """
    sound = entries.dropna(subset=["host", "changed_at", "listed"]).groupBy(F.lower("host").alias("host"), "changed_at").agg(F.max("listed").alias("listed"))
    by_host = Window.partitionBy("host").orderBy("changed_at")
    changes = sound.withColumn("_before", F.lag("listed").over(by_host)).where("_before IS NULL OR _before != listed")
    return changes.withColumn("until", F.lead("changed_at").over(by_host)).where("listed").select("host", F.col("changed_at").alias("since"), "until")


def host_and_parents(url: Column) -> Column:
    """The host of ``url`` and its parent domains, in lower case, longest first."""
    parts = F.split(F.lower(F.regexp_extract(url, HOST, 1)), r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def listed_captures(captures: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """``captures`` with ``listed_host``: the closest listed host above its URL at ``fetched_at``, or null.

    ``captures`` has ``url``, ``fetched_at`` and the column ``key``, which
    tells rows apart; rows that share a key get the same verdict.  Captures
    without URL, time or key are not listed.
    """
    wanted = captures.select(F.col(key).alias("_key"), "fetched_at", F.explode(host_and_parents(F.col("url"))).alias("_host"))
    valid = intervals(entries)
    active = (F.col("_host") == F.col("host")) & (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = wanted.join(valid, active).groupBy("_key").agg(F.max_by("host", F.length("host")).alias("listed_host"))
    return captures.join(found, captures[key] == found["_key"], "left").drop("_key")
