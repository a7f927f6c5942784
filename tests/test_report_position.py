"""Report positions from the distributed sort agree with a per-day row number."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hitrank.operators.ranking import report_order_columns, with_report_position


def test_positions_match_row_number_with_large_tie_groups(spark):
    rng = random.Random(3)
    # Invented report rows: three days, many tied totals, keys with odd characters.
    rows = []
    for d in range(3):
        for i in range(2000):
            rows.append((f"v{rng.randrange(10**6)}-{i}" + ("É" if i % 7 == 0 else ""), dt.date(2025, 3, 1 + d),
                         rng.choice([1, 1, 1, 2, 3]), 1))
    report = spark.createDataFrame(rows, "visitor string, visitor_time date, HITS bigint, RANK int").repartition(5)
    got = with_report_position(report, "visitor")
    w = Window.partitionBy("visitor_time").orderBy(*report_order_columns("visitor")[1:])
    expected = report.withColumn("pos", F.row_number().over(w))
    assert sorted(tuple(r) for r in got.select("visitor", "visitor_time", "HITS", "RANK", "pos").collect()) == sorted(
        tuple(r) for r in expected.collect()
    )
