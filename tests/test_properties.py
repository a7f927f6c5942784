"""Properties that tie the operators together, over real and hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hitrank.functions.columns import ALLOWED_STATUSES, RAW_COLUMNS
from hitrank.operators import ranking as R
from hitrank.operators.hits import complete_hits, rejected_records, status_filter, to_hits, unprocessed_records
from hitrank.plans import core
from hitrank.sources.logs import read_log_csv, scan_lines

# An allow-list of valid codes, so that allowed and rejected rows cannot overlap.
EIGHT_CODES = ("200", "302", "304", "400", "403", "404", "500", "501")


def test_allowed_rejected_and_rest_partition_the_records(spark, odd):
    records = core.records(spark, odd).select(*RAW_COLUMNS).cache()
    allowed = records.where(F.col("status").isin(list(EIGHT_CODES)))
    rejected = rejected_records(records)
    rest = records.subtract(allowed).subtract(rejected)
    assert allowed.count() + rejected.count() + records.exceptAll(allowed).exceptAll(rejected).count() == records.count()
    assert allowed.intersect(rejected).count() == 0
    assert rest.distinct().count() == unprocessed_records(records, EIGHT_CODES).count()
    records.unpersist()


def test_daily_hits_sum_to_complete_hits(spark, odd):
    hits = core.hits(spark, odd)
    total = R.daily_counts(hits, "visitor").agg(F.sum("HITS")).collect()[0][0]
    assert total == complete_hits(hits).count()


def test_top_n_is_contained_in_top_n_plus_one(spark, sf001):
    hits = core.hits(spark, sf001).cache()
    for n in (1, 2, 3):
        small = R.top_visitors(hits, n)
        large = R.top_visitors(hits, n + 1)
        assert small.exceptAll(large).count() == 0
        assert small.where(F.col("RANK") > n).count() == 0
    hits.unpersist()


def test_status_filter_keeps_exact_codes_only(spark, odd):
    kept = status_filter(core.hits(spark, odd))
    assert kept.where(~F.col("status").isin(list(ALLOWED_STATUSES))).count() == 0


def test_a_third_of_rows_from_one_visitor(spark):
    # Invented skewed log: one host makes a third of all lines, over three days.
    from collections import Counter

    lines, keys = [], []
    for i in range(3000):
        host = "hot.example" if i % 3 == 0 else f"h{i % 400}.example"
        day = 1 + (i // 3) % 3
        keys.append((host, day))
        lines.append((1, i, f'{host} - - [0{day}/Mar/2025:10:00:00 -0700] "GET /p{i % 7} HTTP/1.0" 200 1'))
    df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string").repartition(6)
    got = sorted((r["visitor"], r["visitor_time"].day, r["HITS"], r["RANK"]) for r in R.top_visitors(to_hits(scan_lines(df)), 2).collect())
    counts = Counter(keys)
    want = []
    for day in (1, 2, 3):
        totals = sorted({n for (h, d), n in counts.items() if d == day}, reverse=True)
        for (h, d), n in counts.items():
            if d == day and totals.index(n) < 2:
                want.append((h, d, n, totals.index(n) + 1))
    assert got == sorted(want)
    assert {r[0] for r in got if r[3] == 1} == {"hot.example"}


def test_csv_reader_with_other_separator_and_inference(spark, scratch):
    # Invented tab-separated log lines.
    path = f"{scratch}/tabbed.log"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a.example\t-\t-\t[01/Mar/2025:10:00:00\t-0700]\t"GET /a HTTP/1.0"\t200\t10\n')
        fh.write('b.example\t-\t-\t[01/Mar/2025:10:00:01\t-0700]\t"GET /b HTTP/1.0"\t404\t20\n')
    fixed = read_log_csv(spark, path, sep="\t")
    assert fixed.columns == list(RAW_COLUMNS)
    assert [r["request"] for r in fixed.orderBy("visitor").collect()] == ["GET /a HTTP/1.0", "GET /b HTTP/1.0"]
    inferred = read_log_csv(spark, path, sep="\t", infer_schema=True)
    assert dict(inferred.dtypes)["status"] == "int"
