"""The command line runs queries and the report job in the current session."""

from __future__ import annotations

import os

from hitrank.__main__ import main


def test_query_command_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "totals")
    assert main(["query", "daily_totals", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_report_job_command(spark, scratch, capsys):
    # Invented log folder with two lines.
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write('h.example - - [01/Mar/2025:10:00:00 -0700] "GET /a HTTP/1.0" 200 1\n')
        fh.write('h.example - - [01/Mar/2025:10:00:01 -0700] "GET /a HTTP/1.0" 99 1\n')
    out = os.path.join(scratch, "out")
    assert main(["report-job", "--input", folder, "--output", out, "--top-n", "3", "--stamp", "2025030110"]) == 0
    printed = capsys.readouterr().out
    assert "rejects\t1" in printed and "top_visitors\t1" in printed and "top_urls\t1" in printed
    assert os.path.isdir(os.path.join(out, "top3_visitor_2025030110"))
