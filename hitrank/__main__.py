"""Command line: run a ready-made query or the report job.

    python -m hitrank query top_visitors --tables /data/landing --show 20
    python -m hitrank query top_urls --tables /data/landing --out /data/reports/top_urls
    python -m hitrank report-job --input '/logs/2025/03/*' --output /data/reports --top-n 10
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    builder = (
        SparkSession.builder.appName("hitrank")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    from hitrank.functions.columns import ALLOWED_STATUSES
    from hitrank.plans.registry import QUERIES

    parser = argparse.ArgumentParser(prog="hitrank", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit or local)")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a ready-made query over a folder of landing tables")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("--tables", required=True, help="folder holding access_lines.parquet and the other tables")
    q.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    q.add_argument("--out", help="write the result as Parquet to this folder instead of printing")

    j = sub.add_parser("report-job", help="write rejects, top visitors and top URLs from log files")
    j.add_argument("--input", required=True, help="log files or folders (plain or gzip)")
    j.add_argument("--source-url", help="fetch the log from here first, into the new folder --input")
    j.add_argument("--output", required=True, help="folder that receives the stamped output folders")
    j.add_argument("--top-n", type=int, default=10)
    j.add_argument("--codes", default=",".join(ALLOWED_STATUSES), help="comma-separated status allow-list")
    j.add_argument("--stamp", help="run stamp yyyyMMddHH (default: the current hour)")
    j.add_argument("--mode", choices=("append", "replace"), default="append")
    j.add_argument("--unprocessed", action="store_true", help="also write the unprocessed records")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = _session(args.master)
    if args.command == "query":
        df = QUERIES[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    from hitrank.plans.report_job import OUTPUTS, run_report_job

    outputs = OUTPUTS if args.unprocessed else ("rejects", "top_visitors", "top_urls")
    codes = [c for c in args.codes.split(",") if c != ""]
    written = run_report_job(
        spark, args.input if args.source_url else args.input.split(","), args.output, top_n=args.top_n, codes=codes,
        stamp=args.stamp, mode=args.mode, outputs=outputs, source_url=args.source_url,
    )
    for name, rows in written.items():
        print(f"{name}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
