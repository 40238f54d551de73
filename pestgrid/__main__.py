"""Command-line entry points for the batch jobs.

    python -m pestgrid curate --input EXPORTS --output CURATED [--source-format csv|parquet|lines]
    python -m pestgrid export-bi --input CURATED --output EXTRACT [--first-year 2009 --last-year 2025]
    python -m pestgrid verify --input CURATED
    python -m pestgrid geo-clean --input LINES --output CSV_DIR [--as-of YEAR]
    python -m pestgrid quarantine --input LINES --output QUARANTINE
    python -m pestgrid stream-exports --input LANDING --output CURATED --checkpoint CK [--source-format csv|lines]
    python -m pestgrid stream-feed JOB --input FEED --output OUT --checkpoint CK [--processing-time "1 minute"]

Stream commands process what is available and stop, or with ``--processing-time``
keep running until stopped. JOB is one of curate, monthly-trend, borough-hotspots,
late-arrivals, merge, daily-cells, health.

Each command runs on the session that ``spark-submit`` (or a local run) provides.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pestgrid")
    sub = parser.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("curate", help="raw export records to curated, partitioned Parquet")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--source-format", default="csv", choices=["csv", "parquet", "lines"])
    b = sub.add_parser("export-bi", help="flat extract of curated rows for BI tools")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--first-year", type=int, default=2009)
    b.add_argument("--last-year", type=int, default=2025)
    v = sub.add_parser("verify", help="schema, rows, partitions and nulls of a curated dataset")
    v.add_argument("--input", required=True)
    g = sub.add_parser("geo-clean", help="geo-valid records of export lines as CSV")
    g.add_argument("--input", required=True)
    g.add_argument("--output", required=True)
    g.add_argument("--as-of", type=int, default=None)
    q = sub.add_parser("quarantine", help="export lines that do not fit the layout")
    q.add_argument("--input", required=True)
    q.add_argument("--output", required=True)
    se = sub.add_parser("stream-exports", help="curate export files as they land")
    se.add_argument("--input", required=True)
    se.add_argument("--output", required=True)
    se.add_argument("--checkpoint", required=True)
    se.add_argument("--source-format", default="csv", choices=["csv", "lines"])
    se.add_argument("--processing-time", default=None)
    sf = sub.add_parser("stream-feed", help="run one job over the change feed")
    sf.add_argument("job", choices=["curate", "monthly-trend", "borough-hotspots", "late-arrivals", "merge",
                                    "daily-cells", "health"])
    sf.add_argument("--input", required=True)
    sf.add_argument("--output", required=True)
    sf.add_argument("--checkpoint", required=True)
    sf.add_argument("--processing-time", default=None)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"pestgrid-{args.cmd}").getOrCreate()
    if args.cmd == "curate":
        from pestgrid.plans.curate import curate_path
        report = curate_path(spark, args.input, args.output, args.source_format)
        print(json.dumps(report.__dict__, default=str))
    elif args.cmd == "export-bi":
        from pestgrid.plans.exports import export_extract
        export_extract(spark, args.input, args.output, args.first_year, args.last_year)
    elif args.cmd == "verify":
        from pestgrid.plans.exports import verify_dataset
        for row in verify_dataset(spark, args.input).toLocalIterator():
            print(json.dumps(row.asDict()))
    elif args.cmd == "geo-clean":
        from pestgrid.plans.geo_clean import geo_clean_export
        from pestgrid.sources.files import scan_parquet
        geo_clean_export(spark, scan_parquet(spark, args.input), args.output, as_of=args.as_of)
    elif args.cmd == "quarantine":
        from pestgrid.plans.export_files import quarantine_lines
        from pestgrid.sources.files import scan_parquet
        quarantine_lines(spark, scan_parquet(spark, args.input), args.output)
    elif args.cmd in ("stream-exports", "stream-feed"):
        from pestgrid.streaming import jobs as J
        common = dict(processing_time=args.processing_time)
        if args.cmd == "stream-exports":
            started = J.curate_landed_exports(spark, args.input, args.output, args.checkpoint,
                                              source_format=args.source_format, **common)
        else:
            src, out, ck = args.input, args.output, args.checkpoint
            started = {
                "curate": lambda: J.curate_feed(spark, src, out, ck, **common),
                "monthly-trend": lambda: J.running_counts(
                    spark, src, out, ck, ["year", "month"], "total_inspections", "rat_signs", **common),
                "borough-hotspots": lambda: J.running_counts(
                    spark, src, out, ck, ["borough"], "inspections", "rat_signs", **common),
                "late-arrivals": lambda: J.quarantine_late(spark, src, out, ck, **common),
                "merge": lambda: J.merge_feed(spark, src, out, ck, **common),
                "daily-cells": lambda: J.daily_cell_counts(spark, src, out, ck, **common),
                "health": lambda: J.feed_health(spark, src, out, ck, **common),
            }[args.job]()
        queries = started if isinstance(started, list) else [started] if started is not None else []
        for q in queries:
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
