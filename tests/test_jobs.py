"""Batch jobs end to end: real CSV and Parquet I/O, reruns and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import compare
from pestgrid.plans import exports
from pestgrid.plans.curate import curate, curate_path
from pestgrid.plans.exports import export_extract
from pestgrid.schema import CSV_NAMES, CURATED_NAMES, RAW_NAMES
from pestgrid.sources.files import scan_curated, scan_parquet, sink_csv
from pestgrid.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_export_round_trip_curates_like_the_table(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "inspections")
    csv_dir = os.path.join(scratch_dir, "exports")
    sink_csv(raw.toDF(*CSV_NAMES), csv_dir)
    out = os.path.join(scratch_dir, "curated")
    report = curate_path(spark, csv_dir, out, "csv")
    got = scan_curated(spark, out).select(*CURATED_NAMES)
    n = compare(got, exports.CURATE_INSPECTIONS_SQL, sf001)
    assert report.rows == n and report.date_format == "12-hour"
    assert None in report.boroughs and "Brooklyn" in report.boroughs


def test_rerun_replaces_the_dataset(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "inspections")
    out = os.path.join(scratch_dir, "curated")
    curate(spark, raw.limit(100), out)
    first = curate(spark, raw, out)
    again = curate(spark, raw, out)
    assert first.rows == again.rows == scan_curated(spark, out).count()


def test_empty_input_gives_no_rows(spark, scratch_dir):
    from pestgrid.schema import RAW_SCHEMA
    out = os.path.join(scratch_dir, "curated")
    report = curate(spark, spark.createDataFrame([], RAW_SCHEMA), out)
    assert report.rows == 0 and scan_curated(spark, out).count() == 0


def test_extract_prunes_partitions_and_keeps_stored_order(spark, sf001, scratch_dir):
    cur = os.path.join(scratch_dir, "curated")
    curate(spark, read_table(spark, sf001, "inspections"), cur)
    out = os.path.join(scratch_dir, "extract")
    export_extract(spark, cur, out)
    from pestgrid.operators.cleaning import filter_not_null, filter_year_range
    plan = _plan(filter_not_null(filter_year_range(scan_curated(spark, cur), 2009, 2025), "borough"))
    assert "PartitionFilters: [isnotnull(year" in plan and "isnotnull(borough" in plan
    back = scan_parquet(spark, out)
    assert back.columns[-2:] == ["year", "borough"]
    compare(back.select(*CURATED_NAMES), exports.EXPORT_BI_EXTRACT_SQL, sf001)


def test_reports_read_only_needed_columns_and_stay_in_the_jvm(spark, sf001):
    from pestgrid.plans import dashboard, reports
    plan = _plan(reports.yearly_counts(spark, sf001))
    assert "ReadSchema: struct<job_ticket_or_work_order_id:string,job_id:string,inspection_date:string>" in plan
    assert "WindowGroupLimit" in plan
    for df in (reports.borough_monthly_trend(spark, sf001), dashboard.dashboard_selection(spark, sf001)):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_raw_names_and_csv_names_align():
    assert len(RAW_NAMES) == len(CSV_NAMES) == 25
    assert [n.replace(" ", "_").lower() for n in CSV_NAMES] == RAW_NAMES


def test_cli_curates_a_csv_folder(spark, sf0001, scratch_dir):
    from pestgrid.__main__ import main
    csv_dir = os.path.join(scratch_dir, "exports")
    sink_csv(read_table(spark, sf0001, "inspections").toDF(*CSV_NAMES), csv_dir)
    out = os.path.join(scratch_dir, "curated")
    assert main(["curate", "--input", csv_dir, "--output", out]) == 0
    assert scan_curated(spark, out).where(F.col("year").isNotNull()).count() > 0


def test_cli_batch_commands(spark, sf0001, scratch_dir, capsys):
    from pestgrid.__main__ import main
    from pestgrid.sources.tables import table_path
    cur, ext = os.path.join(scratch_dir, "curated"), os.path.join(scratch_dir, "extract")
    assert main(["curate", "--input", table_path(sf0001, "inspections"), "--output", cur,
                 "--source-format", "parquet"]) == 0
    assert main(["export-bi", "--input", cur, "--output", ext]) == 0
    assert scan_parquet(spark, ext).where("year < 2009 OR year > 2025 OR borough IS NULL").count() == 0
    capsys.readouterr()
    assert main(["verify", "--input", cur]) == 0
    assert '"section": "rows"' in capsys.readouterr().out
    lines = table_path(sf0001, "raw_export_lines")
    geo, bad = os.path.join(scratch_dir, "geo"), os.path.join(scratch_dir, "bad")
    assert main(["geo-clean", "--input", lines, "--output", geo, "--as-of", "2025"]) == 0
    assert main(["quarantine", "--input", lines, "--output", bad]) == 0
    assert spark.read.option("header", "true").csv(geo).count() > 0
    assert set(r.reason for r in spark.read.parquet(bad).collect()) <= {"header", "short", "long", "bad_number"}


def test_report_scans_read_only_their_columns(spark, sf001):
    import re

    from pestgrid.plans import maps, reports
    cases = {
        maps.heat_points: {"job_ticket_or_work_order_id", "job_id", "inspection_date", "latitude", "longitude"},
        reports.result_counts: {"job_ticket_or_work_order_id", "job_id", "inspection_date", "result"},
        reports.nta_hotspots: {"job_ticket_or_work_order_id", "job_id", "inspection_date", "result", "nta"},
    }
    for fn, expected in cases.items():
        plan = _plan(fn(spark, sf001))
        for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
            cols = {c.split(":")[0] for c in schema.split(",")}
            assert cols <= expected | {"approved_date"}, (fn.__name__, cols)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
