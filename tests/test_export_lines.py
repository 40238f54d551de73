"""Export-line jobs against plain-Python versions of their rules."""

from __future__ import annotations

import math
from collections import Counter

import brute
import pytest
from pestgrid.plans import export_files, geo_clean
from pestgrid.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return [tuple(r) for r in read_table(spark, sf001, "raw_export_lines").collect()]


def _norm(t):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in t)


def test_scan_export_typed(spark, sf001, lines):
    got = Counter(_norm(tuple(r)) for r in export_files.scan_export_typed(spark, sf001).collect())
    want = Counter(_norm((f, n) + brute.typed(l)) for f, n, l in lines if n != 1)
    assert got == want


def test_malformed_export_lines(spark, sf001, lines):
    got = {(r.file_name, r.line_no): r.reason for r in export_files.malformed_export_lines(spark, sf001).collect()}
    assert got == brute.malformed(lines)
    assert set(got.values()) >= {"short", "long", "bad_number"}


def test_export_schema_check(spark, sf001, lines):
    from pestgrid.schema import compare_header
    got = Counter(tuple(r) for r in export_files.export_schema_check(spark, sf001).collect())
    want = Counter((f,) + r for f, n, l in lines if n == 1 for r in compare_header(l.split(",")))
    assert got == want


def _export_curated_brute(lines, per_file: bool):
    recs = [(f, n) + brute.typed(l) for f, n, l in lines if n != 1]
    by_file = {}
    for r in recs:
        by_file.setdefault(r[0] if per_file else None, []).append(r)
    parsed = []
    for group in by_file.values():
        unparsed = sum(1 for r in group if brute.ts12(r[2 + 16]) is None)
        fallback = unparsed / len(group) > 0.8
        for r in group:
            ts = (brute.tsd if fallback else brute.ts12)(r[2 + 16])
            if ts is not None:
                parsed.append((r, ts))
    best = {}
    for r, ts in parsed:
        key = (r[2 + 1], ts)
        rank = (r[2 + 2] is None, r[2 + 2] or "", r[0], r[1])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return {k: (v[1][2 + 2], v[1][0]) for k, v in best.items()}


def test_curate_inspection_export(spark, sf001, lines):
    got = {(r.job_ticket_or_work_order_id, r.inspection_ts): r.job_id
           for r in export_files.curate_inspection_export(spark, sf001).collect()}
    want = {k: v[0] for k, v in _export_curated_brute(lines, per_file=False).items()}
    assert got == want


def test_geo_clean_reports(spark, sf001, lines):
    recs = brute.geo_records(lines)
    kept = [r for r in recs if r["Year"] is not None and 2009 <= r["Year"] <= 2025]
    assert Counter(r.borough for r in geo_clean.borough_counts(spark, sf001).collect()
                   for _ in range(r.rows)) == Counter(r["BOROUGH"] for r in kept)
    got = Counter((r.borough, r.result, r.rows) for r in geo_clean.borough_result_counts(spark, sf001).collect())
    want = Counter((b, res, c) for (b, res), c in Counter((r["BOROUGH"], r["RESULT"]) for r in kept).items())
    assert got == want
    years = {(r.stage, r.year): r.rows for r in geo_clean.geo_yearly_counts(spark, sf001).collect()}
    before = Counter(r["Year"] for r in recs)
    assert {y: c for (s, y), c in years.items() if s == "before"} == dict(before)
    assert {y: c for (s, y), c in years.items() if s == "after"} == {
        y: c for y, c in before.items() if y is not None and 2009 <= y <= 2025}
    grid = Counter((r.year, r.lat_rounded, r.lon_rounded, r["count"])
                   for r in geo_clean.density_grid_by_year(spark, sf001).collect())
    cells = Counter((r["Year"], brute.cell(r["_lat"]), brute.cell(r["_lon"])) for r in kept
                    if brute.is_num(r["_lat"]) and brute.is_num(r["_lon"]))
    assert grid == Counter((y, a, b, c) for (y, a, b), c in cells.items())
    zips = [(r.rank, r.zip_code, r.rows) for r in geo_clean.top_zip_codes(spark, sf001).orderBy("rank").collect()]
    zc = sorted(Counter(r["ZIP_CODE"] for r in kept).items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    assert zips == [(i + 1, z, c) for i, (z, c) in enumerate(zc[:10])]


def test_named_column_far_to_the_right(spark):
    from pestgrid.sources.export_lines import bind_by_header
    header = ",".join([*(f"X{i}" for i in range(39)), "BOROUGH"])
    rows = [("wide", 1, header), ("wide", 2, "," * 39 + "Queens"), ("narrow", 1, "BOROUGH"), ("narrow", 2, "Bronx")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert {(r.file_name, r.BOROUGH) for r in bind_by_header(lines, ["BOROUGH"]).collect()} == {("wide", "Queens"), ("narrow", "Bronx")}
    assert bind_by_header(lines.limit(0), ["BOROUGH"]).collect() == []
