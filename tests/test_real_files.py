"""Curation and its readers on files as they come: other cases, quoted and missing headers, empty tables."""

from __future__ import annotations

from pestgrid.plans import curate, dashboard, geo_clean
from pestgrid.schema import CSV_NAMES, RAW_NAMES, RAW_SCHEMA
from pestgrid.sources.files import scan_csv_typed, scan_parquet_glob

VALUES = {"job_ticket_or_work_order_id": "T1", "job_id": "J1", "inspection_date": "01/02/2020 09:00:00 AM", "borough": "Queens",
          "result": "Passed", "latitude": 40.5, "longitude": -73.9}


def test_curation_takes_column_names_in_any_case(spark, scratch_dir):
    raw = spark.createDataFrame([tuple(VALUES.get(n) for n in RAW_NAMES)], RAW_SCHEMA)
    for i, names in enumerate([[n.upper() for n in RAW_NAMES], CSV_NAMES, [n.title() for n in RAW_NAMES]]):
        report = curate.curate(spark, raw.toDF(*names), f"{scratch_dir}/{i}")
        assert (report.rows, report.years, report.boroughs) == (1, [2020], ["Queens"])


def test_geo_clean_reads_quoted_headers(spark):
    header = ",".join(f'"{n}"' for n in CSV_NAMES[::-1])
    line = ",".join(str(VALUES.get(n, "")) for n in RAW_NAMES[::-1])
    rows = geo_clean.geo_clean_frame(spark.createDataFrame([("f", 1, header), ("f", 2, line)], "file_name string, line_no int, line string")).collect()
    assert [(r.BOROUGH, r.Year, r.LATITUDE) for r in rows] == [("Queens", 2020, "40.5")]


def test_numbers_with_suffixes_are_junk(spark, scratch_dir):
    number = RAW_NAMES.index("latitude")
    lines = [",".join(CSV_NAMES)] + [",".join(v if i == number else "" for i in range(25)) for v in ("1.5d", "1.5", "1e1", "2f", "NaN")]
    spark.createDataFrame([("\n".join(lines),)], "line string").write.text(f"{scratch_dir}/csv")
    got = [r.latitude for r in scan_csv_typed(spark, f"{scratch_dir}/csv").collect()]
    assert got[:4] == [None, 1.5, 10.0, None] and got[4] != got[4]


def test_an_empty_table_gives_an_empty_dashboard(spark, scratch_dir):
    curate.curate(spark, spark.createDataFrame([], RAW_SCHEMA), f"{scratch_dir}/none")
    assert scan_parquet_glob(spark, f"{scratch_dir}/none").count() == 0
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{scratch_dir}/inspections.parquet")
    assert dashboard.dashboard_population(spark, scratch_dir).count() == 0
