"""Curation: raw inspection records to the curated, partitioned dataset.

The job parses both time columns with one layout chosen for the whole input,
drops rows with no inspection time, keeps one record per (ticket, inspection
time) and writes Parquet partitioned by year and borough. It makes two passes
over the input: one aggregate to choose the layout, then the write, which also
gathers the run report through an observation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pestgrid.operators.cleaning import as_read_back, choose_date_format, curate_frame
from pestgrid.schema import CURATED_NAMES, RAW_NAMES, RAW_SCHEMA, compare_header
from pestgrid.session import fresh_dir
from pestgrid.sources.files import scan_curated, sink_parquet_partitioned
from pestgrid.sources.tables import read_table

log = logging.getLogger("pestgrid.curate")


@dataclass
class CurationReport:
    """What a curation run did: layout used, rows kept, years and boroughs written."""

    date_format: str
    rows: int
    years: list = field(default_factory=list)
    boroughs: list = field(default_factory=list)
    null_borough_rows: int = 0
    schema_issues: list = field(default_factory=list)


def check_columns(df: DataFrame, expected: Sequence[str] = RAW_NAMES) -> list[tuple]:
    """Compare the input's column names with the fixed layout; log, never fail.

    Returns the positions that are not ``ok``."""
    issues = [r for r in compare_header(df.columns, list(expected)) if r[3] != "ok"]
    for pos, exp, found, status in issues:
        log.warning("schema %s at position %s: expected %r, found %r", status, pos, exp, found)
    return issues


def curate(
    spark: SparkSession,
    raw: DataFrame,
    output: str,
    *,
    fmt: str | None = None,
    tie_break: Sequence[Column] = (),
    check: bool = True,
) -> CurationReport:
    """Curate raw records and replace the dataset at ``output``.

    The report (rows, distinct years and boroughs with null, null-borough rows)
    is gathered while writing, with no extra scan. Its sets are bounded by the
    number of partition directories written.
    """
    carried = ("file_name", "line_no")
    issues = check_columns(raw.select(*[f"`{c}`" for c in raw.columns if c not in carried])) if check else []
    # Names match in any case, and with spaces as the CSV exports write them. A missing or renamed
    # column has been warned about; its values are null.
    found = {c.strip().lower().replace(" ", "_"): c for c in reversed(raw.columns)}
    raw = raw.select(*[(F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_SCHEMA],
                     *[c for c in raw.columns if c in carried])
    fmt = fmt or choose_date_format(raw)
    if fmt != "12-hour":
        log.warning("falling back to the date-only layout for the whole input")
    curated = curate_frame(raw, fmt, tie_break)
    obs = Observation("curation")
    stored = curated.hint("rebalance", "year", "borough").observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("year").alias("years"),
        F.collect_set("borough").alias("boroughs"),
        F.count_if(F.col("borough").isNull() | (F.col("borough") == "")).alias("null_boroughs"),
    )
    sink_parquet_partitioned(stored, output, rebalance=False)
    try:
        m = obs.get
    except Exception:
        # No task reported metrics (an empty input): read the figures from the
        # written partitions instead.
        back = scan_curated(spark, output)
        parts = back.groupBy("year", "borough").count().collect()
        m = {"rows": sum(r["count"] for r in parts), "years": list({r["year"] for r in parts}),
             "boroughs": [r["borough"] for r in parts if r["borough"] is not None],
             "null_boroughs": sum(r["count"] for r in parts if r["borough"] is None)}
    boroughs = sorted(set(m.get("boroughs") or []))
    null_rows = int(m.get("null_boroughs") or 0)
    report = CurationReport(
        date_format=fmt,
        rows=int(m.get("rows") or 0),
        years=sorted(m.get("years") or []),
        boroughs=([None] if null_rows else []) + [b for b in boroughs if b != ""],
        null_borough_rows=null_rows,
        schema_issues=issues,
    )
    log.info("curated %d rows, years %s, boroughs %s", report.rows, report.years, report.boroughs)
    return report


def curated_frame_of(raw: DataFrame) -> DataFrame:
    """Curated rows of a raw table as the written dataset reads back (lazy, unwritten)."""
    return as_read_back(curate_frame(raw))


def curated_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of the ``inspections`` table, as the written dataset reads back."""
    return curated_frame_of(read_table(spark, data_dir, "inspections"))


def write_curated(spark: SparkSession, data_dir: str, table: str = "inspections") -> tuple[str, CurationReport]:
    """Curate a table of the data folder into a fresh shared location."""
    out = fresh_dir(spark, f"curated_{table}")
    report = curate(spark, read_table(spark, data_dir, table), out)
    return out, report


def curate_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate ``inspections`` to partitioned Parquet and return the rows read back."""
    out, _ = write_curated(spark, data_dir, "inspections")
    return scan_curated(spark, out).select(*CURATED_NAMES)


def curate_legacy_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the older ``legacy_inspections`` export, whose rule picks date-only text."""
    out, _ = write_curated(spark, data_dir, "legacy_inspections")
    return scan_curated(spark, out).select(*CURATED_NAMES)


def curate_path(spark: SparkSession, source: str, output: str, source_format: str = "csv") -> CurationReport:
    """Curate the records at ``source`` into ``output``.

    ``source_format``: ``csv`` (headered export files bound by position, the
    header compared with the layout and any mismatch logged), ``parquet`` (a
    typed table with the 25 columns) or ``lines`` (export files held as
    ``file_name, line_no, line`` rows)."""
    from pestgrid.sources.files import scan_csv_text, scan_csv_typed, scan_parquet

    if source_format == "csv":
        header = scan_csv_text(spark, source).columns
        for pos, exp, found, status in compare_header(header):
            if status != "ok":
                log.warning("export header %s at position %s: expected %r, found %r", status, pos, exp, found)
        return curate(spark, scan_csv_typed(spark, source), output, check=False)
    if source_format == "parquet":
        return curate(spark, scan_parquet(spark, source), output)
    if source_format == "lines":
        from pestgrid.plans.export_files import curate_export
        return curate_export(spark, scan_parquet(spark, source), output)
    raise ValueError(f"unknown source format {source_format!r}")
