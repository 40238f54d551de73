"""Jobs over raw CSV export files held as lines (the ``raw_export_lines`` table)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.plans.curate import curate
from pestgrid.schema import CURATED_NAMES
from pestgrid.session import fresh_dir
from pestgrid.sources import export_lines as EL
from pestgrid.sources.files import scan_curated
from pestgrid.sources.tables import read_table

log = logging.getLogger("pestgrid.export_files")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_export_lines")


def scan_export_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record line of every export file, bound by position to the typed layout."""
    return EL.typed_records(_lines(spark, data_dir))


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's header against the expected 25 names: ok, moved, missing, extra."""
    return EL.header_check(_lines(spark, data_dir))


def quarantine_lines(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Write the malformed lines of an export to ``output`` and return them read back."""
    EL.malformed_lines(lines).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the export lines and return the lines quarantined beside the curated output."""
    out = fresh_dir(spark, "curated_export") + "/curated"
    curate_export(spark, _lines(spark, data_dir), out)
    return spark.read.parquet(quarantine_beside(out))


def quarantine_beside(output: str) -> str:
    """Where a curation run writes the export lines it quarantines: a sibling of its output."""
    return output.rstrip("/") + "_quarantine"


def curate_export(spark: SparkSession, lines: DataFrame, output: str, quarantine: bool = True):
    """Curate every record line of an export (one date-layout decision for all
    files); records sharing a job_id go to the earliest file and line. Lines
    that do not fit the layout are also written beside the output (see
    :func:`quarantine_beside`); they are still curated as the positional read
    binds them, as a CSV reader would."""
    if quarantine:
        EL.malformed_lines(lines).write.mode("overwrite").parquet(quarantine_beside(output))
    mismatched = EL.header_check(lines).where(F.col("status") != "ok").agg(
        F.count_distinct("file_name").alias("files")).first()["files"]
    if mismatched:
        log.warning("%d export files have headers that differ from the layout; "
                    "fields are bound by position", mismatched)
    records = EL.typed_records(lines)
    return curate(spark, records, output,
                  tie_break=[F.col("file_name").asc(), F.col("line_no").asc()])


def curate_inspection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw export files as the typed table is curated; rows read back."""
    out = fresh_dir(spark, "curated_export") + "/curated"
    curate_export(spark, _lines(spark, data_dir), out)
    return scan_curated(spark, out).select(*CURATED_NAMES)


def _sql():
    from pestgrid.plans.curated_sql import curated_cte, line_fields, typed_lines_cte
    from pestgrid.schema import CSV_NAMES, DOUBLE_COLUMNS, EXPORT_COLUMNS, INT_COLUMNS

    typed = "WITH " + typed_lines_cte("typed") + "\nSELECT * FROM typed"
    expected = ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(CSV_NAMES))
    lowered = "[" + ", ".join(f"'{c.lower()}'" for c in CSV_NAMES) + "]"
    schema_check = f"""
WITH h AS (SELECT file_name, string_split(line, ',') AS names FROM raw_export_lines WHERE line_no = 1),
e AS (SELECT * FROM (VALUES {expected}) t(position, expected)),
per AS (
  SELECT h.file_name, e.position, e.expected, h.names[e.position] AS found,
         CASE WHEN lower(trim(h.names[e.position])) = lower(e.expected) THEN 'ok'
              WHEN list_contains(list_transform(h.names, lambda x: lower(trim(x))), lower(e.expected)) THEN 'moved'
              ELSE 'missing' END AS status
  FROM h, e),
ext AS (
  SELECT file_name, CAST(i AS INTEGER) AS position, NULL::VARCHAR AS expected, names[i] AS found, 'extra' AS status
  FROM (SELECT file_name, names, unnest(range(1, len(names) + 1)) AS i FROM h)
  WHERE NOT list_contains({lowered}, lower(trim(names[i]))))
SELECT * FROM per UNION ALL SELECT * FROM ext"""
    num_checks = []
    for i, (_, n, t) in enumerate(EXPORT_COLUMNS):
        v = f"_f[{i + 1}]"
        if n in INT_COLUMNS:
            num_checks.append(f"({v} IS NOT NULL AND NOT coalesce(regexp_full_match({v}, '[+-]?[0-9]+') "
                              f"AND TRY_CAST({v} AS INTEGER) IS NOT NULL, false))")
        elif n in DOUBLE_COLUMNS:
            num_checks.append(f"({v} IS NOT NULL AND NOT coalesce(regexp_full_match({v}, "
                              f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR {v} = 'NaN', false))")
    malformed = f"""
WITH h AS (SELECT file_name, line AS header, len({line_fields('line')}) AS hn FROM raw_export_lines WHERE line_no = 1),
r AS (SELECT file_name, line_no, line, {line_fields('line')} AS _f FROM raw_export_lines WHERE line_no <> 1),
j AS (SELECT r.*, h.header, h.hn,
             CASE WHEN r.line = h.header THEN 'header'
                  WHEN len(_f) < h.hn THEN 'short'
                  WHEN len(_f) > h.hn THEN 'long'
                  WHEN {' OR '.join(num_checks)} THEN 'bad_number' END AS reason
      FROM r LEFT JOIN h USING (file_name))
SELECT file_name, line_no, line, reason FROM j WHERE reason IS NOT NULL"""
    curated = ("WITH " + typed_lines_cte("typed") + ",\n"
               + curated_cte("typed", "curated", ", file_name, line_no") + "\nSELECT * FROM curated")
    return typed, schema_check, malformed, curated


SCAN_EXPORT_TYPED_SQL, EXPORT_SCHEMA_CHECK_SQL, MALFORMED_EXPORT_LINES_SQL, CURATE_INSPECTION_EXPORT_SQL = _sql()
