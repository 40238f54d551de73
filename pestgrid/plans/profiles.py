"""Data-quality reports over the raw inspection records (before curation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.functions.timeparse import parse_date, parse_timestamp_12h
from pestgrid.operators import profiling as P
from pestgrid.operators.cleaning import choose_date_format, parse_times, parse_times_by_rule
from pestgrid.plans.curated_sql import parsed_cte, ts12, tsd
from pestgrid.schema import DEDUP_KEY, NUMERIC_COLUMNS, RAW_NAMES, TICKET
from pestgrid.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str, table: str = "inspections") -> DataFrame:
    return read_table(spark, data_dir, table)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw records (NaN counts in doubles)."""
    return P.null_counts(_raw(spark, data_dir), RAW_NAMES)


def _null_counts_sql() -> str:
    from pestgrid.schema import DOUBLE_COLUMNS
    parts = []
    for c in RAW_NAMES:
        cond = f"{c} IS NULL OR isnan({c})" if c in DOUBLE_COLUMNS else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS nulls, "
                     f"count(*) AS rows FROM inspections")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric raw column."""
    return P.describe_columns(_raw(spark, data_dir), NUMERIC_COLUMNS)


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
        parts.append(f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
                     f"stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max FROM inspections")
    return "\nUNION ALL ".join(parts)


DESCRIBE_NUMERIC_COLUMNS_SQL = _describe_sql()


def coordinate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and zero coordinates per borough in the raw records."""
    return P.coordinate_quality(_raw(spark, data_dir))


COORDINATE_QUALITY_REPORT_SQL = """
SELECT borough, count(*) AS rows,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (isnan(latitude) OR isnan(longitude))) AS nan,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                   AND (latitude = 0 OR longitude = 0)) AS zero,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                   AND latitude <> 0 AND longitude <> 0) AS usable
FROM inspections GROUP BY borough"""


def facet_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough and result values that differ only in case or outer white space."""
    return P.value_variants(_raw(spark, data_dir), ("borough", "result"))


FACET_VALUE_VARIANTS_SQL = """
WITH v AS (
  SELECT 'borough' AS facet, borough AS variant, count(*) AS rows FROM inspections GROUP BY borough
  UNION ALL SELECT 'result', result, count(*) FROM inspections GROUP BY result),
n AS (SELECT *, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS normalized FROM v)
SELECT facet, variant, normalized, rows,
       CAST(CASE WHEN variant IS NULL THEN 0 ELSE count(variant) OVER (PARTITION BY facet, normalized) END AS INTEGER) AS variants
FROM n"""


def parse_inspection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both time columns of every raw row, parsed with the layout the whole-input rule picks."""
    return parse_times_by_rule(_raw(spark, data_dir)).select(
        "job_id", "inspection_date", "inspection_ts", "approved_date", "approved_ts", "format")


PARSE_INSPECTION_TIMES_SQL = "WITH " + parsed_cte("inspections") + """
SELECT job_id, inspection_date, inspection_ts, approved_date, approved_ts, format FROM parsed"""


def timestamp_null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export table: rows, rows failing the 12-hour layout, their share and
    whether the date-only fallback applies."""
    parts = []
    for t in ("inspections", "legacy_inspections"):
        parts.append(_raw(spark, data_dir, t).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(parse_timestamp_12h(F.col("inspection_date")).isNull()).alias("unparsed")))
    out = parts[0].unionByName(parts[1])
    fraction = F.when(F.col("rows") > 0, F.col("unparsed") / F.col("rows"))
    return out.withColumn("fraction", fraction).withColumn("fallback", F.coalesce(fraction > 0.8, F.lit(False)))


TIMESTAMP_NULL_FRACTION_SQL = f"""
WITH t AS (
  SELECT 'inspections' AS table_name, count(*) AS rows,
         count(*) FILTER (WHERE ({ts12('inspection_date')}) IS NULL) AS unparsed FROM inspections
  UNION ALL
  SELECT 'legacy_inspections', count(*),
         count(*) FILTER (WHERE ({ts12('inspection_date')}) IS NULL) FROM legacy_inspections)
SELECT table_name, rows, unparsed, CASE WHEN rows > 0 THEN unparsed::DOUBLE / rows END AS fraction,
       coalesce(unparsed::DOUBLE / nullif(rows, 0) > 0.8, false) AS fallback FROM t"""


def preview_parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five records with the smallest job_id, date text beside the parsed time."""
    raw = _raw(spark, data_dir)
    parsed = parse_times(raw, choose_date_format(raw))
    return P.preview_rows(parsed, ["job_id", "inspection_date", "inspection_ts"], 5)


PREVIEW_PARSED_DATES_SQL = "WITH " + parsed_cte("inspections") + """
SELECT job_id, inspection_date, inspection_ts FROM parsed ORDER BY job_id LIMIT 5"""


def dedup_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (ticket, parsed inspection time), unparsed times included: the
    surviving (smallest) job_id and the group size."""
    raw = _raw(spark, data_dir)
    parsed = parse_times(raw, choose_date_format(raw))
    return parsed.groupBy(*DEDUP_KEY).agg(
        F.min("job_id").alias("job_id"), F.count(F.lit(1)).alias("rows"))


DEDUP_INSPECTIONS_SQL = "WITH " + parsed_cte("inspections") + """
SELECT job_ticket_or_work_order_id, inspection_ts, min(job_id) AS job_id, count(*) AS rows
FROM parsed GROUP BY job_ticket_or_work_order_id, inspection_ts"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition in the raw records: exact repeats, unparsed times and key duplicates.

    Three aggregates over the raw rows: plain counts, and the distinct full rows
    and distinct keys of parsed rows as scalar subqueries."""
    raw = _raw(spark, data_dir)
    parsed = parse_times(raw, choose_date_format(raw))
    totals = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("inspection_ts").isNotNull()).alias("parsed_rows"),
        F.count_if(F.col("inspection_ts").isNotNull() & F.col(TICKET).isNull()).alias("null_ticket_rows"))
    distinct_rows = raw.select(*RAW_NAMES).distinct().agg(F.count(F.lit(1)))
    curated_rows = (parsed.where(F.col("inspection_ts").isNotNull()).select(*DEDUP_KEY).distinct()
                    .agg(F.count(F.lit(1))))
    return totals.select("rows", distinct_rows.scalar().alias("distinct_rows"), "parsed_rows",
                         curated_rows.scalar().alias("curated_rows"), "null_ticket_rows")


DUPLICATE_AUDIT_SQL = "WITH " + parsed_cte("inspections") + """
SELECT (SELECT count(*) FROM inspections) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM inspections)) AS distinct_rows,
       (SELECT count(*) FROM parsed WHERE inspection_ts IS NOT NULL) AS parsed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT job_ticket_or_work_order_id, inspection_ts FROM parsed
                              WHERE inspection_ts IS NOT NULL)) AS curated_rows,
       (SELECT count(*) FROM parsed WHERE inspection_ts IS NOT NULL AND job_ticket_or_work_order_id IS NULL)
         AS null_ticket_rows"""


def parse_inspection_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older export's inspection text as a calendar date; anything but a real ``MM/dd/yyyy`` date is null."""
    return _raw(spark, data_dir, "legacy_inspections").select("job_id", "inspection_date", parse_date("inspection_date").alias("inspection_day"))


PARSE_INSPECTION_DATES_SQL = (
    f"SELECT job_id, inspection_date, CAST({tsd('inspection_date')} AS DATE) AS inspection_day FROM legacy_inspections")
