"""Jobs over the written curated dataset: BI extract, verification, merged history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pestgrid.operators.cleaning import dedup_by_key, filter_not_null, filter_year_range
from pestgrid.operators.profiling import null_counts as null_counts_op
from pestgrid.plans.curate import curated_frame_of, write_curated
from pestgrid.plans.curated_sql import curated_cte, with_curated
from pestgrid.schema import (
    CURATED_NAMES,
    DEDUP_KEY,
    STORED_CURATED_NAMES,
    STORED_CURATED_SCHEMA,
    sql_type_name,
)
from pestgrid.session import fresh_dir
from pestgrid.sources.files import (
    scan_curated,
    scan_parquet,
    sink_parquet_flat,
    sink_parquet_partitioned,
)
from pestgrid.sources.tables import read_table


def extract_rows(curated: DataFrame, lo: int = 2009, hi: int = 2025) -> DataFrame:
    """Rows of the BI extract: curated rows of ``lo``-``hi`` with a borough, in the
    curated dataset's stored column order (year and borough last)."""
    return filter_not_null(filter_year_range(curated, lo, hi), "borough").select(*STORED_CURATED_NAMES)


def export_extract(spark: SparkSession, curated_path: str, output: str,
                   lo: int = 2009, hi: int = 2025) -> None:
    """Write the flat BI extract of a written curated dataset.

    The year filter prunes partition directories; the borough filter is pushed
    to the partition listing as well. Year and borough go inside the files."""
    sink_parquet_flat(extract_rows(scan_curated(spark, curated_path), lo, hi), output)


def _bi_extract_path(spark: SparkSession, data_dir: str) -> str:
    """Curate the ``inspections`` table into its partitioned dataset and write the extract of that."""
    out = fresh_dir(spark, "bi_extract")
    curated, _ = write_curated(spark, data_dir)
    export_extract(spark, curated, out)
    return out


def export_bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the BI extract of ``inspections`` and return its rows read back."""
    return scan_parquet(spark, _bi_extract_path(spark, data_dir)).select(*CURATED_NAMES)


EXPORT_BI_EXTRACT_SQL = with_curated(
    "SELECT * FROM curated WHERE year BETWEEN 2009 AND 2025 AND borough IS NOT NULL")


def bi_extract_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and SQL types of the written BI extract, in stored order."""
    df = scan_parquet(spark, _bi_extract_path(spark, data_dir))
    rows = [(i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


BI_EXTRACT_SCHEMA_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{f.name}', '{sql_type_name(f.dataType)}')"
    for i, f in enumerate(STORED_CURATED_SCHEMA.fields)) + ") t(position, name, type)"


def verify_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Check a written curated dataset: schema, row count, partitions, nulls per column.

    Stacked as ``section, position, name, value``. Row count and nulls come from
    one aggregate; partitions from one grouped scan of the partition columns."""
    df = scan_curated(spark, path)
    schema_rows = spark.createDataFrame(
        [("column", i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)],
        "section string, position int, name string, value string")
    nulls = null_counts_op(df)
    rows = nulls.limit(1).select(
        F.lit("rows").alias("section"), F.lit(None).cast("int").alias("position"),
        F.lit("rows").alias("name"), F.col("rows").cast("string").alias("value"))
    null_rows = nulls.select(
        F.lit("nulls").alias("section"), F.lit(None).cast("int").alias("position"),
        F.col("column_name").alias("name"), F.col("nulls").cast("string").alias("value"))
    parts = df.select("year", "borough").distinct().select(
        F.lit("partition").alias("section"), F.lit(None).cast("int").alias("position"),
        F.col("year").cast("string").alias("name"), F.col("borough").alias("value"))
    return schema_rows.unionByName(rows).unionByName(parts).unionByName(null_rows)


def verify_curated_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate ``inspections``, then check the written dataset as it reads back."""
    path, _ = write_curated(spark, data_dir, "inspections")
    return verify_dataset(spark, path)


def _verify_sql() -> str:
    from pestgrid.schema import DOUBLE_COLUMNS
    cols = [f.name for f in STORED_CURATED_SCHEMA.fields]
    schema = " UNION ALL ".join(
        f"SELECT 'column', {i + 1}, '{f.name}', '{sql_type_name(f.dataType)}'"
        for i, f in enumerate(STORED_CURATED_SCHEMA.fields))
    nulls = " UNION ALL ".join(
        f"SELECT 'nulls', NULL, '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in DOUBLE_COLUMNS else "") + ") AS VARCHAR) FROM curated"
        for c in cols)
    return with_curated(f"""
SELECT * FROM ({schema}) t(section, position, name, value)
UNION ALL SELECT 'rows', NULL, 'rows', CAST(count(*) AS VARCHAR) FROM curated
UNION ALL SELECT DISTINCT 'partition', NULL, CAST(year AS VARCHAR), borough FROM curated
UNION ALL {nulls}""")


VERIFY_CURATED_DATASET_SQL = _verify_sql()


def merge_history(spark: SparkSession, current: DataFrame, older: DataFrame, output: str) -> None:
    """Merge two curated exports into one history, one row per (ticket, time): the
    lowest ``job_id``, tagged with its source. Written partitioned by year and borough."""
    union = (current.withColumn("source", F.lit("inspections"))
             .unionByName(older.withColumn("source", F.lit("legacy_inspections"))))
    merged = dedup_by_key(union, DEDUP_KEY, [F.col("job_id").asc_nulls_last(), F.col("source")])
    sink_parquet_partitioned(merged, output)


def merge_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate both exports (each with its own date-layout decision), merge them and
    return the written history read back."""
    current = curated_frame_of(read_table(spark, data_dir, "inspections"))
    older = curated_frame_of(read_table(spark, data_dir, "legacy_inspections"))
    out = fresh_dir(spark, "history")
    merge_history(spark, current, older, out)
    stored = StructType([*STORED_CURATED_SCHEMA.fields, StructField("source", StringType())])
    return scan_parquet(spark, out, stored).select(*CURATED_NAMES, "source")


MERGE_LEGACY_HISTORY_SQL = "WITH " + curated_cte("inspections", "cur") + ",\n" + curated_cte(
    "legacy_inspections", "leg") + """,
u AS (SELECT *, 'inspections' AS source FROM cur UNION ALL SELECT *, 'legacy_inspections' FROM leg),
r AS (SELECT *, row_number() OVER (PARTITION BY job_ticket_or_work_order_id, inspection_ts
                                   ORDER BY job_id NULLS LAST, source) AS _rn FROM u)
SELECT * EXCLUDE (_rn) FROM r WHERE _rn = 1"""

CURATE_INSPECTIONS_SQL = with_curated("SELECT * FROM curated")
CURATE_LEGACY_INSPECTIONS_SQL = with_curated("SELECT * FROM curated", "legacy_inspections")
