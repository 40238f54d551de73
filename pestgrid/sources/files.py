"""CSV and Parquet sources, the catalog table, and the matching sinks.

CSV is read and written with a doubled quote as the escape and without
trimming, so text with quotes, commas and outer spaces survives a round trip.
Times are written as UTC wall-clock text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pestgrid.functions.columns import coerce_number
from pestgrid.schema import RAW_SCHEMA, STORED_CURATED_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def scan_csv_typed(
    spark: SparkSession, path: str | Sequence[str], schema: StructType = RAW_SCHEMA, strict: bool = False
) -> DataFrame:
    """Headered CSV bound by position to a fixed schema; bad numbers become null,
    short rows are padded with nulls and extra fields dropped. ``strict`` makes
    the reader check the header names against the schema instead.

    Whole and double numbers are read as text first: the CSV reader itself takes ``1.5d`` for a number."""
    numbers = {f.name: f.dataType.simpleString() for f in schema if f.dataType.simpleString() in ("int", "double")}
    as_text = StructType([StructField(f.name, StringType() if f.name in numbers else f.dataType) for f in schema])
    reader = spark.read.options(**CSV_READ_OPTIONS).schema(as_text)
    if strict:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(path).withColumns({c: coerce_number(F.col(f"`{c}`"), kind) for c, kind in numbers.items()})


def scan_csv_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headered CSV with names from the header and every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headered CSV folder with column types inferred from the text (an extra pass)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet dataset; partition columns come back from directory names.

    Passing the schema (as for curated data) fixes partition column types and
    lets an empty dataset be read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_curated(spark: SparkSession, path: str) -> DataFrame:
    """A curated dataset written partitioned by year and borough, columns in stored order."""
    return scan_parquet(spark, path, STORED_CURATED_SCHEMA)


def scan_parquet_glob(spark: SparkSession, base: str, pattern: str = "*/*") -> DataFrame:
    """Partition directories of ``base`` matching ``pattern``, keeping partition columns.

    A curated dataset without any partition gives no rows."""
    try:
        return spark.read.option("basePath", base).parquet(f"{base.rstrip('/')}/{pattern}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return scan_curated(spark, base)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType = STORED_CURATED_SCHEMA,
    partition_by: Sequence[str] = ("year", "borough"),
) -> str:
    """Register a Parquet dataset as an external catalog table and recover its partitions.

    Dropping or replacing the entry never touches the files. Returns the name."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = f"CREATE TABLE {name} ({cols}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({parts})"
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(ddl + f" LOCATION '{quoted}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def sink_parquet_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("year", "borough"), rebalance: bool = True
) -> None:
    """Replace the whole dataset at ``path`` with one directory per partition value.

    Rows are rebalanced on the partition columns first, so each directory gets
    few files while adaptive execution still splits an oversized partition;
    ``rebalance=False`` is for rows that already are.
    A rerun after a failed run rewrites the same dataset."""
    ((df.hint("rebalance", *by) if rebalance else df).write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*by).parquet(path))


def sink_parquet_flat(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset; every column stays inside the files."""
    df.write.mode("overwrite").parquet(path)


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a headered CSV dataset. ``single_file`` writes one part file, which
    funnels the last stage through one task, so use it only for small outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
