"""Record layout of inspection exports and the datasets derived from them.

An export record has 25 columns in a fixed order. CSV exports name them in
capitals (three names contain spaces); typed tables use lower-case names with
underscores. Binding is positional, so the order below is what every reader relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 25 export columns in file order: CSV header name, typed-table name, type.
EXPORT_COLUMNS: list[tuple[str, str, DataType]] = [
    ("INSPECTION_TYPE", "inspection_type", StringType()),
    ("JOB_TICKET_OR_WORK_ORDER_ID", "job_ticket_or_work_order_id", StringType()),
    ("JOB_ID", "job_id", StringType()),
    ("JOB_PROGRESS", "job_progress", IntegerType()),
    ("BBL", "bbl", StringType()),
    ("BORO_CODE", "boro_code", IntegerType()),
    ("BLOCK", "block", IntegerType()),
    ("LOT", "lot", IntegerType()),
    ("HOUSE_NUMBER", "house_number", StringType()),
    ("STREET_NAME", "street_name", StringType()),
    ("ZIP_CODE", "zip_code", IntegerType()),
    ("X_COORD", "x_coord", DoubleType()),
    ("Y_COORD", "y_coord", DoubleType()),
    ("LATITUDE", "latitude", DoubleType()),
    ("LONGITUDE", "longitude", DoubleType()),
    ("BOROUGH", "borough", StringType()),
    ("INSPECTION_DATE", "inspection_date", StringType()),
    ("RESULT", "result", StringType()),
    ("APPROVED_DATE", "approved_date", StringType()),
    ("LOCATION", "location", StringType()),
    ("COMMUNITY BOARD", "community_board", IntegerType()),
    ("COUNCIL DISTRICT", "council_district", IntegerType()),
    ("CENSUS TRACT", "census_tract", StringType()),
    ("BIN", "bin", IntegerType()),
    ("NTA", "nta", StringType()),
]

CSV_NAMES = [c for c, _, _ in EXPORT_COLUMNS]
RAW_NAMES = [n for _, n, _ in EXPORT_COLUMNS]
RAW_TYPES = {n: t for _, n, t in EXPORT_COLUMNS}
INT_COLUMNS = [n for _, n, t in EXPORT_COLUMNS if isinstance(t, IntegerType)]
DOUBLE_COLUMNS = [n for _, n, t in EXPORT_COLUMNS if isinstance(t, DoubleType)]
NUMERIC_COLUMNS = [n for _, n, t in EXPORT_COLUMNS if isinstance(t, (IntegerType, DoubleType))]

RAW_SCHEMA = StructType([StructField(n, t, True) for _, n, t in EXPORT_COLUMNS])
CSV_SCHEMA = StructType([StructField(c, t, True) for c, _, t in EXPORT_COLUMNS])

TICKET = "job_ticket_or_work_order_id"
DEDUP_KEY = (TICKET, "inspection_ts")

# Curated dataset: the 25 export columns, the two parsed times, then calendar parts.
DERIVED_FIELDS = [
    StructField("inspection_ts", TimestampType(), True),
    StructField("approved_ts", TimestampType(), True),
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
]
CURATED_SCHEMA = StructType(list(RAW_SCHEMA.fields) + DERIVED_FIELDS)
CURATED_NAMES = [f.name for f in CURATED_SCHEMA.fields]
PARTITION_COLUMNS = ("year", "borough")

# Stored order of a dataset partitioned by (year, borough): partition columns last.
STORED_CURATED_NAMES = [n for n in CURATED_NAMES if n not in PARTITION_COLUMNS] + list(PARTITION_COLUMNS)
STORED_CURATED_SCHEMA = StructType([CURATED_SCHEMA[n] for n in STORED_CURATED_NAMES])

# Live feed of record changes.
FEED_RECORD_COLUMNS = [
    TICKET, "job_id", "inspection_type", "bbl", "borough", "zip_code",
    "latitude", "longitude", "inspection_date", "result", "approved_date",
]
FEED_SCHEMA = StructType(
    [StructField("change_id", LongType(), True),
     StructField("arrived_at", TimestampType(), True),
     StructField("op", StringType(), True)]
    + [StructField(n, RAW_TYPES[n], True) for n in FEED_RECORD_COLUMNS]
)
FEED_CURATED_NAMES = ["change_id", "arrived_at"] + FEED_RECORD_COLUMNS + [
    "inspection_ts", "approved_ts", "year", "month"]

EXPORT_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_no", IntegerType(), True),
    StructField("line", StringType(), True),
])


def sql_type_name(t: DataType) -> str:
    """Short SQL name of a type as reports show it: string, int, double, timestamp."""
    return t.simpleString()


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of ``df`` in stored order: position (from 1), name and SQL type name."""
    rows = [(i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def compare_header(found: list[str], expected: list[str] = CSV_NAMES) -> list[tuple]:
    """Compare a header with the expected names, ignoring case and outer spaces.

    Returns ``(position, expected, found, status)`` tuples: one per expected name
    with status ``ok``, ``moved`` or ``missing``, then one ``extra`` per found name
    that matches no expected name. Found names keep their written form.
    """
    norm_found = [(f or "").strip().lower() for f in found]
    norm_expected = [e.strip().lower() for e in expected]
    out = []
    for i, exp in enumerate(norm_expected):
        at = found[i] if i < len(found) else None
        if i < len(found) and norm_found[i] == exp:
            status = "ok"
        elif exp in norm_found:
            status = "moved"
        else:
            status = "missing"
        out.append((i + 1, expected[i], at, status))
    known = set(norm_expected)
    for i, name in enumerate(norm_found):
        if name not in known:
            out.append((i + 1, None, found[i], "extra"))
    return out


def header_check_column(header: F.Column, expected: list[str] = CSV_NAMES) -> F.Column:
    """The same comparison as :func:`compare_header`, as a Spark expression.

    ``header`` is the header line text; the result is an array of
    ``struct(position, expected, found, status)`` evaluated per row, so a job can
    check every file of an export on the cluster.
    """
    names = F.split(header, ",", -1)
    norm = F.transform(names, lambda x: F.lower(F.trim(x)))
    exp_arr = F.array(*[F.lit(e) for e in expected])
    exp_norm = F.array(*[F.lit(e.strip().lower()) for e in expected])
    per_expected = F.transform(
        exp_arr,
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("position"),
            e.alias("expected"),
            F.get(names, i).alias("found"),
            F.when(F.get(norm, i) == F.lower(e), F.lit("ok"))
            .when(F.array_contains(norm, F.lower(e)), F.lit("moved"))
            .otherwise(F.lit("missing")).alias("status"),
        ),
    )
    extras = F.filter(
        F.transform(
            names,
            lambda n, i: F.struct(
                (i + 1).cast("int").alias("position"),
                F.lit(None).cast("string").alias("expected"),
                n.alias("found"),
                F.when(F.array_contains(exp_norm, F.lower(F.trim(n))), F.lit("ok"))
                .otherwise(F.lit("extra")).alias("status"),
            ),
        ),
        lambda s: s["status"] == "extra",
    )
    return F.concat(per_expected, extras)
