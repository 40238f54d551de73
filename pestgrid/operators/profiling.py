"""Profiling and data-quality operators. Each computes its figures in one pass
and returns them as a DataFrame in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    return (col.isNull() | F.isnan(col)) if _is_floating(df, c) else col.isNull()


def _long_form(wide: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide row ``{name}__{field}`` into one row per name."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"`{n}__{f}`").alias(f) for f in fields])
        for n in names])).alias("r")).select("r.*")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (null, or NaN in a floating column) and all rows.
    Empty strings are values."""
    cols = list(columns or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(df, c)).alias(f"{c}__nulls") for c in cols])
    for c in cols:
        wide = wide.withColumn(f"{c}__rows", F.col("__rows"))
    return _long_form(wide, cols, ["nulls", "rows"])


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns, over
    values that are neither null nor NaN, compared as numbers."""
    cols = list(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])
    aggs = []
    for c in cols:
        v = F.when(~_missing(df, c), F.col(f"`{c}`").cast("double"))
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    return _long_form(df.agg(*aggs), cols, ["count", "mean", "stddev", "min", "max"])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(col).distinct()


def partition_coverage(df: DataFrame, by: Sequence[str] = ("year", "borough")) -> DataFrame:
    """The partition value combinations present, with row counts."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def preview_rows(df: DataFrame, columns: Sequence[str], n: int = 5, order: str = "job_id") -> DataFrame:
    """The first ``n`` rows by ``order`` (a bounded top-n, not a sort of everything)."""
    return df.select(*columns).orderBy(F.col(order).asc_nulls_last()).limit(n)


def coordinate_quality(df: DataFrame, area: str = "borough") -> DataFrame:
    """Per area: rows, missing (either coordinate null), NaN, zero and usable coordinates."""
    la, lo = F.col("latitude"), F.col("longitude")
    missing = la.isNull() | lo.isNull()
    nan = ~missing & (F.isnan(la) | F.isnan(lo))
    zero = ~missing & ~nan & ((la == 0) | (lo == 0))
    return df.groupBy(area).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(nan).alias("nan"),
        F.count_if(zero).alias("zero"),
        F.count_if(~missing & ~nan & ~zero).alias("usable"),
    )


def normalize_text(col) -> F.Column:
    """Outer white space removed and lower-cased, to match spelling variants."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def value_variants(df: DataFrame, facets: Sequence[str] = ("borough", "result")) -> DataFrame:
    """Per facet and exact value: its normalized form, rows, and how many distinct
    non-null exact values share that form. The window runs over grouped values."""
    per_value = None
    for f in facets:
        part = df.groupBy(F.col(f).alias("variant")).agg(F.count(F.lit(1)).alias("rows")) \
                 .withColumn("facet", F.lit(f))
        per_value = part if per_value is None else per_value.unionByName(part)
    per_value = per_value.withColumn("normalized", normalize_text("variant"))
    w = Window.partitionBy("facet", "normalized")
    return per_value.withColumn(
        "variants",
        F.when(F.col("variant").isNotNull(),
               F.count("variant").over(w)).otherwise(F.lit(0)).cast("int"),
    ).select("facet", "variant", "normalized", "rows", "variants")
