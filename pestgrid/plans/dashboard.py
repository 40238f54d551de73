"""Dashboard data for one selection, computed on the cluster.

The dashboard needs facet options, the selected total, weighted heat points and
monthly counts. Nothing is collected: the reports return DataFrames sized by
distinct options, points and months, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.functions.columns import format_count
from pestgrid.operators import facets as FA
from pestgrid.operators.analytics import month_counts
from pestgrid.operators.geo import heat_points as heat_points_op
from pestgrid.plans.curate import curated_inspections
from pestgrid.plans.curated_sql import with_curated
from pestgrid.sources.files import scan_curated, sink_parquet_flat


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard population of the ``inspections`` table."""
    return FA.dashboard_population(curated_inspections(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's filter options: distinct non-null years, boroughs and results."""
    return FA.facet_options(population(spark, data_dir))


_POP = """
, pop AS (SELECT latitude, longitude, year, borough, result, month FROM curated
          WHERE year BETWEEN 2009 AND 2025 AND latitude IS NOT NULL AND longitude IS NOT NULL)"""

FACET_OPTIONS_SQL = with_curated(_POP + """
, o AS (SELECT DISTINCT 'year' AS facet, CAST(year AS VARCHAR) AS value, year AS num FROM pop
        UNION SELECT DISTINCT 'borough', borough, NULL FROM pop WHERE borough IS NOT NULL
        UNION SELECT DISTINCT 'result', result, NULL FROM pop WHERE result IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY num NULLS LAST, value COLLATE C) AS INTEGER) AS rank
FROM o""")


def selection(pop: DataFrame, year: int | None = None, boroughs: Sequence[str] | None = None,
              results: Sequence[str] | None = None) -> DataFrame:
    """The selected rows; ``year`` defaults to the smallest option (none for an
    empty population)."""
    return FA.filter_facets(pop, FA.default_year(pop) if year is None else year, boroughs, results)


def selection_month_counts(spark: SparkSession, data_dir: str, year: int | None = None,
                           boroughs: Sequence[str] | None = None,
                           results: Sequence[str] | None = None) -> DataFrame:
    """Selected inspections per month present, ordered by month."""
    return month_counts(selection(population(spark, data_dir), year, boroughs, results))


_SEL = _POP + """
, sel AS (SELECT * FROM pop WHERE year = (SELECT min(year) FROM pop)
          AND borough IS NOT NULL AND result IS NOT NULL)"""

SELECTION_MONTH_COUNTS_SQL = with_curated(_SEL + """
SELECT month, count(*) AS rows FROM sel GROUP BY month ORDER BY month""")


def dashboard_selection(spark: SparkSession, data_dir: str, year: int | None = None,
                        boroughs: Sequence[str] | None = None,
                        results: Sequence[str] | None = None) -> DataFrame:
    """One selection's figures over the ``inspections`` table, see :func:`selection_figures`."""
    return selection_figures(population(spark, data_dir), year, boroughs, results)


def stored_population(spark: SparkSession, curated_path: str) -> DataFrame:
    """The dashboard population of a stored curated dataset; a year or borough picked later prunes its partitions."""
    return FA.dashboard_population(scan_curated(spark, curated_path))


def selection_figures(pop: DataFrame, year: int | None = None, boroughs: Sequence[str] | None = None,
                      results: Sequence[str] | None = None) -> DataFrame:
    """One selection's figures stacked as ``section, key, latitude, longitude, n``:
    options per facet, the total, counts per month and weighted points."""
    opts = FA.facet_options(pop).select(
        F.concat(F.col("facet"), F.lit("_option")).alias("section"), F.col("value").alias("key"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("long").alias("n"))
    sel = selection(pop, year, boroughs, results)
    total = sel.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("total").alias("section"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"), "n")
    months = month_counts(sel, "n").select(
        F.lit("month").alias("section"), F.col("month").cast("string").alias("key"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"), "n")
    points = heat_points_op(sel).select(
        F.lit("point").alias("section"), F.lit(None).cast("string").alias("key"),
        "latitude", "longitude", F.col("weight").alias("n"))
    return opts.unionByName(total).unionByName(months).unionByName(points)


def selected_total_text(spark: SparkSession, data_dir: str, year: int | None = None,
                        boroughs: Sequence[str] | None = None,
                        results: Sequence[str] | None = None) -> DataFrame:
    """The selected total as text with thousands separators, for the headline figure."""
    sel = selection(population(spark, data_dir), year, boroughs, results)
    return sel.agg(F.count(F.lit(1)).alias("n")).select("n", format_count("n").alias("text"))


DASHBOARD_SELECTION_SQL = with_curated(_SEL + """
SELECT 'year_option' AS section, CAST(year AS VARCHAR) AS key, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::BIGINT AS n
  FROM (SELECT DISTINCT year FROM pop)
UNION ALL SELECT 'borough_option', borough, NULL, NULL, NULL FROM (SELECT DISTINCT borough FROM pop WHERE borough IS NOT NULL)
UNION ALL SELECT 'result_option', result, NULL, NULL, NULL FROM (SELECT DISTINCT result FROM pop WHERE result IS NOT NULL)
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*) FROM sel
UNION ALL SELECT 'month', CAST(month AS VARCHAR), NULL, NULL, count(*) FROM sel GROUP BY month
UNION ALL SELECT 'point', NULL, latitude, longitude, count(*) FROM sel
  WHERE NOT isnan(latitude) AND NOT isnan(longitude) GROUP BY latitude, longitude""")


def dashboard_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the dashboard serves: curate ``inspections``, read the written
    partition directories back through a ``*/*`` glob (partition columns kept),
    project the six dashboard columns and keep 2009-2025 rows with coordinates."""
    from pestgrid.plans.curate import write_curated
    from pestgrid.sources.files import scan_parquet_glob

    path, _ = write_curated(spark, data_dir, "inspections")
    return FA.dashboard_population(scan_parquet_glob(spark, path, "*/*"))


DASHBOARD_POPULATION_SQL = with_curated(_POP + "\nSELECT * FROM pop")


def write_summary(spark: SparkSession, curated_path: str, output: str) -> None:
    """Summarise the stored curated dataset at ``curated_path`` for the dashboard and replace the dataset at ``output``."""
    sink_parquet_flat(FA.summarise(scan_curated(spark, curated_path)), output)


def empty_dashboard_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, borough and result options that hold no inspections together, to warn users before they choose them."""
    return FA.empty_combinations(population(spark, data_dir))


EMPTY_DASHBOARD_SELECTIONS_SQL = with_curated(_POP + """
SELECT y.year, b.borough, r.result
FROM (SELECT DISTINCT year FROM pop) y, (SELECT DISTINCT borough FROM pop WHERE borough IS NOT NULL) b,
     (SELECT DISTINCT result FROM pop WHERE result IS NOT NULL) r
WHERE NOT EXISTS (SELECT 1 FROM pop p WHERE p.year = y.year AND p.borough = b.borough AND p.result = r.result)""")
