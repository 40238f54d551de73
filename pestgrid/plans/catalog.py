"""Reports read through the catalog: the curated dataset as an external table.

The curation job writes a path; these reports register that path as an
external, partitioned table, recover its partitions and query it by name, as
BI tools and other notebooks would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestgrid.operators import analytics as A
from pestgrid.operators.cleaning import filter_year_range
from pestgrid.plans.curate import write_curated
from pestgrid.plans.curated_sql import with_curated
from pestgrid.session import unique_name
from pestgrid.sources.files import register_external_table, scan_table


def curated_table(spark: SparkSession, data_dir: str, name: str | None = None) -> str:
    """Curate ``inspections`` into the shared folder and register it; returns the table name."""
    path, _ = write_curated(spark, data_dir, "inspections")
    return register_external_table(spark, name or unique_name("curated_inspections"), path)


def table_trends(spark: SparkSession, table: str) -> DataFrame:
    """Monthly inspections and rat findings of an existing catalog table of curated rows."""
    return A.monthly_trend(scan_table(spark, table))


def table_hotspots(spark: SparkSession, table: str, area: str = "borough") -> DataFrame:
    """Inspections and rat findings per area of an existing catalog table, ranked by the count of rat findings."""
    return A.area_hotspots(scan_table(spark, table), area)


def table_seasonality(spark: SparkSession, table: str) -> DataFrame:
    """Which calendar months have more inspections and rat findings than usual in each borough, from an
    existing catalog table of curated rows (2009-2025); nothing is written or registered."""
    return A.seasonality(filter_year_range(scan_table(spark, table)))


def temporal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inspections and rat findings, read through the catalog table."""
    return table_trends(spark, curated_table(spark, data_dir))


TEMPORAL_TRENDS_SQL = with_curated(
    "SELECT year, month, count(*) AS total_inspections, "
    "count(*) FILTER (WHERE contains(result, 'Rat')) AS rat_signs "
    "FROM curated GROUP BY year, month ORDER BY year, month")


def borough_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and rat findings per borough from the catalog table, ranked by
    the count of rat findings."""
    return table_hotspots(spark, curated_table(spark, data_dir))


BOROUGH_HOTSPOTS_SQL = with_curated(
    "SELECT borough, count(*) AS inspections, "
    "count(*) FILTER (WHERE contains(result, 'Rat')) AS rat_signs "
    "FROM curated GROUP BY borough ORDER BY rat_signs DESC, borough ASC NULLS FIRST")
