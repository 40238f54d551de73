"""Map layers and spatial summaries of curated inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.operators import approx as AP
from pestgrid.operators import geo as G
from pestgrid.operators.cleaning import filter_year_range
from pestgrid.plans.curate import curated_inspections
from pestgrid.plans.curated_sql import with_curated
from pestgrid.plans.reports import usable_points


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct curated coordinate pair with its number of inspections."""
    return G.heat_points(curated_inspections(spark, data_dir))


HEAT_POINTS_SQL = with_curated("""
SELECT latitude, longitude, count(*) AS weight FROM curated
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY latitude, longitude""")


def hottest_cells_per_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each borough and year (2009-2025), the five busiest 0.001-degree cells."""
    df = usable_points(spark, data_dir).where(F.col("borough").isNotNull())
    return G.hottest_cells(df, ("borough", "year"), 5)


_CELL = "round_even({c} * 1000, 0) / 1000 + 0.0"
HOTTEST_CELLS_PER_BOROUGH_YEAR_SQL = with_curated(f"""
, c AS (SELECT borough, year, {_CELL.format(c='latitude')} AS lat_rounded,
               {_CELL.format(c='longitude')} AS lon_rounded, count(*) AS rows
        FROM curated
        WHERE borough IS NOT NULL AND year BETWEEN 2009 AND 2025 AND latitude IS NOT NULL
          AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
          AND latitude <> 0 AND longitude <> 0
        GROUP BY ALL),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough, year
                       ORDER BY rows DESC, lat_rounded, lon_rounded) AS INTEGER) AS rank FROM c)
SELECT borough, year, rank, lat_rounded, lon_rounded, rows FROM r WHERE rank <= 5""")


def hot_cell_regions(spark: SparkSession, data_dir: str, min_rat: int = 25) -> DataFrame:
    """Hot 0.001-degree cells (at least ``min_rat`` rat findings) grouped into
    regions of touching cells."""
    return G.hot_cell_regions(spark, usable_points(spark, data_dir), min_rat)


def map_point_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                     seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample of usable points for a light map layer."""
    pts = usable_points(spark, data_dir).select("job_id", "latitude", "longitude", "year")
    return AP.bernoulli_sample(pts, fraction, seed, "job_id")


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and year (2009-2025): inspections and estimated distinct properties."""
    df = filter_year_range(curated_inspections(spark, data_dir), 2009, 2025).where(
        F.col("borough").isNotNull())
    out = AP.approx_distinct_by(df, ["borough", "year"], "bbl", "properties")
    return out.select("borough", "year", F.col("rows").alias("inspections"),
                      F.col("properties").cast("long"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: approvals and approximate median and 90th percentile lag in days."""
    from pestgrid.operators.analytics import lag_days
    df = curated_inspections(spark, data_dir).where(
        F.col("approved_ts").isNotNull() & F.col("borough").isNotNull()).withColumn("lag_days", lag_days())
    return AP.approx_quantiles(df, ["borough"], "lag_days", [0.5, 0.9], ["p50_lag_days", "p90_lag_days"])


def approx_top_zip_codes(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """ZIP codes holding at least 1% of curated inspections, with their counts."""
    return AP.heavy_hitters(curated_inspections(spark, data_dir), "zip_code", support)


HOT_CELL_REGIONS_SQL = "WITH RECURSIVE " + with_curated("""
, hot AS (
  SELECT CAST(round_even(latitude * 1000, 0) AS BIGINT) AS i, CAST(round_even(longitude * 1000, 0) AS BIGINT) AS j,
         count(*) AS rat_signs
  FROM curated
  WHERE year BETWEEN 2009 AND 2025 AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude <> 0 AND longitude <> 0
    AND contains(result, 'Rat')
  GROUP BY 1, 2 HAVING count(*) >= 25),
edges AS (SELECT a.i, a.j, b.i AS bi, b.j AS bj FROM hot a JOIN hot b
          ON abs(a.i - b.i) <= 1 AND abs(a.j - b.j) <= 1),
reach(i, j, ri, rj) AS (
  SELECT i, j, i, j FROM hot
  UNION
  SELECT e.bi, e.bj, r.ri, r.rj FROM reach r JOIN edges e ON e.i = r.i AND e.j = r.j),
anchor AS (SELECT i, j, min([ri, rj]) AS a FROM reach GROUP BY i, j),
sizes AS (SELECT a, count(*) AS region_cells FROM anchor GROUP BY a)
SELECT h.i / 1000 AS lat_rounded, h.j / 1000 AS lon_rounded, h.rat_signs,
       an.a[1] / 1000 AS region_lat, an.a[2] / 1000 AS region_lon, s.region_cells
FROM hot h JOIN anchor an USING (i, j) JOIN sizes s USING (a)""")[len("WITH "):]


APPROX_TOP_ZIP_CODES_SQL = with_curated("""
SELECT zip_code, count(*) AS rows_estimate FROM curated WHERE zip_code IS NOT NULL GROUP BY zip_code
HAVING count(*) >= 0.01 * (SELECT count(*) FROM curated)""")
