"""The curated dataset with missing places filled in, written beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from pestgrid.operators.locations import fill_locations
from pestgrid.plans.curate import write_curated
from pestgrid.plans.curated_sql import with_curated
from pestgrid.schema import CURATED_NAMES, STORED_CURATED_SCHEMA
from pestgrid.session import fresh_dir
from pestgrid.sources.files import scan_curated, scan_parquet, sink_parquet_partitioned

_FLAGS = [StructField("coordinates_filled", BooleanType()), StructField("borough_filled", BooleanType())]


def fill_dataset(spark: SparkSession, curated_path: str, output: str) -> None:
    """Fill the curated dataset at ``curated_path`` and replace the dataset at ``output``; the first stays as it is."""
    if output.rstrip("/") == curated_path.rstrip("/"):
        raise ValueError("the filled dataset needs a location of its own")
    sink_parquet_partitioned(fill_locations(scan_curated(spark, curated_path)), output)


def fill_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated inspections with coordinates and boroughs filled from other inspections of the same
    property, so that maps lose fewer rows."""
    curated, _ = write_curated(spark, data_dir)
    out = fresh_dir(spark, "filled_locations")
    fill_dataset(spark, curated, out)
    stored = StructType([*STORED_CURATED_SCHEMA.fields, *_FLAGS])
    return scan_parquet(spark, out, stored).select(*CURATED_NAMES, *[f.name for f in _FLAGS])


_USABLE = "coalesce(latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude), false)"
FILL_MISSING_LOCATIONS_SQL = with_curated(f"""
, p AS (SELECT bbl, latitude AS lat, longitude AS lon, row_number() OVER (PARTITION BY bbl ORDER BY count(*) DESC, latitude, longitude) AS r
        FROM curated WHERE bbl IS NOT NULL AND {_USABLE} GROUP BY bbl, latitude, longitude),
b AS (SELECT bbl, borough AS area, row_number() OVER (PARTITION BY bbl ORDER BY count(*) DESC, borough COLLATE C) AS r
      FROM curated WHERE bbl IS NOT NULL AND borough IS NOT NULL GROUP BY bbl, borough)
SELECT c.* REPLACE (CASE WHEN {_USABLE} THEN latitude ELSE coalesce(lat, latitude) END AS latitude,
                    CASE WHEN {_USABLE} THEN longitude ELSE coalesce(lon, longitude) END AS longitude, coalesce(borough, area) AS borough),
       NOT {_USABLE} AND lat IS NOT NULL AS coordinates_filled, borough IS NULL AND area IS NOT NULL AS borough_filled
FROM curated c LEFT JOIN (SELECT * FROM p WHERE r = 1) p ON p.bbl = c.bbl LEFT JOIN (SELECT * FROM b WHERE r = 1) b ON b.bbl = c.bbl""")
