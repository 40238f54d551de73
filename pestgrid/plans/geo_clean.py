"""The geo-clean export: records with a place, an outcome and a parsable year.

Export lines are bound to columns by their file's header names, so files with
swapped or re-cased headers still land in the right columns. A record is kept
when it has date text, a borough, a result and two non-zero numeric
coordinates; the date is parsed (12-hour layout, no fallback), ``Year`` is
added, and records of 2009 through the current year are written as CSV. Maps
and exploration then read that CSV back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.functions.columns import coerce_number
from pestgrid.functions.timeparse import parse_timestamp_12h, utc_year
from pestgrid.operators import analytics as A
from pestgrid.operators import geo as G
from pestgrid.operators.cleaning import filter_geo_valid, filter_through_current_year
from pestgrid.schema import CSV_NAMES
from pestgrid.session import fresh_dir
from pestgrid.sources import export_lines as EL
from pestgrid.sources.files import scan_csv_inferred, scan_csv_text, sink_csv
from pestgrid.sources.tables import read_table

# Last year kept by the reports below; the export job itself defaults to the clock.
REPORT_LAST_YEAR = 2025


def geo_records(lines: DataFrame) -> DataFrame:
    """Geo-valid records with ``INSPECTION_DATE`` parsed in place and ``Year`` added,
    before any year filter. Columns: the 25 export names as text, then ``Year``."""
    text = EL.bind_by_header(lines).select(*[f"`{c}`" for c in CSV_NAMES])
    valid = filter_geo_valid(text)
    ts = parse_timestamp_12h(F.col("INSPECTION_DATE"))
    return valid.withColumns({"INSPECTION_DATE": ts, "Year": utc_year(ts).cast("int")})


def geo_clean_frame(lines: DataFrame, lo: int = 2009, as_of: int | None = None) -> DataFrame:
    """Geo-valid records of ``lo`` through ``as_of`` (default: the current year)."""
    return filter_through_current_year(geo_records(lines), lo, as_of, "Year")


def geo_clean_export(spark: SparkSession, lines: DataFrame, output: str, lo: int = 2009,
                     as_of: int | None = None, single_file: bool = False) -> None:
    """Write the geo-clean CSV (headered, quotes doubled, no trimming)."""
    sink_csv(geo_clean_frame(lines, lo, as_of), output, single_file)


def _written(spark: SparkSession, data_dir: str) -> str:
    out = fresh_dir(spark, "geo_clean_csv")
    geo_clean_export(spark, read_table(spark, data_dir, "raw_export_lines"), out, 2009, REPORT_LAST_YEAR)
    return out


def geo_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo-clean CSV of the export lines, written and read back as text."""
    return scan_csv_text(spark, _written(spark, data_dir))


def borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo-clean records per borough."""
    df = geo_clean_rows(spark, data_dir)
    return A.area_counts(df.withColumnRenamed("BOROUGH", "borough"), "borough")


def borough_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo-clean records per borough and outcome, ordered by borough."""
    df = geo_clean_rows(spark, data_dir).select(
        F.col("BOROUGH").alias("borough"), F.col("RESULT").alias("result"))
    return A.area_result_counts(df, "borough", "result")


def _numeric_coords(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("Year").cast("int").alias("year"),
        coerce_number("LATITUDE", "double").alias("latitude"),
        coerce_number("LONGITUDE", "double").alias("longitude"))


def hot_cell_trends(spark: SparkSession, csv_path: str) -> DataFrame:
    """Where rat findings rise or fall over the years: per heat-map cell of the geo-clean CSV at ``csv_path``."""
    return G.yearly_trends(_numeric_coords(scan_csv_text(spark, csv_path).where(A.rat_flag("RESULT"))), 2009, REPORT_LAST_YEAR)


def density_grid_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo-clean records per year and 0.001-degree cell."""
    return G.density_grid(_numeric_coords(geo_clean_rows(spark, data_dir)), 3, ["year"])


def year_heat_grid(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """One year's records per 0.001-degree cell; the year defaults to the smallest present."""
    pts = _numeric_coords(geo_clean_rows(spark, data_dir))
    chosen = pts.agg(F.min("year")).scalar() if year is None else F.lit(year)
    return G.density_grid(pts.where(F.col("year") == chosen), 3)


def top_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ZIP code texts with the most geo-clean records (null can be one)."""
    df = geo_clean_rows(spark, data_dir).select(F.col("ZIP_CODE").alias("zip_code"))
    return A.top_groups(df, "zip_code", 10)


def geo_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo-valid records per year before and after the 2009-to-current-year filter."""
    recs = geo_records(read_table(spark, data_dir, "raw_export_lines")).select("Year")
    before = recs.groupBy(F.col("Year").alias("year")).agg(F.count(F.lit(1)).alias("rows"))
    after = before.where(F.col("year").between(2009, REPORT_LAST_YEAR))
    return (before.withColumn("stage", F.lit("before"))
            .unionByName(after.withColumn("stage", F.lit("after")))
            .select("stage", "year", "rows"))


def reload_cleaned_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo-clean CSV reloaded with column types inferred from its text."""
    return scan_csv_inferred(spark, _written(spark, data_dir))


def geo_clean_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo-clean export of the export lines, as written and read back."""
    return geo_clean_rows(spark, data_dir)


def _sql():
    from pestgrid.plans.curated_sql import geo_records_cte
    base = "WITH " + geo_records_cte("geo") + """,
kept AS (SELECT * FROM geo WHERE "Year" BETWEEN 2009 AND 2025),
cells AS (SELECT "Year" AS year, round_even(_lat * 1000, 0) / 1000 + 0.0 AS lat_rounded,
                 round_even(_lon * 1000, 0) / 1000 + 0.0 AS lon_rounded
          FROM kept WHERE NOT isnan(_lat) AND NOT isnan(_lon))
"""
    return {
        "borough_counts": base + 'SELECT "BOROUGH" AS borough, count(*) AS rows FROM kept GROUP BY 1',
        "borough_result_counts": base + 'SELECT "BOROUGH" AS borough, "RESULT" AS result, count(*) AS rows '
                                        'FROM kept GROUP BY 1, 2 ORDER BY 1',
        "density_grid_by_year": base + "SELECT year, lat_rounded, lon_rounded, count(*) AS count FROM cells "
                                       "GROUP BY ALL",
        "year_heat_grid": base + "SELECT lat_rounded, lon_rounded, count(*) AS count FROM cells "
                                 'WHERE year = (SELECT min("Year") FROM kept) GROUP BY ALL',
        "top_zip_codes": base + """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, zip_code ASC NULLS FIRST) AS INTEGER) AS rank, zip_code, rows
FROM (SELECT "ZIP_CODE" AS zip_code, count(*) AS rows FROM kept GROUP BY 1)
ORDER BY rows DESC, zip_code ASC NULLS FIRST LIMIT 10""",
        "geo_yearly_counts": base + """
SELECT 'before' AS stage, "Year" AS year, count(*) AS rows FROM geo GROUP BY 2
UNION ALL SELECT 'after', "Year", count(*) FROM kept GROUP BY 2""",
    }


_GEO_SQL = _sql()
BOROUGH_COUNTS_SQL = _GEO_SQL["borough_counts"]
BOROUGH_RESULT_COUNTS_SQL = _GEO_SQL["borough_result_counts"]
DENSITY_GRID_BY_YEAR_SQL = _GEO_SQL["density_grid_by_year"]
YEAR_HEAT_GRID_SQL = _GEO_SQL["year_heat_grid"]
TOP_ZIP_CODES_SQL = _GEO_SQL["top_zip_codes"]
GEO_YEARLY_COUNTS_SQL = _GEO_SQL["geo_yearly_counts"]


def _export_rows_sql() -> str:
    from pestgrid.plans.curated_sql import geo_records_cte
    cols = ", ".join(
        ("strftime(\"INSPECTION_DATE\", '%Y-%m-%d %H:%M:%S') AS \"INSPECTION_DATE\"" if c == "INSPECTION_DATE"
         else f'"{c}"') for c in CSV_NAMES)
    return ("WITH " + geo_records_cte("geo")
            + f'\nSELECT {cols}, CAST("Year" AS VARCHAR) AS "Year" FROM geo WHERE "Year" BETWEEN 2009 AND 2025')


GEO_CLEAN_EXPORT_SQL = _export_rows_sql()
