"""Reports over curated inspection rows.

Each report reads the ``inspections`` table of a data folder, curates it (the
same rule as the curation job, without writing) and aggregates. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw table; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestgrid.functions.columns import format_count, usable_coordinates
from pestgrid.operators import analytics as A
from pestgrid.operators.cleaning import filter_year_range
from pestgrid.plans.curate import curated_inspections
from pestgrid.plans.curated_sql import with_curated

RAT = "contains(result, 'Rat')"
RAT_COUNT = f"count(*) FILTER (WHERE {RAT})"


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated inspections per year, oldest first: the yearly trend line."""
    return A.yearly_counts(curated_inspections(spark, data_dir))


YEARLY_COUNTS_SQL = with_curated(
    "SELECT year, count(*) AS rows FROM curated GROUP BY year ORDER BY year")


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated inspections per outcome text (null outcomes left out)."""
    return A.result_counts(curated_inspections(spark, data_dir))


RESULT_COUNTS_SQL = with_curated(
    "SELECT result, count(*) AS rows FROM curated WHERE result IS NOT NULL GROUP BY result")


def result_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outcome's share of the curated inspections that have an outcome."""
    return A.result_share(curated_inspections(spark, data_dir))


RESULT_SHARE_SQL = with_curated(
    "SELECT result, count(*) AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share "
    "FROM curated WHERE result IS NOT NULL GROUP BY result")


def nta_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and rat findings per neighbourhood area code, most findings first."""
    return A.area_hotspots(curated_inspections(spark, data_dir), "nta")


NTA_HOTSPOTS_SQL = with_curated(
    f"SELECT nta, count(*) AS inspections, {RAT_COUNT} AS rat_signs FROM curated "
    "GROUP BY nta ORDER BY rat_signs DESC, nta ASC NULLS FIRST")


def council_district_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and rat findings per council district, most findings first."""
    return A.area_hotspots(curated_inspections(spark, data_dir), "council_district")


COUNCIL_DISTRICT_HOTSPOTS_SQL = with_curated(
    f"SELECT council_district, count(*) AS inspections, {RAT_COUNT} AS rat_signs FROM curated "
    "GROUP BY council_district ORDER BY rat_signs DESC, council_district ASC NULLS FIRST")


def borough_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inspections and rat findings per borough (null borough a group)."""
    df = curated_inspections(spark, data_dir)
    return A.count_with_flag(df, ["year", "month", "borough"]).orderBy(
        "year", "month", F.col("borough").asc_nulls_first())


BOROUGH_MONTHLY_TREND_SQL = with_curated(
    f"SELECT year, month, borough, count(*) AS inspections, {RAT_COUNT} AS rat_signs "
    "FROM curated GROUP BY year, month, borough")


def borough_rat_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs ranked by the share of inspections that found rat signs."""
    return A.rate_ranking(curated_inspections(spark, data_dir), "borough")


BOROUGH_RAT_RATE_RANKING_SQL = with_curated(f"""
SELECT CAST(row_number() OVER (ORDER BY rate DESC, borough ASC) AS INTEGER) AS rank,
       borough, inspections, rat_signs, rate
FROM (SELECT borough, count(*) AS inspections, {RAT_COUNT} AS rat_signs,
             ({RAT_COUNT})::DOUBLE / count(*) AS rate
      FROM curated WHERE borough IS NOT NULL GROUP BY borough)""")


def borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly inspections per borough, 2009-2025, with the change on the previous year."""
    df = filter_year_range(curated_inspections(spark, data_dir), 2009, 2025)
    return A.year_over_year(df.where(F.col("borough").isNotNull()), "borough")


BOROUGH_YEAR_OVER_YEAR_SQL = with_curated(f"""
, c AS (SELECT borough, year, count(*) AS inspections, {RAT_COUNT} AS rat_signs
        FROM curated WHERE borough IS NOT NULL AND year BETWEEN 2009 AND 2025 GROUP BY borough, year)
SELECT c.borough, c.year, c.inspections, c.rat_signs, p.inspections AS prev_inspections,
       (c.inspections - p.inspections)::DOUBLE / p.inspections AS change
FROM c LEFT JOIN c p ON p.borough = c.borough AND p.year = c.year - 1""")


def zip_rat_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ZIP codes with the most rat findings, with inspections and rate."""
    return A.zip_rat_hotspots(curated_inspections(spark, data_dir), 10)


ZIP_RAT_HOTSPOTS_SQL = with_curated(f"""
SELECT CAST(row_number() OVER (ORDER BY rat_signs DESC, zip_code ASC NULLS FIRST) AS INTEGER) AS rank,
       zip_code, inspections, rat_signs, rat_signs::DOUBLE / inspections AS rate
FROM (SELECT zip_code, count(*) AS inspections, {RAT_COUNT} AS rat_signs FROM curated GROUP BY zip_code)
ORDER BY rat_signs DESC, zip_code ASC NULLS FIRST LIMIT 10""")


def property_repeat_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty properties inspected most often, with rat findings, tickets and time span."""
    return A.property_repeats(curated_inspections(spark, data_dir), 20)


PROPERTY_REPEAT_INSPECTIONS_SQL = with_curated(f"""
SELECT CAST(row_number() OVER (ORDER BY inspections DESC, bbl ASC NULLS FIRST) AS INTEGER) AS rank,
       bbl, inspections, rat_signs, tickets, first_ts, last_ts
FROM (SELECT bbl, count(*) AS inspections, {RAT_COUNT} AS rat_signs,
             count(DISTINCT job_ticket_or_work_order_id) AS tickets,
             min(inspection_ts) AS first_ts, max(inspection_ts) AS last_ts
      FROM curated GROUP BY bbl)
ORDER BY inspections DESC, bbl ASC NULLS FIRST LIMIT 20""")


def inspection_type_rat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each kind of visit finds rat signs, per year."""
    return A.type_rat_share(curated_inspections(spark, data_dir))


INSPECTION_TYPE_RAT_SHARE_SQL = with_curated(f"""
SELECT inspection_type, year, count(*) AS inspections, {RAT_COUNT} AS rat_signs,
       ({RAT_COUNT})::DOUBLE / count(*) AS share
FROM curated GROUP BY inspection_type, year""")


def approval_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection-to-approval time per borough and year: count, mean, extremes, negatives."""
    return A.approval_lag_summary(curated_inspections(spark, data_dir))


_LAG = "(epoch_us(approved_ts) - epoch_us(inspection_ts)) / 86400e6"
APPROVAL_LAG_SUMMARY_SQL = with_curated(f"""
SELECT borough, year, count(*) AS rows, avg({_LAG}) AS mean_lag_days, min({_LAG}) AS min_lag_days,
       max({_LAG}) AS max_lag_days, count(*) FILTER (WHERE {_LAG} < 0) AS negative
FROM curated WHERE approved_ts IS NOT NULL GROUP BY borough, year""")


def monthly_trend_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inspections and rat findings with empty months as zero."""
    return A.monthly_trend_zero_filled(curated_inspections(spark, data_dir))


MONTHLY_TREND_ZERO_FILLED_SQL = with_curated(f"""
, c AS (SELECT year * 12 + month - 1 AS m, count(*) AS total_inspections, {RAT_COUNT} AS rat_signs
        FROM curated GROUP BY 1),
  cal AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM c HAVING count(*) > 0)
SELECT CAST(cal.m // 12 AS INTEGER) AS year, CAST(cal.m % 12 + 1 AS INTEGER) AS month,
       coalesce(c.total_inspections, 0) AS total_inspections, coalesce(c.rat_signs, 0) AS rat_signs
FROM cal LEFT JOIN c USING (m) ORDER BY cal.m""")


def distinct_years_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years and boroughs present in the curated data, null borough included."""
    df = curated_inspections(spark, data_dir)
    years = df.select(F.lit("year").alias("facet"), F.col("year").cast("string").alias("value"))
    boroughs = df.select(F.lit("borough").alias("facet"), F.col("borough").alias("value"))
    return years.union(boroughs).distinct()


DISTINCT_YEARS_BOROUGHS_SQL = with_curated("""
SELECT DISTINCT 'year' AS facet, CAST(year AS VARCHAR) AS value FROM curated
UNION SELECT DISTINCT 'borough', borough FROM curated""")


def partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (year, borough) partitions of the curated data with their row counts."""
    df = curated_inspections(spark, data_dir)
    return df.groupBy("year", "borough").agg(F.count(F.lit(1)).alias("rows"))


PARTITION_COVERAGE_SQL = with_curated(
    "SELECT year, borough, count(*) AS rows FROM curated GROUP BY year, borough")


def monthly_count_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Months whose inspections in a borough depart by more than ``threshold``
    standard deviations from that borough's mean monthly count.

    The window runs over monthly counts, one row per borough and month."""
    df = filter_year_range(curated_inspections(spark, data_dir), 2009, 2025)
    monthly = (df.where(F.col("borough").isNotNull())
               .groupBy("borough", "year", "month").agg(F.count(F.lit(1)).alias("inspections")))
    w = Window.partitionBy("borough")
    scored = (monthly
              .withColumn("_mean", F.avg("inspections").over(w))
              .withColumn("_sd", F.stddev_samp("inspections").over(w))
              .where(F.col("_sd").isNotNull() & (F.col("_sd") > 0))
              .withColumn("z", (F.col("inspections") - F.col("_mean")) / F.col("_sd")))
    return scored.where(F.abs("z") > threshold).select("borough", "year", "month", "inspections", "z")


MONTHLY_COUNT_ANOMALIES_SQL = with_curated("""
, m AS (SELECT borough, year, month, count(*) AS inspections FROM curated
        WHERE borough IS NOT NULL AND year BETWEEN 2009 AND 2025 GROUP BY borough, year, month),
  s AS (SELECT *, avg(inspections) OVER (PARTITION BY borough) AS mu,
               stddev_samp(inspections) OVER (PARTITION BY borough) AS sd FROM m)
SELECT borough, year, month, inspections, (inspections - mu) / sd AS z
FROM s WHERE sd IS NOT NULL AND sd > 0 AND abs((inspections - mu) / sd) > 3""")


def population_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals of the raw records, curated rows, BI extract and dashboard population.

    The three curated populations come from one aggregate over curated rows."""
    from pestgrid.sources.tables import read_table

    raw = read_table(spark, data_dir, "inspections").agg(
        F.lit("raw").alias("population"), F.count(F.lit(1)).alias("rows"))
    cur = curated_inspections(spark, data_dir).agg(
        F.count(F.lit(1)).alias("curated"),
        F.count_if(F.col("year").between(2009, 2025) & F.col("borough").isNotNull()).alias("bi_extract"),
        F.count_if(F.col("year").between(2009, 2025) & F.col("latitude").isNotNull()
                   & F.col("longitude").isNotNull()).alias("dashboard"),
    )
    cur_long = cur.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("population"), F.col(n).alias("rows"))
        for n in ("curated", "bi_extract", "dashboard")])).alias("p")).select("p.*")
    long = raw.unionByName(cur_long)
    return long.withColumn("formatted", format_count("rows"))


POPULATION_ROW_COUNTS_SQL = with_curated("""
, t AS (
  SELECT 'raw' AS population, (SELECT count(*) FROM inspections) AS rows
  UNION ALL SELECT 'curated', count(*) FROM curated
  UNION ALL SELECT 'bi_extract', count(*) FROM curated WHERE year BETWEEN 2009 AND 2025 AND borough IS NOT NULL
  UNION ALL SELECT 'dashboard', count(*) FROM curated
            WHERE year BETWEEN 2009 AND 2025 AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT population, rows, format(\'{:,}\', rows) AS formatted FROM t""")


def usable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of 2009-2025 with usable coordinates: the point set of maps and clustering."""
    df = filter_year_range(curated_inspections(spark, data_dir), 2009, 2025)
    return df.where(usable_coordinates())


def ticket_followup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether follow-up visits clear rat signs: per borough and year of a ticket's
    first visit, tickets, mean visits, tickets whose first visit found rat signs
    and the share of those a later visit found clear."""
    return A.followup_summary(A.ticket_followups(curated_inspections(spark, data_dir)))


TICKET_FOLLOWUP_SUMMARY_SQL = with_curated(f"""
, v AS (SELECT *, {RAT} AS rat,
               row_number() OVER (PARTITION BY job_ticket_or_work_order_id ORDER BY inspection_ts, job_id) AS r1,
               row_number() OVER (PARTITION BY job_ticket_or_work_order_id
                                  ORDER BY inspection_ts DESC, job_id DESC) AS r2,
               count(*) OVER (PARTITION BY job_ticket_or_work_order_id) AS visits
        FROM curated WHERE job_ticket_or_work_order_id IS NOT NULL),
  t AS (SELECT f.job_ticket_or_work_order_id, f.visits, f.borough, f.year, coalesce(f.rat, false) AS first_rat,
               coalesce(l.rat, false) AS last_rat
        FROM (SELECT * FROM v WHERE r1 = 1) f JOIN (SELECT * FROM v WHERE r2 = 1) l
          USING (job_ticket_or_work_order_id))
SELECT borough, year, count(*) AS tickets, avg(visits) AS mean_visits,
       count(*) FILTER (WHERE first_rat) AS first_rat_tickets,
       count(*) FILTER (WHERE first_rat AND visits > 1 AND NOT last_rat) AS cleared_tickets,
       (count(*) FILTER (WHERE first_rat AND visits > 1 AND NOT last_rat))::DOUBLE
         / nullif(count(*) FILTER (WHERE first_rat), 0) AS cleared_share
FROM t GROUP BY borough, year""")


def repeat_rat_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat infestations: per borough and year (2009-2025), properties with rat
    findings and how many also had rat findings the year before. A property's
    borough is the smallest borough text among its rat findings that year."""
    df = filter_year_range(curated_inspections(spark, data_dir), 2009, 2025)
    return A.repeat_rat_properties(df, "borough")


REPEAT_RAT_PROPERTIES_SQL = with_curated(f"""
, per AS (SELECT bbl, year, min(borough) AS borough FROM curated
          WHERE bbl IS NOT NULL AND {RAT} AND year BETWEEN 2009 AND 2025 GROUP BY bbl, year),
  j AS (SELECT p.*, q.bbl IS NOT NULL AS had_prev FROM per p LEFT JOIN per q ON q.bbl = p.bbl AND q.year = p.year - 1)
SELECT borough, year, count(*) AS rat_properties, count(*) FILTER (WHERE had_prev) AS repeat_properties,
       (count(*) FILTER (WHERE had_prev))::DOUBLE / count(*) AS repeat_share
FROM j GROUP BY borough, year""")
