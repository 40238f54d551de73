"""Models over curated inspections: clusters, a classifier and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.operators import clustering as C
from pestgrid.operators import modeling as M
from pestgrid.operators.analytics import count_with_flag, rat_flag
from pestgrid.operators.cleaning import filter_year_range
from pestgrid.plans.curate import curated_inspections
from pestgrid.plans.reports import usable_points
from pestgrid.session import fresh_dir, shared_dir


def kmeans_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """k spatial clusters of usable inspection points (a k-means fixed point), with
    points and rat findings per cluster."""
    return C.kmeans_clusters(spark, usable_points(spark, data_dir), rat_flag(), k)


def density_hotspot_clusters(spark: SparkSession, data_dir: str, min_points: int = 10) -> DataFrame:
    """Density clusters of rat findings of any shape on a 0.001-degree grid; noise
    points form the row with a null cluster id."""
    rats = usable_points(spark, data_dir).where(rat_flag())
    return C.density_clusters(spark, rats, min_points)


def rat_activity_classifier(spark: SparkSession, data_dir: str, last_train_year: int = 2022,
                            first_year: int = 2023, last_year: int = 2025,
                            model_dir: str | None = None) -> DataFrame:
    """Train on curated rows up to ``last_train_year``, store the model, and score
    every row of ``first_year``-``last_year`` with its probability of rat signs."""
    # Only the label, the identifiers kept in the output and the model's inputs
    # are cached (spilling to disk if needed).
    used = ["job_id", "year", "month", "inspection_type", "borough", "job_progress", "latitude",
            "longitude", "bbl", "nta"]
    cur = (curated_inspections(spark, data_dir).where(F.col("year") <= last_year)
           .select(*used, rat_flag().cast("int").alias("label")).persist())
    train = cur.where(F.col("year") <= last_train_year)
    model, tables, prior = M.train_classifier(train)
    path = model_dir or fresh_dir(spark, "rat_classifier")
    M.save_classifier(model, tables, prior, path)
    model, tables, prior = M.load_classifier(spark, path)
    test = cur.where(F.col("year").between(first_year, last_year))
    return M.score(model, tables, prior, test, ["job_id", "year"])


def monthly_counts_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections and rat findings per borough and month (2009-2025, borough present)."""
    df = filter_year_range(curated_inspections(spark, data_dir), 2009, 2025).where(
        F.col("borough").isNotNull())
    return count_with_flag(df, ["borough", "year", "month"])


def monthly_inspection_forecast(spark: SparkSession, data_dir: str, horizon: int = 12,
                                through: tuple[int, int] | None = None) -> DataFrame:
    """Inspections and rat findings per borough for the twelve months after the
    last month present (curated rows of 2009-2025 with a borough), or after
    ``through`` = (year, month) when back-testing."""
    # The monthly series (boroughs x months, small) is checkpointed once, so the
    # forecast's aggregates and subqueries read it instead of re-curating.
    shared_dir(spark)
    monthly = monthly_counts_by_borough(spark, data_dir).checkpoint()
    return M.monthly_forecast(monthly, horizon, through)
