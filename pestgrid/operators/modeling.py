"""Predictive operators: a rat-sign classifier and a monthly forecast.

The classifier is a Spark ML pipeline (logistic regression) over categorical
and numeric record fields plus target encodings of the property, area code and
map cell learned from the training rows only. Training rows get leave-one-out
encodings so a row never sees its own label.

The forecast scales each borough's recent monthly level by month-of-year
factors pooled over all boroughs, with plain aggregates and joins.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestgrid.functions.columns import cell_index
from pestgrid.operators.profiling import normalize_text

log = logging.getLogger(__name__)

# The solver stops by itself once it has converged, usually long before this.
MAX_ITERATIONS = 200

# Prior weight of the overall rate in smoothed target encodings.
PRIOR_WEIGHT = 20.0
ENCODED_KEYS = ("bbl", "nta", "cell")
CATEGORICAL = ("inspection_type", "borough_norm", "month_cat")
NUMERIC = ("job_progress_f",)


def classifier_features(df: DataFrame) -> DataFrame:
    """Feature columns from curated rows (no result, job id, ticket or approval)."""
    return df.withColumns({
        "borough_norm": F.coalesce(F.nullif(normalize_text("borough"), F.lit("")), F.lit("(none)")),
        "inspection_type": F.coalesce(F.nullif(F.col("inspection_type"), F.lit("")), F.lit("(none)")),
        "month_cat": F.col("month").cast("string"),
        "job_progress_f": F.coalesce(F.col("job_progress").cast("double"), F.lit(0.0)),
        "cell": F.concat_ws(":", cell_index("latitude", 2).cast("string"),
                            cell_index("longitude", 2).cast("string")),
    })


def fit_encodings(train: DataFrame, label: str = "label") -> tuple[dict[str, DataFrame], float]:
    """Per encoded key: label sum and count over training rows; and the overall rate."""
    prior = train.agg(F.avg(F.col(label).cast("double")).alias("p")).first()["p"] or 0.0
    tables = {k: train.groupBy(k).agg(F.sum(F.col(label).cast("double")).alias(f"{k}_s"),
                                      F.count(F.lit(1)).cast("double").alias(f"{k}_n"))
              for k in ENCODED_KEYS}
    return tables, float(prior)


def apply_encodings(df: DataFrame, tables: dict[str, DataFrame], prior: float,
                    label: str | None = None) -> DataFrame:
    """Add smoothed target encodings ``{key}_te``; with ``label`` given, the row's own
    label is left out of its encoding (leave-one-out, for training rows).

    The encoding tables have one row per key value and join on that key; a
    missing key value gets the prior."""
    out = df
    for k, t in tables.items():
        out = out.join(t, k, "left")
        s, n = F.coalesce(F.col(f"{k}_s"), F.lit(0.0)), F.coalesce(F.col(f"{k}_n"), F.lit(0.0))
        if label is not None:
            s, n = s - F.col(label).cast("double"), n - 1.0
        out = out.withColumn(f"{k}_te", (s + F.lit(PRIOR_WEIGHT * prior)) / (n + F.lit(PRIOR_WEIGHT)))
        out = out.drop(f"{k}_s", f"{k}_n")
    return out


def classifier_pipeline() -> Pipeline:
    """Index the categoricals (one pass for all), one-hot them, assemble with the
    numeric features and fit a regularised logistic regression."""
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    feats = [f"{c}_v" for c in CATEGORICAL] + list(NUMERIC) + [f"{k}_te" for k in ENCODED_KEYS]
    asm = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITERATIONS, regParam=1e-3)
    return Pipeline(stages=[idx, ohe, asm, lr])


def train_classifier(train: DataFrame) -> tuple[PipelineModel, dict[str, DataFrame], float]:
    """Fit encodings and the pipeline on labelled rows (``label`` 0/1)."""
    feats = classifier_features(train).persist()
    tables, prior = fit_encodings(feats)
    tables = {k: t.persist() for k, t in tables.items()}
    encoded = apply_encodings(feats, tables, prior, label="label").persist()
    model = classifier_pipeline().fit(encoded)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning("the classifier did not converge in %d iterations", MAX_ITERATIONS)
    encoded.unpersist()
    feats.unpersist()
    return model, tables, prior


def score(model: PipelineModel, tables: dict[str, DataFrame], prior: float, rows: DataFrame,
          keep: Sequence[str]) -> DataFrame:
    """Probability of the positive class for each row, with the ``keep`` columns."""
    scored = model.transform(apply_encodings(classifier_features(rows), tables, prior))
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def save_classifier(model: PipelineModel, tables: dict[str, DataFrame], prior: float, path: str) -> None:
    """Store the pipeline and its encoding tables under ``path`` for reuse."""
    model.write().overwrite().save(f"{path}/pipeline")
    for k, t in tables.items():
        t.write.mode("overwrite").parquet(f"{path}/encoding_{k}")
    spark = tables[ENCODED_KEYS[0]].sparkSession
    spark.createDataFrame([(prior,)], "prior double").write.mode("overwrite").parquet(f"{path}/prior")


def load_classifier(spark: SparkSession, path: str) -> tuple[PipelineModel, dict[str, DataFrame], float]:
    """Load a stored classifier."""
    model = PipelineModel.load(f"{path}/pipeline")
    tables = {k: spark.read.parquet(f"{path}/encoding_{k}") for k in ENCODED_KEYS}
    prior = spark.read.parquet(f"{path}/prior").first()["prior"]
    return model, tables, float(prior)


FORECAST_SCHEMA = ("borough string, year int, month int, "
                   "inspections_forecast double, rat_signs_forecast double")


def monthly_forecast(monthly: DataFrame, horizon: int = 12,
                     through: tuple[int, int] | None = None, season_years: int = 5) -> DataFrame:
    """Forecast ``inspections`` and ``rat_signs`` per borough for ``horizon`` months
    after the last month present, or after ``through`` = (year, month) using
    only months up to it (for back-testing).

    Forecast = the borough's mean monthly count over the last twelve months
    (months without rows count as zero) times a month-of-year factor pooled
    over all boroughs in the last ``season_years`` years. Back-tests on held-out
    years favour it over both a seasonal naive forecast and a per-borough
    trend fit, whose extra parameters chase noise in sparse series.

    ``monthly`` has one row per borough and month: ``borough, year, month,
    inspections, rat_signs``. Every step aggregates grouped rows (boroughs,
    12 months of the year); nothing is collected."""
    m = monthly.withColumn("m", (F.col("year") * 12 + F.col("month") - 1).cast("long"))
    if through is not None:
        m = m.where(F.col("m") <= through[0] * 12 + through[1] - 1)
    last = m.agg(F.max("m")).scalar()
    window = m.where(F.col("m") > last - 12)
    sums = window.groupBy("borough").agg(F.sum("inspections").alias("_si"), F.sum("rat_signs").alias("_sr"))
    firsts = m.groupBy("borough").agg(F.min("m").alias("_first"))
    months = last - F.greatest(F.col("_first"), last - 11) + 1
    levels = firsts.join(sums, "borough", "left").select(
        "borough",
        (F.coalesce("_si", F.lit(0)) / months).alias("_li"),
        (F.coalesce("_sr", F.lit(0)) / months).alias("_lr"))
    recent = m.where(F.col("m") > last - 12 * season_years)
    by_moy = recent.groupBy((F.col("m") % 12).alias("moy")).agg(
        F.sum("inspections").alias("_ti"), F.sum("rat_signs").alias("_tr"))
    totals = recent.agg(F.sum("inspections"), F.sum("rat_signs"))
    mean_i = totals.select((F.col("sum(inspections)") / 12).alias("x")).scalar()
    mean_r = totals.select((F.col("sum(rat_signs)") / 12).alias("x")).scalar()
    factors = by_moy.select(
        "moy",
        F.coalesce(F.try_divide(F.col("_ti"), mean_i), F.lit(1.0)).alias("_fi"),
        F.coalesce(F.try_divide(F.col("_tr"), mean_r), F.lit(1.0)).alias("_fr"))
    ahead = levels.select("borough", "_li", "_lr",
                          F.explode(F.sequence(last + 1, last + horizon)).alias("fm"))
    # The factor table has at most twelve rows.
    out = ahead.join(F.broadcast(factors), F.col("fm") % 12 == F.col("moy"), "left")
    return out.select(
        "borough",
        F.floor(F.col("fm") / 12).cast("int").alias("year"),
        (F.col("fm") % 12 + 1).cast("int").alias("month"),
        (F.col("_li") * F.coalesce("_fi", F.lit(0.0))).cast("double").alias("inspections_forecast"),
        (F.col("_lr") * F.coalesce("_fr", F.lit(0.0))).cast("double").alias("rat_signs_forecast"))
