"""From raw documents to a training mix, in five stages.

Every stage is a function of ``(spark, docs, data_dir)`` that returns what it keeps.
A stage's result is written before the next one reads it, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestgrid.llm import decontamination, language_id, mixing, near_duplicates, secrets
from pestgrid.session import fresh_dir


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a clear language, judged by compression with labelled passages."""
    return language_id.keep_identified(docs, language_id.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_evaluation_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of the evaluation items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials and random tokens in the texts."""
    return secrets.redact(docs, secrets.train(secrets.labelled_samples(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order the documents so that small sources get a larger share."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_evaluation_text),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: the training mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = stage(spark, docs, data_dir)
        path = fresh_dir(spark, f"corpus-{name}")
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
