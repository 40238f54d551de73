"""The corpus pipeline end to end, and its stages on odd rows."""

import pytest

import corpus_pipeline


def test_each_stage_hands_on_the_same_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, mixed = docs.columns, corpus_pipeline.run(spark, sf0001)
    assert mixed.columns[:len(columns)] == columns
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, sf0001, name, stage):
    rows = [(None, None, None, None, None, 1), (1, "", "en", "s", 0, 1), (1, "", "en", "s", 0, 1),
            (2, "the cat and the dog went to the long river and back", "en", None, 51, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words int")
    kept = stage(spark, docs, sf0001)
    assert kept.columns[:6] == docs.columns and 2 in [r.doc_id for r in kept.collect()]
    assert stage(spark, docs.limit(0), sf0001).count() == 0
