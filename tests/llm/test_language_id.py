"""Language identification: held-out accuracy and odd rows."""

import random
import time

from pyspark.sql import functions as F

from pestgrid.llm import language_id


def test_held_out_accuracy(spark, sf001):
    predicted = language_id.document_languages(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = predicted.join(documents, "doc_id").where("held_out and lang is not null").collect()
    wrong = [r for r in rows if r.lang != r.lang_pred]
    print(len(rows), [(r.lang, r.lang_pred, r.n, round(r.score, 2)) for r in wrong])
    assert len(wrong) <= 0.03 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("el gato y el perro", "es"), (None, "en"), ("...", "es"), ("x", None)], "text string, lang string")
    dictionaries = language_id.train(labelled)
    assert list(dictionaries) == ["en", "es"]
    docs = spark.createDataFrame([("el gato y el perro " * 3, 1), (None, 2), ("", 3), ("123 ²", 4), ("the dog and the cat " * 9000, 5)], "text string, _lang int")
    found = {r._lang: r.found.lang for r in docs.withColumn("found", language_id.identify(F.col("text"), dictionaries)).collect()}
    assert found == {1: "es", 2: "und", 3: "und", 4: "und", 5: "en"}
    assert {r._lang for r in language_id.keep_identified(docs, dictionaries).collect()} == {1, 5}
    assert language_id.train(labelled.limit(0)) == {} and language_id.keep_identified(docs, {}).count() == 0


def test_filter_keeps_clean_texts_and_drops_random_letters(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and length(text) > 200")
    fit = documents.where("doc_id % 3 != 0")
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n))
    noise = spark.createDataFrame([(letters(n), 1) for n in (60, 300, 3000) for _ in range(40)], "text string, _found int")
    dictionaries = language_id.train(fit)
    assert language_id.keep_identified(noise, dictionaries).count() <= 6
    held = documents.where("doc_id % 3 = 0")
    assert language_id.keep_identified(held, dictionaries).count() >= 0.98 * held.count()


def test_long_text_without_spaces_takes_linear_time():
    start = time.time()
    assert len(language_id._plain("aB" * 1_000_000)) == 2_000_000 and len(language_id._plain("so so " * 300_000)) == 3
    assert time.time() - start < 10
