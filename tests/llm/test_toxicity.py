"""Nearest labelled examples: exactness against all cosines, held-out accuracy, odd rows."""

import os

import numpy as np
import pyarrow as pa

from pestgrid.llm import toxicity


def test_held_out_accuracy(spark, sf001):
    data_dir = os.path.join(os.path.dirname(sf001), "sf0.1")  # enough examples to learn from
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = toxicity.document_toxicity(spark, data_dir).collect()
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    hit, missed = judged.count((1, 1)), judged.count((1, 0))
    print(len(judged), hit, missed, judged.count((0, 1)))
    assert hit >= 0.8 * (hit + missed) and judged.count((0, 1)) <= 0.02 * len(judged)
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()


def test_blocks_give_the_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    rng = np.random.default_rng(1)
    words = ["vile", "nasty", "awful", "horrid", "rotten", "foul"]  # made up to stand for insults
    text = lambda toxic: " ".join([*rng.choice(["sun", "rain", "wind", "cloud"], 8), *rng.choice(words, rng.integers(1, 6) if toxic else int(rng.random() < 0.1))])
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(200)] + [(None, None, 1), (7, "", 0), (8, "vile", None)]
    index = toxicity.train(spark.createDataFrame(rows, "example_id long, text string, toxic int"))
    dense = np.zeros((len(index.ids), len(index.terms)))
    for s in range(len(index.terms)):
        own = slice(index.border[s, 0], index.border[s, -1])
        dense[index.example[own], s] = index.weight[own]
    for _, terms, counts in toxicity.term_counts(pa.array([text(True) for _ in range(50)]), index.terms):
        cosines = dense[:, terms] @ index.vector(terms, counts)
        found, near = index.nearest(terms, counts)
        assert np.allclose(near, np.sort(cosines)[::-1][:len(near)]) and np.allclose(cosines[found], near)


def test_without_examples_or_text(spark):
    index = toxicity.train(spark.createDataFrame([], "example_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], "doc_id int, text string")
    assert [r[0].score for r in docs.select(toxicity.scorer(index)("text")).collect()] == [0.0] * 3
