"""Language-model scores: the baseline exactly, gradients by differences, held-out gain."""

import math
import os
import pickle
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pestgrid.llm import attention, hashing, language_model


def tables(texts, size):
    """Counts of all pairs and triples of the texts."""
    lengths = np.array([len(t) for t in texts])
    ids = np.concatenate(texts)
    two, one = attention.context(ids, np.cumsum(lengths) - lengths, size)
    pair = (one << attention.ID_BITS) | ids
    count = lambda keys: np.unique(keys, return_counts=True)
    return attention.Counts(np.bincount(ids, minlength=size), len(texts), count(pair), count((two << 2 * attention.ID_BITS) | pair))


def test_counts_travel_without_their_tables():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 300, 500) for _ in range(60)]
    counts = tables(texts, 300)
    sent = pickle.dumps(counts)
    assert len(sent) < 17 * (len(counts.made_of[2][0]) + len(counts.made_of[3][0])) + 8_000
    ids, first = np.concatenate(texts), np.arange(60) * 500
    for here, there in zip(counts.opinions(ids, first, 1), pickle.loads(sent).opinions(ids, first, 1)):
        assert np.array_equal(here, there)


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 9, n) for n in (50, 3, 40)]
    batch = attention.windows(tables(texts, 9), np.concatenate(texts), np.array([50, 3, 40]), own=1)
    batch.opinions, batch.seen = batch.opinions.astype(np.float64), batch.seen.astype(np.float64)
    w = {n: x + rng.normal(0, 0.1, x.shape) for n, x in attention.start_weights(10).items()}
    _, g = attention.gradients(w, batch)
    for name, x in w.items():
        at = tuple(np.argwhere(np.abs(g[name]) == np.abs(g[name]).max())[0])
        loss = []
        for step in (1e-4, -1e-4):
            x[at] += step
            loss.append(attention.gradients(w, batch)[0])
            x[at] -= step
        assert math.isclose((loss[0] - loss[1]) / 2e-4, g[name][at], rel_tol=1e-3), name


def test_probabilities_of_the_next_subword_sum_to_one():
    rng = np.random.default_rng(3)
    model = attention.train(tables([rng.integers(0, 9, 40) for _ in range(5)], 12), [], steps=0)
    for begin in ([], [4], [4, 5, 4, 5, 1], list(rng.integers(0, 9, 60))):
        known = model.score(np.array(begin, dtype=np.int64), np.array([len(begin)]))[0]
        every = [model.score(np.array([*begin, i]), np.array([len(begin) + 1]))[0] - known for i in range(12)]
        assert math.isclose(np.exp(every).sum(), 1, rel_tol=1e-4)


@pytest.mark.parametrize("texts", [[], [None, ""], ["A b  a\tB", None, "", "b"], ["x\u00a0 \u00a0y \u2003z", "a" * 50_000, "\u00e9 \u00c9"]])
def test_odd_texts(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.RANK_FILE), "rb") as f:
        ranks = f.read()
    coder = language_model._encoding(ranks)[0]
    for words in hashing.split(pa.array(texts, pa.string()), fold=True):
        ids, lengths = language_model.subwords(words, ranks)
        for text, own in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
            assert own[-1] == coder.n_vocab
            folded = "".join(c.lower() if c < "\x80" else c for c in text or "")
            assert coder.decode(own[:-1].tolist()) == "".join(f" {w}" for w in re.findall(r"[^\x20\x09-\x0D]+", folded))


def test_without_training_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.RANK_FILE), "rb") as f:
        ranks = f.read()
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    scored = language_model.score(rows, rows.limit(0), ["doc_id"], ranks).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored) == [(1, 0, 0, 0), (3, 0, 0, 0), (3, 0, 0, 0)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in scored)


def test_report_over_documents(spark, sf0001, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 100)
    rows = language_model.document_scores(spark, sf0001).collect()
    fold = lambda t: bytes(b + 32 if 65 <= b <= 90 else b for b in (t or "").encode()).split()
    texts = {r.doc_id: fold(r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    counts = Counter()
    for i, words in texts.items():
        if crc32(str(i).encode()) % 7 != 2:
            counts.update([*words, None])
    n, v = counts.total(), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*texts[r.doc_id], None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
    assert all(r.score < 0 for r in rows)


def test_model_copies_what_followed_before():
    rng = np.random.default_rng(2)
    # Every text repeats a random run of its own, which no count over all texts foretells.
    repeated = lambda: np.tile(rng.integers(0, 200, 10), 6)
    texts = [repeated() for _ in range(400)]
    model = attention.train(tables(texts, 200), texts)
    new = repeated()
    regular, shuffled, empty = model.score(np.concatenate([new, rng.permutation(new)]), np.array([60, 60, 0]))
    assert regular > 0.6 * 60 * -math.log(200) and regular > shuffled and empty == 0


@pytest.mark.parametrize("size", ["sf0.1", pytest.param("sf0.001", marks=pytest.mark.xfail(
    strict=True, reason="a hundred documents are too few for counts of subword triples"))])
def test_model_beats_the_baseline_on_held_out_texts(spark, size):
    scores = language_model.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], size))
    total = scores.where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert total["sum(score)"] > total["sum(base_score)"]


def test_weights_come_from_all_training_texts(spark, monkeypatch):
    """Made-up texts that repeat a run of their own; no text is taken for the first fit."""
    monkeypatch.setattr(language_model, "SAMPLE_DOCUMENTS", 0)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.RANK_FILE), "rb") as f:
        ranks = f.read()
    rng = np.random.default_rng(4)
    texts = [" ".join(np.tile(rng.integers(100, 999, 10).astype(str), 6)) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4).cache()
    triples = language_model.count(rows, ranks).where("not is_word").select("key", "n")
    model = language_model.fit(rows, triples, len(texts), ranks)
    untouched = attention.Model(model.counts, attention.start_weights(model.counts.start + 1))
    own = [language_model.subwords(words, ranks) for words in hashing.split(pa.array(texts), fold=True)]
    assert sum(model.score(*t).sum() for t in own) > sum(untouched.score(*t).sum() for t in own)
    last = rows.where(F.spark_partition_id() < 3)
    assert not np.array_equal(language_model.improve(untouched, last, ranks).weights["gate"], language_model.improve(untouched, rows, ranks).weights["gate"])
