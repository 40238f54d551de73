"""Removal of repeated passages against a brute-force version; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np

from pestgrid.llm import repeated_passages as rp


def brute(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(6)
    sentence = lambda n: [rng.choice(["é", "b", "c c", "dd", "E"]) + str(rng.randrange(9)) for _ in range(n)]
    shared = [sentence(n) for n in (6, 7, 8, 20, 60)]
    texts = []
    for _ in range(150):
        parts = [sentence(rng.randrange(12)) if rng.random() < 0.6 else rng.choice(shared) for _ in range(rng.randrange(8))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [None, "", " \n", texts[3], "same " * 50, "one two three"]
    docs = spark.createDataFrame([(i % 100, i, t, "x") for i, t in enumerate(texts)], "doc_id int, n int, text string, text_id string")
    for window in (7, 8):
        got = {r.n: (r.n_words, r.n_removed, r.kept_text) for r in rp.remove_repeats(docs, ["n"], window).collect()}
        assert [got[i] for i in range(len(texts))] == brute(texts, window)
    assert rp.remove_repeats(docs.limit(0), ["n"]).count() == 0


def test_copies_of_a_text_are_indexed_once(spark, monkeypatch):
    sent = []
    whole = rp._repeating

    def watched(packed, width):
        sent.append((packed, width))
        return whole(packed, width)

    monkeypatch.setattr(rp, "_repeating", watched)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text) for i in range(500)] + [(500, f"{text} once")], "n int, text string")
    got = {r.n: (r.n_words, r.n_removed) for r in rp.remove_repeats(docs, ["n"]).collect()}
    assert got == {i: (60, 60) for i in range(500)} | {500: (61, 60)}
    for packed, width in sent:  # each of two texts sends a hash twice at most, however many copies there are
        hashes = [h for r in packed.collect() for h in np.frombuffer(r.probes, width)]
        assert len(hashes) and max(Counter(hashes).values()) <= 4


def test_report_over_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_words, r.n_removed) for r in rp.document_repeats(spark, sf0001).collect()}
    assert got == {i: x[:2] for i, x in zip(texts, brute(texts.values(), 35), strict=True)}
