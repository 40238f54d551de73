"""Mix weights, budgets and order; all documents are made up for the tests."""

import collections
import math

from pestgrid.llm import mixing


def test_exponent_meets_its_target():
    tokens = {"a": 1_000_000, "b": 50_000, "c": 1_000, None: 0}
    budget = sum(tokens.values())
    e = mixing.find_exponent(tokens, budget)
    assert math.isclose(mixing.most_passes(tokens, mixing.weights(tokens, e), budget), 4.0, rel_tol=1e-6)
    e = mixing.find_exponent(tokens, budget, target_entropy=0.9)
    assert math.isclose(mixing.entropy(mixing.weights(tokens, e)), 0.9, rel_tol=1e-6)
    assert mixing.find_exponent(tokens, budget, target_entropy=9.0) < 1e-9
    assert mixing.find_exponent({"a": 5, "b": 5}, 10) == 0.0
    assert mixing.find_exponent({"a": 5}, 500) == 1.0


def test_mix_fills_the_budget_of_each_source(spark):
    rows = [(i, f"word{i} " * (1 + i % 7), "big" if i % 10 else ("small" if i % 20 else None), i) for i in range(4000)]
    rows += [(5, None, "big", 0), (6, "  ", "small", 0), (7, "same row", "big", 1), (7, "same row", "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, _key int")
    mixed = mixing.mix(docs, budget=20_000, passes=3.0)
    assert mixed.columns == [*docs.columns, "mix_tokens", "mix_pass", "mix_order"]
    out = mixed.collect()
    tokens = collections.Counter()
    for r in rows:
        tokens[r[2]] += len((r[1] or "").split())
    shares = mixing.weights(tokens, mixing.find_exponent(tokens, 20_000, passes=3.0))
    got = collections.Counter()
    for r in out:
        got[r.source] += r.mix_tokens
        assert 0 <= r.mix_order <= 1
    for source, share in shares.items():
        assert 0 <= share * 20_000 - got[source] <= 8
    # Every stretch of the order has about the target weights.
    half = sum(r.mix_tokens for r in out if r.source == "big" and r.mix_order < 0.5)
    assert abs(half / got["big"] - 0.5) < 0.05
    passes = collections.Counter((r.doc_id, r.text, r.mix_pass) for r in out if r.text != "same row")
    assert max(passes.values()) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, source string")
    assert mixing.mix(docs).count() == 0


def test_report_over_documents(spark, sf0001):
    rows = mixing.temperature_mix(spark, sf0001).collect()
    assert rows and max(r.mix_pass for r in rows) < 4
