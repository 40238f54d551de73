"""Contamination checks against a brute-force version; all texts are made up for the tests."""

import hashlib
import random
import re
import time

from pestgrid.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        g = words(item)
        n = min(len(g), window)
        grams = {tuple(g[i:i + n]) for i in range(len(g) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i:i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(5)
    vocabulary = ["Ab", "b1", "É", "é", "zz", "of-it"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(rng.choice([0, 2, 3, 9]))) for i in range(12)] + [(99, None), (3, "b1 b1 b1 zz")]
    texts = [sentence(rng.choice([0, 1, 5, 60])) for _ in range(60)] + [None, "", "!!", "x " * 5000]
    docs = spark.createDataFrame([(i % 50, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated)
                 for r in dc.find_contamination(docs, bench, ["doc_id"], window=4).collect())
    assert got == sorted((i % 50, *brute(t, items, 4)) for i, t in enumerate(texts))


def test_join_path_gives_the_same_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x y"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "b c d")], "item_id long, text string")
    run = lambda: sorted(map(str, dc.find_contamination(docs, bench, ["doc_id"], window=3).collect()))
    first = run()
    monkeypatch.setattr(dc, "BROADCAST_WINDOWS", 0)
    assert run() == first


def test_empty_tables_and_dropping(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "en"), (2, "x y", None), (2, None, None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in dc.find_contamination(docs, none, ["doc_id"]).collect()] == [0, 0, 0]
    assert dc.find_contamination(docs.limit(0), none, ["doc_id"]).count() == 0
    bench = spark.createDataFrame([(7, "B, c!")], "item_id long, text string")
    assert sorted(r.doc_id for r in dc.drop_contaminated(docs, bench).collect()) == [2, 2]


def test_long_texts_take_linear_time_and_own_columns_stay(spark):
    bench = spark.createDataFrame([(7, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13")], "item_id long, text string")

    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(n)))], "text_digest int, text string")
        start = time.time()
        assert dc.find_contamination(docs, bench, ["text_digest"]).first().n_hit == 13
        assert dc.drop_contaminated(docs, bench).columns == ["text_digest", "text"] and dc.drop_contaminated(docs, bench).count() == 1
        return time.time() - start

    seconds(1000)
    assert seconds(400_000) < 3 * seconds(200_000) < 60


def test_report_over_documents(spark, sf0001):
    rows = dc.benchmark_contamination(spark, sf0001).collect()
    bench = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in random.Random(1).sample(rows, 25) + [r for r in rows if r.n_hit][:10]:
        n, hit, items, dirty = brute(texts[r.doc_id], bench, 13)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(items), digest, dirty)
