"""Secret spans against Python's own matcher; every credential here is made up for the tests."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from pestgrid.llm import secrets, spans

ASSIGN = re.compile(r"""(?:[Pp][Aa]ssword|PASSWORD|passwd|secret|Secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in sorted(out)]


FLAT = [0.0] * len(secrets.SYMBOLS) ** 2


def test_pattern_spans_match_python(spark):
    rng = random.Random(3)
    parts = ["é𝄞 ", "password", "=", ": ", "'", "\n", "secret", "api_key", "token", "AKIA", "ABCDEF12", "0123456789abcdef", "Passwd", "x", "hunter22", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 12, 40]))) for _ in range(300)]
    texts += [None, "", "secret: api_key: longvalue123", "a" * 100_000, "password=abcdefgh"]
    texts = [t and t.replace("Passwd", "passwd") for t in texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = secrets.scan(docs, FLAT).select("doc_id", F.expr(spans.listed("pattern_spans")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: ",".join(brute(t)) for i, t in enumerate(texts)}


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(4)
    syllables = ["get", "set", "user", "name", "value", "count", "index", "_", "buffer", "handler", "Request"]
    identifier = lambda: "".join(rng.choice(syllables) for _ in range(6))
    noise = lambda n=28: "".join(rng.choice(secrets.SYMBOLS[:62]) for _ in range(n))
    samples = [(identifier(), False) for _ in range(400)] + [(noise(), True) for _ in range(100)] + [(None, True), ("", False), ("a", None)]
    model = secrets.train(spark.createDataFrame(samples, "token string, is_random boolean"))
    held_out = [(identifier(), 0) for _ in range(100)] + [(noise(), 1) for _ in range(100)]
    scored = spark.createDataFrame(held_out, "token string, y int").select("y", F.expr(secrets.randomness("token", model)).alias("s")).collect()
    assert sum((r.s >= secrets.RANDOM_FROM) == bool(r.y) for r in scored) >= 196


def test_random_tokens_are_added_and_redacted(spark):
    samples = spark.createDataFrame([("ordinaryidentifier_names", False)] * 20, "token string, is_random boolean")
    model = secrets.train(samples)
    text = "see Zq8Xw2Lk9Vb4Tn7Rm1Pc5 and password=abcdef0123456789abcdef0123456789ab end"
    docs = spark.createDataFrame([(1, text, "s"), (1, None, "s"), (2, "plain words", None)], "doc_id int, text string, pattern string")
    rows = secrets.scan(docs, model).select(F.expr(spans.listed("secret_spans"))).collect()
    assert rows[0][0] == "random:4:25,assign:30:73,hex:39:73" and rows[1][0] == rows[2][0] == ""
    assert [r.text for r in secrets.redact(docs, model).collect()] == ["see [SECRET] and [SECRET] end", None, "plain words"]
    assert secrets.scan(docs.limit(0), model).count() == 0


def test_own_columns_stay_and_long_texts_take_linear_time(spark):
    text = "Zq8Xw2Lk9Vb4Tn7Rm1Pc5 secret=abcdefgh1 "
    docs = lambda n: spark.createDataFrame([(text * n, "mine"), ("a" * 40 * n, None), ("token" + " " * 40 * n, None)],
                                           "text string, secret_spans string").repartition(3)
    redacted = secrets.redact(docs(2), FLAT)
    assert redacted.columns == ["text", "secret_spans"] and {r.secret_spans for r in redacted.collect()} == {"mine", None}

    def seconds(n):
        start = time.time()
        assert secrets.scan(docs(n), FLAT).agg(F.sum(F.size("secret_spans"))).first()[0] == n + 1  # the long run is a hex string
        secrets.redact(docs(n), FLAT).agg(F.sum(F.length("text"))).collect()
        return time.time() - start

    seconds(10)
    assert seconds(50_000) < 3 * seconds(25_000) < 90


def test_report_over_documents(spark, sf001):
    rows = secrets.secret_spans(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        want = brute(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(want) and set(want) <= set(r.spans.split(",")) | {""}
    added = sum(r.spans.count("random") for r in rows)
    assert added <= len(rows) // 100
