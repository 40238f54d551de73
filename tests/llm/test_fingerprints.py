"""Fingerprints against a plain version of their rules; all made-up documents."""

import collections
import hashlib
import random

from pyspark.sql import functions as F

from pestgrid.llm import fingerprints as fp


def test_next_document_in_descending_order(spark, monkeypatch):
    monkeypatch.setattr(fp, "GROUP_ROWS", 3)
    rng = random.Random(2)
    ids = rng.sample(range(-50, 10_000), 40) + [10**12]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, None)], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    expected = dict(zip(order, [f"t{i}" for i in order[1:]] + [""])) | {None: f"t{order[0]}"}
    assert {r.doc_id: r.next_text for r in fp.with_next(docs).collect()} == expected
    assert [r.next_text for r in fp.with_next(docs.where("doc_id = 1000000000000")).collect()] == [f"t{10**12}"]
    assert fp.with_next(docs.limit(0)).count() == 0


def test_far_off_ids_leave_the_groups_even(spark, monkeypatch):
    monkeypatch.setattr(fp, "GROUP_ROWS", 50)
    ids = [*range(2000), 10**12, 2**63 - 1, -2**62, None]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    rows = fp.with_next(docs).collect()
    order = sorted((i for i in ids if i is not None), reverse=True) + [None]
    assert {r.doc_id: r.next_text for r in rows} == dict(zip(order, [f"t{i}" for i in order[1:] + order[:1]]))
    sizes = collections.Counter(r.group for r in rows)
    assert max(sizes.values()) <= 100 and len(sizes) <= 2 * len(ids) / 50


def test_count_near_finds_all_within_the_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = base + [b ^ sum(1 << i for i in rng.sample(range(128), k)) for b in base for k in range(6)] + base[:5]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    halves = [(signed(v >> 64), signed(v & (2**64 - 1))) for v in values]
    df = spark.createDataFrame(halves, "hi long, lo long")
    got = {(r.hi, r.lo): r.n_near for r in fp.count_near(df, df).collect()}
    assert got == {h: sum((v ^ w).bit_count() <= 3 for w in values) for h, v in zip(halves, values)}


def test_report_over_documents(spark, sf0001):
    rows = fp.document_fingerprints(spark, sf0001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    by_text = {}
    for r in rows:
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        n = len(text) // 2
        edited = text[:len(text) - n] + after[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert len(r.fingerprint) == 32 and (r.n_near is None) == (r.doc_id % 100 != 0)
    long = [r for r in rows if r.n_chars > 300]
    print(sum(r.near_edited > r.near_next for r in long) / len(long), [(round(r.near_edited, 2), round(r.near_next, 2)) for r in long[:10]])
    assert len(rows) == len(texts) and sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_fingerprint_is_the_weighted_majority(spark):
    text = "alpha beta gamma alpha beta"
    one = spark.createDataFrame([(1, text), (2, "")], "id int, text string").withColumn("own", F.array(fp.terms(F.col("text"))))
    hashes = one.where("id = 1").select(F.explode(F.col("own")[0]).alias("t")).select("t", F.xxhash64("t").alias("h"), F.xxhash64("t", F.lit(1)).alias("g")).collect()
    whole = sum(r.t & 15 for r in hashes)
    majority = lambda x: sum(1 << i for i in range(64) if 2 * sum((r[x] >> i & 1) * (r.t & 15) for r in hashes) > whole)
    got = {r.id: (r.hi % 2**64, r.lo % 2**64) for r in fp.simhash(one, ["id"], "own").collect()}
    assert got == {1: (majority("h"), majority("g")), 2: (0, 0)}
