"""Near-duplicate classes against all pairs; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pestgrid.llm import hashing
from pestgrid.llm import near_duplicates as nd


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    return (a & b).total() / max(1, (a | b).total())


def agreement(pair):
    row, shingles, counts = nd.bags(next(hashing.split(pa.array(pair))))
    one, other = nd.signatures(row, shingles, counts, 2)
    return (one == other).mean()


def test_signatures_estimate_weighted_jaccard():
    rng = random.Random(1)
    errors = []
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(300)]
        other = [w if rng.random() < 0.97 else "x" for w in words]
        pair = [" ".join(words), " ".join(other + other[:rng.randrange(80)])]
        errors.append(agreement(pair) - similarity(*map(bag, pair)))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07
    many = [" ".join(["a b c d e"] * k) for k in (64, 100)]  # high counts of few shingles
    assert abs(agreement(many) - similarity(*map(bag, many))) < 0.2


def test_classes_match_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.randrange(1, 7)):
            texts.append(" ".join(w if rng.random() < 0.99 else "edit" for w in words))
    texts += [None, None, "", " ", texts[0], "long " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _class string")
    got = {r.doc_id: r.class_id for r in nd.classify(docs).collect()}
    parent = list(range(len(texts)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    bags = list(map(bag, texts))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or bags[i] and similarity(bags[i], bags[j]) >= 0.8:
                parent[find(i)] = find(j)
    assert len(got) == len(texts)
    assert {(find(i), got[i]) for i in got} .__len__() == len({find(i) for i in got}) == len(set(got.values()))
    kept = nd.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))


def test_copies_join_through_their_original(spark):
    rng = random.Random(4)
    texts = []
    for name in "abc":
        original = [f"{name}{i}" for i in range(300)]
        texts.append(" ".join(original))
        for i in range(300):  # each edited in places of its own: like the original, unlike most other copies
            edited = set(rng.sample(range(2, 298), 6))
            texts.append(" ".join(f"{name}{i}edit{j}" if j in edited else w for j, w in enumerate(original)))
    bags = list(map(bag, texts))
    near = [[i for i in range(k, k + 301) if similarity(bags[k], bags[i]) >= 0.8] for k in (0, 301, 602)]
    assert all(len(x) > 250 for x in near) and np.mean([similarity(bags[1], bags[i]) >= 0.8 for i in range(2, 301)]) < 0.1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in nd.classify(docs).collect()}
    assert [len({got[i] for i in x}) for x in near] == [1, 1, 1] and len({got[k] for k in (0, 301, 602)}) == 3


def test_rarest_groups_find_all_links(spark):
    rng = random.Random(5)
    texts = []
    for name in "abcd":  # chains: each text is like the one before it only
        words = [f"{name}{i}" for i in range(100)]
        for i in range(60):
            texts.append(" ".join(words))
            at = rng.randrange(90)
            words[at:at + 5] = [f"{name}{i}new{j}" for j in range(rng.choice([4, 5, 6]))]
    bags = list(map(bag, texts))
    parent = list(range(len(texts)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8:
                parent[find(i)] = find(j)
    rows = spark.createDataFrame([(b"%03d" % i, t) for i, t in enumerate(texts)], "text_id binary, text string")
    none = spark.createDataFrame([], "a binary, b binary")
    got = {int(r.text_id): r["class"] for r in nd._join_classes(none, rows).collect()}
    classes = {}
    for i in range(len(texts)):
        classes.setdefault(find(i), set()).add(got.get(i, i))
    assert all(len(x) == 1 for x in classes.values()) and len(set.union(*classes.values())) == len(classes)


def test_empty_table(spark):
    assert nd.classify(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_document_alone_in_its_class_is_not_moved(spark):
    """Made-up texts that share no word, ten in each partition."""
    documents = spark.range(0, 40, 1, 4).selectExpr(
        "id as doc_id", "array_join(transform(sequence(1, 30), k -> sha2(string(id * 100 + k), 256)), ' ') as text")
    kept = nd.keep_one_each(documents).select("doc_id", F.spark_partition_id().alias("partition")).collect()
    assert sorted((r.doc_id, r.partition) for r in kept) == [(i, i // 10) for i in range(40)]


def test_sifted_texts_are_all_there_once(spark):
    """Made-up texts; null and empty ones have the same digest."""
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", *"abcdefgh"])], "bucket long, text string")
    ids = rows.where("text in ('', 'c', 'h')").select(F.unhex(F.md5("text")).alias("text_id"))
    inside, outside = ([r.bucket for r in nd.sifted(rows, ids, side).collect()] for side in (True, False))
    assert (sorted(inside), sorted(outside)) == ([0, 1, 4, 9], [2, 3, 5, 6, 7, 8])
