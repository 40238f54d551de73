"""Vector codes against comparing every part with every entry, in plain Python numbers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from pestgrid.llm import vector_codes


def brute(rows, parts=4, entries=256, rounds=4):
    """Lloyd's rounds over (id, vector, label) rows: code and error by id, error by label, codebook digest."""
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v], l) for i, v, l in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    points = [np.array([v[p * width:(p + 1) * width] for _, v, _ in kept], dtype=object) for p in range(parts)]
    books = [x[:entries].copy() for x in points]
    assign = lambda p: [min(range(len(books[p])), key=lambda e: (((x - books[p][e]) ** 2).sum(), e)) for x in points[p]]
    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for x, e in zip(points[p], assign(p), strict=True):
                own[e].append(x)
            for e, xs in own.items():
                books[p][e] = sum(xs) // len(xs)
    codes = [assign(p) for p in range(parts)]
    error = [sum(((points[p][i] - books[p][codes[p][i]]) ** 2).sum() for p in range(parts)) for i in range(len(kept))]
    by_label = defaultdict(int)
    for (_, _, l), e in zip(kept, error, strict=True):
        by_label[l] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return sorted((k[0], "".join(f"{codes[p][i]:02x}" for p in range(parts)), error[i], by_label[k[2]], digest) for i, k in enumerate(kept))


@pytest.mark.parametrize("spread,size", [(4, 700), (0.01, 300), (1, 40)], ids=["ties", "dense", "few"])
def test_codes_match_brute_force(spark, tmp_path, spread, size):
    rng = np.random.default_rng(5)
    # Coarse values make many ties; every fifth vector is a copy of one of a few.
    value = lambda: (rng.integers(-3, 4, 8) * spread / 4).tolist()
    copied = [value() for _ in range(3)]
    rows = [(i * 3 - 50, copied[i % 3] if i % 5 == 0 else value(), None if i % 7 == 0 else i % 3) for i in range(size)]
    rows += [(-900, None, 1), (-901, [None] + [0.5] * 7, 1), (-902, [float("nan")] + [0.0] * 7, 2), (-903, [float("inf")] * 8, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes.vector_codes(spark, str(tmp_path)).collect())) == brute(rows)


def test_trees_give_the_nearest_entry_at_any_size():
    rng = np.random.default_rng(6)
    for n, k, reach in [(1, 1, 5), (2000, 256, 400), (3000, 200, 3), (5000, 3, 50), (600, 256, 1 << 28)]:
        points = rng.integers(-reach, reach, (n, 3))
        points[: n // 2] = points[0]
        points = points[vector_codes.halved(points, vector_codes.LEAF)]
        entries = rng.integers(-reach, reach, (k, 3))
        code, sums, counts = vector_codes.nearest(points, entries)
        want = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert (code == want).all() and (counts == np.bincount(want, minlength=k)).all()
        assert all((sums[e] == points[want == e].sum(axis=0)).all() for e in range(k))


def test_empty_and_unequal_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string, code int"
    none, books = vector_codes.compress(spark.createDataFrame([(1, None, "a", 2)], schema))
    assert none.count() == 0 and books == [] and none.columns == ["vec_id", "label", "code", "error"]
    codes, _ = vector_codes.compress(spark.createDataFrame([(1, [1.0] * 4, "a", 2), (1, [1.0] * 4, None, 2)], schema))
    assert [(r.vec_id, r.code, r.error) for r in codes.collect()] == [(1, "00000000", 0)] * 2
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 6, "a", 2)], schema))
