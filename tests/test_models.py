"""Clustering, classifier and forecast checked against their defining properties."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pestgrid.operators import clustering as C
from pestgrid.operators import geo as G
from pestgrid.operators.analytics import rat_flag
from pestgrid.plans import maps, models
from pestgrid.plans.curate import curated_inspections
from pestgrid.plans.reports import usable_points


def test_kmeans_is_a_fixed_point(spark, sf001):
    res = models.kmeans_hotspot_clusters(spark, sf001, k=20).orderBy("cluster_id").collect()
    pts = np.array([(r.latitude, r.longitude) for r in usable_points(spark, sf001).collect()])
    centers = np.array([(r.center_lat, r.center_lon) for r in res])
    assert len(res) == 20 and [r.cluster_id for r in res] == list(range(20))
    assert [tuple(c) for c in centers] == sorted(tuple(c) for c in centers)
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    owner = d.argmin(axis=1)
    for i in range(20):
        mine = pts[owner == i]
        assert len(mine) == res[i].points > 0
        assert np.abs(mine.mean(axis=0) - centers[i]).max() < 1e-6
    assert sum(r.points for r in res) == len(pts)


def test_kmeans_with_fewer_points_than_k(spark):
    rows = [(40.0, -73.0, "Rat Activity"), (40.0, -73.0, None), (40.5, -73.5, "Passed")]
    df = spark.createDataFrame(rows, "latitude double, longitude double, result string")
    res = C.kmeans_clusters(spark, df, rat_flag(), k=5).orderBy("cluster_id").collect()
    assert [(r.center_lat, r.center_lon, r.points, r.rat_signs) for r in res] == [
        (40.0, -73.0, 2, 1), (40.5, -73.5, 1, 0)]


def _components(cells):
    """Brute-force 8-neighbour components: cell -> anchor (smallest cell)."""
    cells = set(cells)
    anchor = {}
    for c in sorted(cells):
        if c in anchor:
            continue
        stack, comp = [c], []
        anchor[c] = None
        while stack:
            i, j = stack.pop()
            comp.append((i, j))
            for di in (-1, 0, 1):
                for dj in (-1, 0, 1):
                    n = (i + di, j + dj)
                    if n in cells and n not in anchor:
                        anchor[n] = None
                        stack.append(n)
        a = min(comp)
        for x in comp:
            anchor[x] = (a, len(comp))
    return anchor


def test_connected_regions_against_brute_force(spark):
    # Made-up cells: an L shape, a diagonal chain, a lone cell and a ring with a hole.
    cells = [(0, 0), (0, 1), (1, 0), (5, 5), (6, 6), (7, 7), (20, 20),
             (30, 30), (30, 31), (30, 32), (31, 30), (31, 32), (32, 30), (32, 31), (32, 32)]
    df = spark.createDataFrame(cells, "i long, j long")
    got = {(r.i, r.j): (r.label.i, r.label.j) for r in G.connected_cells(spark, df).collect()}
    want = {c: a for c, (a, _) in _components(cells).items()}
    assert got == want


def test_hot_cell_regions(spark, sf001):
    pts = usable_points(spark, sf001)
    res = maps.hot_cell_regions(spark, sf001, min_rat=3).collect()
    counts = {}
    for r in pts.where(rat_flag()).select("latitude", "longitude").collect():
        k = (int(np.rint(r.latitude * 1000)), int(np.rint(r.longitude * 1000)))
        counts[k] = counts.get(k, 0) + 1
    hot = {k: v for k, v in counts.items() if v >= 3}
    comp = _components(hot)
    assert len(res) == len(hot)
    for r in res:
        k = (int(round(r.lat_rounded * 1000)), int(round(r.lon_rounded * 1000)))
        (ai, aj), size = comp[k]
        assert r.rat_signs == hot[k] and r.region_cells == size
        assert (r.region_lat, r.region_lon) == (ai / 1000, aj / 1000)


def test_density_clusters_cover_every_point(spark, sf001):
    res = models.density_hotspot_clusters(spark, sf001, min_points=5).collect()
    rats = usable_points(spark, sf001).where(rat_flag()).count()
    assert sum(r.points for r in res) == rats
    ids = sorted(r.cluster_id for r in res if r.cluster_id is not None)
    assert ids == list(range(len(ids)))
    assert all(r.dense_cells >= 1 for r in res if r.cluster_id is not None)


def test_classifier_beats_constant_rate(spark, sf001):
    scored = models.rat_activity_classifier(spark, sf001)
    cur = curated_inspections(spark, sf001).withColumn("y", rat_flag().cast("int"))
    p0 = cur.where("year <= 2022").agg(F.avg("y")).first()[0]
    test = cur.where("year BETWEEN 2023 AND 2025")
    j = scored.join(test.select("job_id", "y"), "job_id")
    assert scored.count() == test.count() == j.count()
    eps = 1e-15
    p = F.least(F.greatest("probability", F.lit(eps)), F.lit(1 - eps))
    ll = j.agg(F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p)))).first()[0]
    base = j.agg(F.avg(-(F.col("y") * math.log(p0) + (1 - F.col("y")) * math.log(1 - p0)))).first()[0]
    assert ll <= 0.98 * base
    assert scored.where("probability < 0 OR probability > 1").count() == 0


def test_forecast_covers_next_twelve_months(spark, sf001):
    fc = models.monthly_inspection_forecast(spark, sf001).collect()
    boroughs = {r.borough for r in fc}
    assert len(fc) == 12 * len(boroughs)
    assert all(r.inspections_forecast >= 0 and r.rat_signs_forecast >= 0 for r in fc)
    last = curated_inspections(spark, sf001).where("year BETWEEN 2009 AND 2025 AND borough IS NOT NULL") \
        .agg(F.max(F.col("year") * 12 + F.col("month") - 1)).first()[0]
    months = sorted({r.year * 12 + r.month - 1 for r in fc})
    assert months == list(range(last + 1, last + 13))


def test_connected_regions_long_snake(spark):
    # Made-up cells: a serpentine region 12 rows x 10 columns with walls, whose
    # smallest cell is at the far end of the path, and a separate diagonal chain.
    snake = []
    for r in range(0, 24, 2):
        snake += [(r, c) for c in range(10)]
        snake.append((r + 1, 9 if (r // 2) % 2 == 0 else 0))
    chain = [(100 + k, 100 + k) for k in range(30)]
    cells = snake + chain
    df = spark.createDataFrame(cells, "i long, j long")
    got = {(r.i, r.j): (r.label.i, r.label.j) for r in G.connected_cells(spark, df).collect()}
    want = {c: a for c, (a, _) in _components(cells).items()}
    assert got == want


def test_density_clusters_against_brute_force(spark, sf001):
    rats = usable_points(spark, sf001).where(rat_flag()).select("latitude", "longitude").collect()
    counts = {}
    for r in rats:
        k = (int(np.rint(r.latitude * 1000)), int(np.rint(r.longitude * 1000)))
        counts[k] = counts.get(k, 0) + 1
    dense = {k for k, v in counts.items() if v >= 5}
    comp = _components(dense)
    cluster_of = {k: comp[k][0] for k in dense}
    for k in counts:
        if k not in dense:
            near = [comp[(k[0] + a, k[1] + b)][0] for a in (-1, 0, 1) for b in (-1, 0, 1)
                    if (k[0] + a, k[1] + b) in dense]
            if near:
                cluster_of[k] = min(near)
    anchors = sorted(set(cluster_of.values()))
    want_points = {a: 0 for a in anchors}
    for k, a in cluster_of.items():
        want_points[a] += counts[k]
    noise = sum(v for k, v in counts.items() if k not in cluster_of)
    res = models.density_hotspot_clusters(spark, sf001, min_points=5).collect()
    got = {(round(r.anchor_lat * 1000), round(r.anchor_lon * 1000)): r.points
           for r in res if r.cluster_id is not None}
    assert got == want_points
    assert [r.points for r in res if r.cluster_id is None] == ([noise] if noise else [])
    ids = {r.cluster_id: (round(r.anchor_lat * 1000), round(r.anchor_lon * 1000)) for r in res if r.cluster_id is not None}
    assert [ids[i] for i in sorted(ids)] == anchors


def test_forecast_beats_seasonal_naive_on_held_out_months(spark, sf001):
    monthly = {(r.borough, r.year, r.month): r.inspections
               for r in models.monthly_counts_by_borough(spark, sf001).collect()}
    last = max(y * 12 + m - 1 for _, y, m in monthly)
    model_err = naive_err = 0.0
    for back in (12, 24):
        cut = last - back
        fc = models.monthly_inspection_forecast(spark, sf001, 12, (cut // 12, cut % 12 + 1)).collect()
        assert len(fc) == 12 * len({r.borough for r in fc})
        for r in fc:
            actual = monthly.get((r.borough, r.year, r.month), 0)
            model_err += abs(r.inspections_forecast - actual)
            naive_err += abs(monthly.get((r.borough, r.year - 1, r.month), 0) - actual)
    assert model_err < naive_err


def test_region_labels_start_from_a_plain_scan(spark):
    # Made-up cells: one long winding region. However many rounds it takes, later steps plan over stored labels.
    cells = [(i, j) for i in range(0, 60, 2) for j in range(20)] + [(i, 19 if i % 4 == 1 else 0) for i in range(1, 59, 2)]
    labels = G.connected_cells(spark, spark.createDataFrame(cells, "i long, j long"))
    assert {tuple(r.label) for r in labels.collect()} == {(0, 0)}
    assert len(labels._jdf.queryExecution().toString()) < 5_000
