"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from oracle import duck
from pestgrid.plans import maps
from pestgrid.plans.curated_sql import with_curated


def test_distinct_properties_within_five_percent(spark, sf001):
    got = {(r.borough, r.year): (r.inspections, r.properties)
           for r in maps.approx_distinct_properties(spark, sf001).collect()}
    exact = duck(sf001).execute(with_curated("""
        SELECT borough, year, count(*), count(DISTINCT bbl) FROM curated
        WHERE borough IS NOT NULL AND year BETWEEN 2009 AND 2025 GROUP BY ALL""")).fetchall()
    assert len(got) == len(exact)
    for b, y, n, d in exact:
        rows, est = got[(b, y)]
        assert rows == n
        assert est == d if d < 100 else abs(est - d) <= 0.05 * d


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.borough: r for r in maps.approx_lag_quantiles(spark, sf001).collect()}
    lags = duck(sf001).execute(with_curated("""
        SELECT borough, (epoch_us(approved_ts) - epoch_us(inspection_ts)) / 86400e6 FROM curated
        WHERE approved_ts IS NOT NULL AND borough IS NOT NULL""")).fetchall()
    groups = defaultdict(list)
    for b, v in lags:
        groups[b].append(v)
    assert set(got) == set(groups)
    for b, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[b].rows == n
        for q, value in ((0.5, got[b].p50_lag_days), (0.9, got[b].p90_lag_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, value, rel_tol=0, abs_tol=1e-9)]
            assert ranks, (b, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_map_point_sample_is_a_repeatable_bernoulli_subset(spark, sf001):
    from pestgrid.plans.reports import usable_points
    pts = {(r.job_id, r.latitude, r.longitude, r.year)
           for r in usable_points(spark, sf001).select("job_id", "latitude", "longitude", "year").collect()}
    s1 = [tuple(r) for r in maps.map_point_sample(spark, sf001).collect()]
    s2 = [tuple(r) for r in maps.map_point_sample(spark, sf001).collect()]
    assert sorted(s1) == sorted(s2) and set(s1) <= pts and len(set(s1)) == len(s1)
    n, p = len(pts), 0.01
    assert abs(len(s1) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    per_year = defaultdict(int)
    for _, _, _, y in pts:
        per_year[y] += 1
    got_year = defaultdict(int)
    for _, _, _, y in s1:
        got_year[y] += 1
    for y, m in per_year.items():
        assert abs(got_year[y] - m * p) <= 4 * math.sqrt(m * p * (1 - p)) + 1
