"""Near repeats, episodes and filled places: against plain loops, and with crowded keys split over tasks."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from oracle import compare
from pestgrid.operators import locations, spread
from pestgrid.plans import locations as location_plans
from pestgrid.plans import spread as plans

START = dt.datetime(2015, 1, 1)


def test_reports_match_sql(spark, sf001, odd_dir):
    for fn, sql in [(plans.near_repeat_findings, plans.NEAR_REPEAT_FINDINGS_SQL), (plans.infestation_episodes, plans.INFESTATION_EPISODES_SQL),
                    (location_plans.fill_missing_locations, location_plans.FILL_MISSING_LOCATIONS_SQL)]:
        for d in (sf001, odd_dir):
            assert compare(fn(spark, d), sql, d) > 0


def test_near_repeats_match_all_pairs_with_a_split_cell(spark):
    rng = random.Random(1)
    places = {f"p{i}": (rng.choice([0.0, 400.0, 999.0, 1000.0, 1400.0, -600.0]), rng.choice([0.0, 1000.0, -800.0])) for i in range(12)}
    rows = [(p, *places[p], START + dt.timedelta(days=rng.randrange(400), hours=rng.choice([0, 0, 5])), "A", 2015)
            for p in ["p0"] * 150 + list(places) * 8]
    rows += [("p1", None, 0.0, START, "A", 2015), ("p1", float("nan"), 0.0, START, None, 2015), (None, 0.0, 0.0, START, "A", 2015)]
    known = [r for r in rows if r[0] and r[1] is not None and r[1] == r[1]]
    near = sum(any(q != p and dt.timedelta(0) < t - s <= dt.timedelta(days=60) and (x - u) ** 2 + (y - v) ** 2 <= 1e6 for q, u, v, s, *_ in known)
               for p, x, y, t, *_ in known)
    findings = spark.createDataFrame(rows, "bbl string, x_coord double, y_coord double, inspection_ts timestamp, borough string, year int")
    for crowd in (None, 7):
        got = spread.near_repeats(findings, crowd=crowd).collect()
        assert [tuple(r) for r in got] == [("A", 2015, len(known), near, near / len(known))]


def test_episodes_match_a_plain_pass(spark):
    rng = random.Random(2)
    result = lambda: rng.choice(["Rat Activity", "Rat Activity", "Passed", None, "Bait applied"])
    rows = [(rng.choice("abc") if i % 40 else None, START + dt.timedelta(days=rng.randrange(3000), hours=rng.choice([0, 1, 2])), result())
            for i in range(160)]
    rows += [("gap", START, "Rat"), ("gap", START + dt.timedelta(days=180), "Rat"), ("gap", START + dt.timedelta(days=360, seconds=1), "Rat"),
             ("gap", START + dt.timedelta(days=360), "ok"), ("clear", START, "ok")]
    want, by = [], defaultdict(list)
    for bbl, ts, res in rows:
        by[bbl].append((ts, res))
    by.pop(None)
    for bbl, visits in by.items():
        found = sorted(t for t, r in visits if r and "Rat" in r)
        groups = []
        for t in found:
            if groups and t - groups[-1][-1] <= dt.timedelta(days=180):
                groups[-1].append(t)
            else:
                groups.append([t])
        for g, after in zip(groups, [x[0] for x in groups[1:]] + [dt.datetime.max], strict=False):
            clear = [t for t, r in visits if r and "Rat" not in r and g[-1] < t < after]
            want.append((bbl, g[0], g[-1], len(g), min(clear, default=None)))
    got = spread.episodes(spark.createDataFrame(rows, "bbl string, inspection_ts timestamp, result string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_places_come_from_the_most_frequent_with_ties_and_a_split_property(spark):
    nan = float("nan")
    rows = [(1, "a", 1.0, 2.0, "X"), (2, "a", 1.0, 2.0, "Y"), (3, "a", 0.5, 9.0, "Y"), (4, "a", 0.5, 3.0, None), (5, "a", 0.0, 5.0, "X"),
            (6, "b", None, 1.0, None), (7, None, None, None, None), (8, "c", 4.0, 4.0, None), (9, "a", nan, 1.0, None), (10, "b", 3.0, 3.0, "x"),
            (11, "b", 2.0, 8.0, None)] + [(i, "a", None, None, None) for i in range(100, 130)]
    df = spark.createDataFrame(rows, "id int, bbl string, latitude double, longitude double, borough string")
    for crowd in (None, 5):
        got = {r[0]: tuple(r)[2:] for r in locations.fill_locations(df, crowd).collect()}
        assert len(got) == len(rows) and got[5] == (1.0, 2.0, "X", True, False) and got[9] == got[100] == (1.0, 2.0, "X", True, True)
        assert got[6] == (2.0, 8.0, "x", True, True) and got[7] == (None, None, None, False, False) and got[8] == (4.0, 4.0, None, False, False)
        assert got[4] == (0.5, 3.0, "X", False, True)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "bbl string, x_coord double, y_coord double, inspection_ts timestamp, borough string, year int, "
                                     "result string, latitude double, longitude double")
    assert spread.near_repeats(none).count() == spread.episodes(none).count() == locations.fill_locations(none).count() == 0
