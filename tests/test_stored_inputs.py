"""The master history against a plain replay; summaries, trends and seasons from stored data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pestgrid.operators import facets, geo
from pestgrid.plans import catalog, dashboard, history
from pestgrid.plans.curate import curated_frame_of, curated_inspections, write_curated
from pestgrid.schema import CURATED_NAMES, RAW_NAMES, RAW_SCHEMA
from pestgrid.session import unique_name
from pestgrid.sources.files import register_external_table, scan_parquet

FEED = ("change_id long, arrived_at timestamp, op string, job_ticket_or_work_order_id string, job_id string, inspection_type string, bbl string, "
        "borough string, zip_code int, latitude double, longitude double, inspection_date string, result string, approved_date string")


def _raw(spark, rows):
    """Raw records of (ticket, time text, job id, street)."""
    place = {"job_ticket_or_work_order_id": 0, "inspection_date": 1, "job_id": 2, "street_name": 3}
    return spark.createDataFrame([tuple(r[place[n]] if n in place else "Queens" if n == "borough" else None for n in RAW_NAMES) for r in rows], RAW_SCHEMA)


def test_history_matches_a_plain_replay_and_survives_a_stopped_run(spark, scratch_dir):
    rng = random.Random(4)
    time = lambda d: f"01/{d:02d}/2020 09:00:00 AM"
    pick = lambda n: [(rng.choice(["T1", "T2", None]), time(rng.randrange(1, 9)), rng.choice(["J3", "J1", "J2", None]), f"street {i}") for i in range(n)]
    tables = {"new": pick(12), "old": pick(12)}
    changes = [(i, dt.datetime(2025, 1, rng.randrange(1, 5)), rng.choice(["upsert", "upsert", "delete"]), rng.choice(["T1", "T2", None]), f"F{i}", None, None,
                rng.choice(["Bronx", ""]), i, None, None, rng.choice([time(rng.randrange(1, 10)), "junk"]), "Rat", None) for i in range(40)]
    state, order = {}, {}
    for rank, rows in enumerate(tables.values()):
        for ticket, text, job, street in rows:
            best = (job is None, job or "", rank)
            if (ticket, text) not in state or best < order[ticket, text]:
                state[ticket, text], order[ticket, text] = (job, street, "Queens", list(tables)[rank]), best
    for c in sorted(changes, key=lambda c: (c[1], c[0])):
        key = (c[3], c[11])
        if c[11] == "junk":
            continue
        if c[2] == "delete":
            state.pop(key, None)
        else:
            state[key] = (c[4], state[key][1] if key in state else None, c[7] or None, "inspection_feed")
    curated = {name: curated_frame_of(_raw(spark, rows)) for name, rows in tables.items()}
    feed = spark.createDataFrame(changes + changes[:9], FEED)
    out = f"{scratch_dir}/history"
    # What a stopped run leaves: a partition of other rows and an unfinished commit.
    spark.range(3).write.parquet(f"{out}/year=1999/borough=Gone")
    spark.range(3).write.parquet(f"{out}/_temporary/0")
    for _ in range(2):
        report = history.write_history(spark, curated, feed, out)
        rows = scan_parquet(spark, out, history.HISTORY_SCHEMA).collect()
        assert {(r.job_ticket_or_work_order_id, r.inspection_date): (r.job_id, r.street_name, r.borough, r.source) for r in rows} == state
        assert len(rows) == len(state) == sum(report.values()) and {r.year for r in rows} == {2020}


def test_summary_answers_selections_as_the_stored_rows_do(spark, sf0001, scratch_dir):
    curated, _ = write_curated(spark, sf0001)
    dashboard.write_summary(spark, curated, f"{scratch_dir}/summary")
    summary, pop = scan_parquet(spark, f"{scratch_dir}/summary"), dashboard.stored_population(spark, curated)
    year = pop.groupBy("year").count().orderBy(F.desc("count")).first().year
    for boroughs, results in [(None, None), (["Brooklyn", "Queens"], None), (["Bronx"], ["Passed", "Rat Activity"]), ([], None)]:
        figures = dashboard.selection_figures(pop, year, boroughs, results)
        months = {r.key: r.n for r in figures.where("section = 'month'").collect()}
        answered = {str(r.month): r.rows for r in facets.selected_months(summary, year, boroughs, results).collect()}
        assert answered == months and sum(answered.values()) == figures.where("section = 'total'").first().n
    plan = pop.where(F.col("year") == year)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_empty_selections(spark):
    pop = spark.createDataFrame([(2010, "A", "x"), (2011, "B", "x"), (2011, "A", "y"), (2011, None, "z"), (2010, "B", None)], "year int, borough string, result string")
    empty = facets.empty_combinations(pop).cache()
    assert {tuple(r) for r in empty.collect()} == {(y, b, r) for y in (2010, 2011) for b in "AB" for r in "xyz"} - {(2010, "A", "x"), (2011, "B", "x"), (2011, "A", "y")}
    assert facets.all_empty(empty, 2010, ["B"], ["x", "y"]) and facets.all_empty(empty, 2010, [], ["x"]) and not facets.all_empty(empty, 2010, ["A", "B"], ["x"])
    assert facets.empty_combinations(pop.limit(0)).count() == 0


def test_trend_is_the_least_squares_slope_with_absent_years_as_zero(spark):
    years = [2009, 2009, 2012, 2020, 2025, 2025, 2025]
    points = spark.createDataFrame([(1.0004, -0.0001, y) for y in years] + [(2.0, 2.0, 2017), (None, 1.0, 2017), (3.0, 3.0, 1999)], "latitude double, longitude double, year int")
    got = {r.lat_rounded: tuple(r)[1:] for r in geo.yearly_trends(points).collect()}
    xs = range(2009, 2026)
    mean = len(years) / 17
    slope = sum((x - 2017) * (years.count(x) - mean) for x in xs) / sum((x - 2017) ** 2 for x in xs)
    assert got == {1.0: (0.0, 7, 2009, 2025, round(slope, 4)), 2.0: (2.0, 1, 2017, 2017, 0.0)}


def test_reports_on_an_existing_table(spark, sf0001):
    path, _ = write_curated(spark, sf0001)
    name = register_external_table(spark, unique_name("stored"), path)
    tables = {t.name for t in spark.catalog.listTables()}
    season = catalog.table_seasonality(spark, name).collect()
    rows = curated_inspections(spark, sf0001).select(*CURATED_NAMES).where("year between 2009 and 2025 and borough is not null")
    assert sum(r.inspections for r in season) == rows.count() and {r.month for r in season} == set(range(1, 13))
    for borough in {r.borough for r in season}:
        assert abs(sum(r.inspection_index for r in season if r.borough == borough) - 12) < 1e-9
    assert catalog.table_trends(spark, name).count() > 0 and catalog.table_hotspots(spark, name).count() > 0
    assert {t.name for t in spark.catalog.listTables()} == tables
