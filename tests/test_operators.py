"""Operators on small rows built here, odd rows included: null keys, NaN,
copies, empty inputs and ties."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from pestgrid.operators import analytics as A
from pestgrid.operators import approx as AP
from pestgrid.operators import facets as FA
from pestgrid.operators import geo as G
from pestgrid.operators import profiling as P
from pestgrid.operators.cleaning import as_read_back, choose_date_format, curate_frame, dedup_by_key
from pestgrid.schema import RAW_SCHEMA


def _raw(spark, rows):
    """Raw records from (ticket, job_id, date text, borough, result) tuples."""
    full = []
    for t, j, d, b, r in rows:
        rec = {n: None for n in RAW_SCHEMA.fieldNames()}
        rec.update(job_ticket_or_work_order_id=t, job_id=j, inspection_date=d, borough=b, result=r)
        full.append(tuple(rec[n] for n in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_curation_keeps_lowest_job_id_and_treats_null_tickets_as_equal(spark):
    rows = [
        ("PT1", "J3", "01/02/2020 01:00:00 PM", "Bronx", "Rat Activity"),
        ("PT1", "J2", "01/02/2020 01:00:00 PM", "Bronx", "Passed"),
        ("PT1", "J2", "01/02/2020 01:00:00 PM", "Bronx", "Passed"),      # exact copy
        ("PT1 ", "J9", "01/02/2020 01:00:00 PM", "Bronx", None),         # trailing space: another ticket
        (None, "J5", "03/04/2021 09:15:00 AM", "", "Rat Activity"),
        (None, "J4", "03/04/2021 09:15:00 AM", "", None),
        ("PT2", "J7", "unknown", "Queens", None),                        # unparsed: dropped
    ]
    out = as_read_back(curate_frame(_raw(spark, rows))).orderBy("job_id").collect()
    assert [(r.job_ticket_or_work_order_id, r.job_id, r.borough, r.year, r.month) for r in out] == [
        ("PT1", "J2", "Bronx", 2020, 1), (None, "J4", None, 2021, 3), ("PT1 ", "J9", "Bronx", 2020, 1)]
    assert out[0].inspection_ts == dt.datetime(2020, 1, 2, 13, 0)


def test_format_rule_is_strictly_above_eighty_percent(spark):
    def rows(n_bad, n_good):
        return ([(f"T{i}", f"J{i}", "05/06/2019", None, None) for i in range(n_bad)]
                + [(f"G{i}", f"K{i}", "05/06/2019 10:00:00 AM", None, None) for i in range(n_good)])
    assert choose_date_format(_raw(spark, rows(8, 2))) == "12-hour"      # exactly 80%
    assert choose_date_format(_raw(spark, rows(9, 1))) == "date-only"
    assert choose_date_format(_raw(spark, [])) == "12-hour"
    out = curate_frame(_raw(spark, rows(9, 1))).collect()
    assert len(out) == 9 and all(r.inspection_ts == dt.datetime(2019, 5, 6) for r in out)


def test_dedup_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(k % 7, f"J{(k * 37) % 101:03d}") for k in range(500)], "k int, job_id string")
    a = {tuple(r) for r in dedup_by_key(df, ["k"]).collect()}
    b = {tuple(r) for r in dedup_by_key(df.repartition(13), ["k"]).collect()}
    assert a == b and len(a) == 7
    assert all(j == min(x.job_id for x in df.collect() if x.k == k) for k, j in a)


def test_zero_filled_trend_has_every_month_and_handles_empty(spark):
    df = spark.createDataFrame([(2019, 11, "Rat"), (2020, 2, None), (2020, 2, "Rat Activity")],
                               "year int, month int, result string")
    got = [tuple(r) for r in A.monthly_trend_zero_filled(df).collect()]
    assert got == [(2019, 11, 1, 1), (2019, 12, 0, 0), (2020, 1, 0, 0), (2020, 2, 2, 1)]
    assert A.monthly_trend_zero_filled(df.limit(0)).count() == 0


def test_year_over_year_needs_the_previous_calendar_year(spark):
    df = spark.createDataFrame([("B", 2010, None)] * 4 + [("B", 2011, None)] * 2 + [("B", 2013, None)],
                               "borough string, year int, result string")
    got = {r.year: (r.prev_inspections, r.change) for r in A.year_over_year(df).collect()}
    assert got == {2010: (None, None), 2011: (4, -0.5), 2013: (None, None)}


def test_top_k_breaks_ties_by_key_with_null_first(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("b",), (None,), ("c",)], "z string")
    assert [tuple(r) for r in A.top_groups(df, "z", 3).collect()] == [(1, None, 2), (2, "b", 2), (3, "a", 1)]


def test_facet_filter_none_all_and_empty_list(spark):
    df = spark.createDataFrame([(2020, "Bronx", "Passed"), (2020, None, "Passed"), (2020, "Bronx", None),
                                (2021, "Bronx", "Passed")], "year int, borough string, result string")
    assert FA.filter_facets(df, 2020).count() == 1
    assert FA.filter_facets(df, 2020, ["Bronx", "Queens"], None).count() == 1
    assert FA.filter_facets(df, 2020, [], None).count() == 0
    assert FA.selection_is_empty(FA.filter_facets(df, 2020, None, []))


def test_facet_options_rank_across_many_partitions(spark):
    vals = [(2009 + i % 17, f"B{i % 5}", f"note {i:04d}") for i in range(600)]
    df = spark.createDataFrame(vals, "year int, borough string, result string").repartition(9)
    got = {(r.facet, r.value): r.rank for r in FA.facet_options(df).collect()}
    for facet, values in (("year", sorted({v[0] for v in vals})), ("borough", sorted({v[1] for v in vals})),
                          ("result", sorted({v[2] for v in vals}))):
        assert [got[(facet, str(v))] for v in values] == list(range(1, len(values) + 1))


def test_heat_points_skip_nan_keep_zero(spark):
    df = spark.createDataFrame([(40.1, -73.9), (40.1, -73.9), (float("nan"), -73.0), (0.0, 0.0), (None, 1.0)],
                               "latitude double, longitude double")
    assert sorted(tuple(r) for r in G.heat_points(df).collect()) == [(0.0, 0.0, 1), (40.1, -73.9, 2)]


def test_null_counts_and_describe_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None), (3.0, "b")], "x double, s string")
    nulls = {r.column_name: (r.nulls, r.rows) for r in P.null_counts(df).collect()}
    assert nulls == {"x": (2, 4), "s": (1, 4)}
    d = P.describe_columns(df, ["x"]).first()
    assert (d["count"], d["mean"], d["min"], d["max"]) == (2, 2.0, 1.0, 3.0)
    assert math.isclose(d["stddev"], math.sqrt(2.0))
    one = P.describe_columns(df.where("x = 1.0"), ["x"]).first()
    assert one["count"] == 1 and one["stddev"] is None


def test_value_variants(spark):
    df = spark.createDataFrame([("Brooklyn",), ("Brooklyn ",), ("BROOKLYN",), (None,), ("Queens",)], "borough string")
    got = {r.variant: (r.normalized, r.rows, r.variants)
           for r in P.value_variants(df.withColumn("result", F.lit("x")), ["borough"]).collect()}
    assert got == {"Brooklyn": ("brooklyn", 1, 3), "Brooklyn ": ("brooklyn", 1, 3), "BROOKLYN": ("brooklyn", 1, 3),
                   None: (None, 1, 0), "Queens": ("queens", 1, 1)}


def test_heavy_hitters_and_sample(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 8 + [(None,)] * 41 + [(k,) for k in range(100, 900)],
                               "z int")
    got = {r.z: r.rows_estimate for r in AP.heavy_hitters(df, "z", 0.01).collect()}
    assert got == {1: 50}   # 8 of 899 is under 1%; null never reported
    ids = spark.range(20000).select(F.col("id").cast("string").alias("job_id"))
    s1 = {r.job_id for r in AP.bernoulli_sample(ids, 0.1, 3, "job_id").collect()}
    s2 = {r.job_id for r in AP.bernoulli_sample(ids.repartition(7), 0.1, 3, "job_id").collect()}
    assert s1 == s2 and abs(len(s1) - 2000) < 4 * math.sqrt(20000 * 0.1 * 0.9)


def test_default_year_selection_on_empty_population(spark):
    pop = spark.createDataFrame([], "year int, borough string, result string, month int")
    assert FA.filter_facets(pop, FA.default_year(pop)).count() == 0
    df = spark.createDataFrame([(2011, "Bronx", "Passed", 3), (2010, "Bronx", "Passed", 4)],
                               "year int, borough string, result string, month int")
    assert [r.month for r in FA.filter_facets(df, FA.default_year(df)).collect()] == [4]


def test_distinct_estimates_are_exact_for_small_groups_only(spark):
    rows = [("A", i % 5000) for i in range(20000)] + [("B", i % 7) for i in range(300)] + [(None, 1), (None, 2),
                                                                                          (None, None)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = {r.g: (r.rows, r.d) for r in AP.approx_distinct_by(df, ["g"], "v", "d").collect()}
    assert out["B"] == (300, 7) and out[None] == (3, 2)
    assert out["A"][0] == 20000 and abs(out["A"][1] - 5000) <= 0.05 * 5000


def test_geo_valid_filter_compares_text_coordinates_as_numbers(spark):
    from pestgrid.operators.cleaning import filter_geo_valid
    cols = "INSPECTION_DATE string, BOROUGH string, RESULT string, LATITUDE string, LONGITUDE string"
    rows = [
        ("d", "Bronx", "Passed", "40.7", "-73.9"),    # kept
        ("d", "Bronx", "Passed", "0.5", "-73.9"),     # small but not zero: kept
        ("d", "Bronx", "Passed", "0", "-73.9"),       # zero latitude
        ("d", "Bronx", "Passed", "0.0", "-73.9"),     # zero written with a decimal
        ("d", "Bronx", "Passed", "N/A", "-73.9"),     # junk counts as missing
        ("d", "Bronx", "Passed", "NaN", "-73.9"),     # NaN is a number other than zero: kept
        (None, "Bronx", "Passed", "40.7", "-73.9"),   # no date text
        ("d", None, "Passed", "40.7", "-73.9"),       # no borough
        ("d", "Bronx", None, "40.7", "-73.9"),        # no result
        ("d", "Bronx", "Passed", "40.7", None),       # no longitude
    ]
    got = [r.LATITUDE for r in filter_geo_valid(spark.createDataFrame(rows, cols)).collect()]
    assert got == ["40.7", "0.5", "NaN"]
