"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pestgrid.functions import (
    coerce_number,
    flag_contains,
    format_count,
    parse_date,
    parse_timestamp_12h,
    parse_timestamp_date_only,
    round_coordinate,
    utc_month,
    utc_year,
)
from pestgrid.schema import CSV_NAMES, compare_header


def test_parse_12h_is_strict(spark):
    cases = [
        ("08/12/2016 06:01:22 AM", dt.datetime(2016, 8, 12, 6, 1, 22)),
        ("08/12/2016 06:01:22 pm", dt.datetime(2016, 8, 12, 18, 1, 22)),
        ("12/31/2016 12:00:00 AM", dt.datetime(2016, 12, 31, 0, 0, 0)),
        ("12/31/2016 12:30:00 PM", dt.datetime(2016, 12, 31, 12, 30, 0)),
        ("02/29/2016 01:00:00 AM", dt.datetime(2016, 2, 29, 1, 0, 0)),
        ("02/30/2016 01:00:00 AM", None),
        ("8/12/2016 06:01:22 AM", None),
        (" 08/12/2016 06:01:22 AM", None),
        ("08/12/2016 06:01:22 AM ", None),
        ("08/12/16 06:01:22 AM", None),
        ("08/12/2016 13:01:22 PM", None),
        ("08/12/2016 00:01:22 AM", None),
        ("08/12/2016 06:60:22 AM", None),
        ("08/12/2016 06:01:60 AM", None),
        ("08/12/2016 18:01:22", None),
        ("2016-08-12T06:01:22", None),
        ("08/12/2016", None),
        ("", None),
        ("N/A", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_timestamp_12h("s")).collect()]
    assert got == [w for _, w in cases]


def test_parse_date_only(spark):
    df = spark.createDataFrame([("03/04/2019",), ("03/04/2019 01:00:00 AM",), ("13/01/2019",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp_date_only("s")).collect()]
    assert got == [dt.datetime(2019, 3, 4), None, None, None]
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2019, 3, 4), None, None, None]


def test_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([("12/31/2016 11:30:00 PM",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(utc_year(parse_timestamp_12h("s")).alias("y"),
                        utc_month(parse_timestamp_12h("s")).alias("m"),
                        F.unix_seconds(parse_timestamp_12h("s")).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row["y"], row["m"]) == (2016, 12)
    assert row["u"] == int(dt.datetime(2016, 12, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp())


def test_flag_is_case_sensitive_substring(spark):
    vals = ["Rat Activity", "Rating Pending", "no rat signs", "RAT ACTIVITY", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "r string")
    assert [r[0] for r in df.select(flag_contains("r")).collect()] == [True, True, False, False, False, False]


def test_coerce_number(spark):
    vals = ["12", "-3", "10.5", "1,000", "N/A", "-", "1d", "NaN", "1e3", " 7", "99999999999", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    ints = [r[0] for r in df.select(coerce_number("v", "int")).collect()]
    assert ints == [12, -3, None, None, None, None, None, None, None, None, None, None]
    dbl = [r[0] for r in df.select(coerce_number("v", "double")).collect()]
    assert dbl[:3] == [12.0, -3.0, 10.5] and dbl[3:7] == [None] * 4
    assert dbl[7] != dbl[7] and dbl[8] == 1000.0 and dbl[9] is None


def test_round_coordinate_ties_to_even_in_binary(spark):
    import numpy as np

    xs = [0.0005, 0.0015, 0.0025, -0.0005, 40.6525, -73.9495, 1.0004999, -0.0004]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_coordinate("x")).collect()]
    want = [float(np.round(x * 1000) / 1000) + 0.0 for x in xs]
    assert got == want
    assert all(str(g) != "-0.0" for g in got)


def test_format_count(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (1234567,)], "n long")
    assert [r[0] for r in df.select(format_count("n")).collect()] == ["0", "999", "1,000", "1,234,567"]


def test_compare_header():
    swapped = list(CSV_NAMES)
    swapped[13], swapped[14] = swapped[14], swapped[13]
    rows = compare_header(swapped)
    status = {r[1]: r[3] for r in rows}
    assert status["LATITUDE"] == "moved" and status["LONGITUDE"] == "moved" and status["BBL"] == "ok"
    short = [n.title() for n in CSV_NAMES[:-1]] + ["EXTRA_FIELD"]
    rows = compare_header(short)
    assert [r for r in rows if r[3] == "extra"] == [(25, None, "EXTRA_FIELD", "extra")]
    assert {r[1]: r[3] for r in rows}["NTA"] == "missing"
    assert {r[1]: r[3] for r in rows}["BOROUGH"] == "ok"


def test_parsers_agree_with_plain_python_on_random_near_misses(spark):
    import random

    import brute

    # Made-up date texts: mostly valid, with widths, ranges, markers and spacing perturbed.
    rng = random.Random(7)

    def piece(lo, hi, width):
        v = rng.randint(lo, hi)
        return str(v).zfill(width) if rng.random() < 0.9 else str(v)

    texts = []
    for _ in range(3000):
        mo, d, y = piece(0, 13, 2), piece(0, 31, 2), piece(1999, 2031, 4)
        h, mi, s = piece(0, 13, 2), piece(0, 60, 2), piece(0, 60, 2)
        ap = rng.choice(["AM", "PM", "am", "pM", "XM", ""])
        sep = rng.choice(["/", "/", "/", "-"])
        t = f"{mo}{sep}{d}{sep}{y}"
        if rng.random() < 0.7:
            t += f" {h}:{mi}:{s} {ap}".rstrip()
        if rng.random() < 0.05:
            t = " " + t
        texts.append(t)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_timestamp_12h("s").alias("a"), parse_timestamp_date_only("s").alias("b")).collect()
    for r in got:
        assert r.a == brute.ts12(r.s), r.s
        assert r.b == brute.tsd(r.s), r.s
    assert sum(r.a is not None for r in got) > 300 and sum(r.b is not None for r in got) > 100


def test_round_coordinate_on_random_ties_and_values(spark):
    import random

    import numpy as np

    rng = random.Random(11)
    xs = [(rng.randint(-180000, 180000) + 0.5) / 1000 for _ in range(1500)]      # half-way cases
    xs += [rng.uniform(-180, 180) for _ in range(1500)] + [-0.0004, -0.0, 0.0005, -0.0005]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_coordinate("x")).collect()]
    want = [float(np.rint(x * 1000) / 1000) + 0.0 for x in xs]
    assert got == want
    assert not any(g == 0 and math.copysign(1.0, g) < 0 for g in got)
