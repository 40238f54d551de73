"""Spread and persistence of rat findings: near repeats in space and time, episodes per property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestgrid.functions.timeparse import utc_date
from pestgrid.operators.analytics import rat_flag
from pestgrid.operators.skew import split_crowded
from pestgrid.session import shared_dir

DAY = 86_400


def near_repeats(findings: DataFrame, radius: float = 1000.0, days: int = 60, crowd: int | None = None) -> DataFrame:
    """Findings per borough and year, and how many are near repeats: another property within ``radius``
    (planar feet) had a finding earlier, by at most ``days``.

    ``findings`` has ``bbl, x_coord, y_coord, inspection_ts, borough, year``; rows with a null or NaN among
    the first four are left out. Space and time are cut into cells of ``radius`` and ``days``. Findings of one
    point in one time cell are less than ``days`` apart, so together they warn for one unbroken span, and one
    row stands for them however many there are. That row goes to the nine cells around its point in the two
    time cells that the span can reach; findings themselves are not copied."""
    shared_dir(findings.sparkSession)
    span = days * DAY
    cell = lambda c: F.floor(F.col(c) / radius)
    # Equal findings are one row with a count from here on.
    rows = (findings.dropna(subset=["bbl", "x_coord", "y_coord", "inspection_ts"])
            .select("bbl", F.col("x_coord").alias("x"), F.col("y_coord").alias("y"), F.unix_seconds("inspection_ts").alias("at"), "borough", "year")
            .groupBy("bbl", "x", "y", "at", "borough", "year").agg(F.count(F.lit(1)).alias("n"))
            .withColumns({"i": cell("x"), "j": cell("y"), "k": F.floor(F.col("at") / span)})).checkpoint()
    around = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"), F.lit(c).alias("dk"))
                       for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (0, 1)])
    warned = (rows.groupBy("bbl", "x", "y", "i", "j", "k").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .select(F.col("bbl").alias("source"), F.col("x").alias("sx"), F.col("y").alias("sy"), "first", "last", "i", "j", "k", F.inline(around))
              .select("source", "sx", "sy", "first", "last", (F.col("i") + F.col("di")).alias("i"), (F.col("j") + F.col("dj")).alias("j"),
                      (F.col("k") + F.col("dk")).alias("k")))
    rows, warned = split_crowded(rows, warned, ["i", "j", "k"], crowd)
    near = ((F.col("source") != F.col("bbl")) & (F.col("at") > F.col("first")) & (F.col("at") <= F.col("last") + span)
            & (F.pow(F.col("x") - F.col("sx"), 2) + F.pow(F.col("y") - F.col("sy"), 2) <= radius ** 2))
    same_cell = [rows[c] == warned[c] for c in ("i", "j", "k", "_split")]
    repeats = rows.join(warned, [*same_cell, near], "left_semi")
    counted = (rows.select("borough", "year", "n", F.lit(0).alias("repeats"))
               .union(repeats.select("borough", "year", F.lit(0), "n")).groupBy("borough", "year"))
    return (counted.agg(F.sum("n").alias("findings"), F.sum("repeats").alias("near_repeats"))
            .withColumn("share", F.col("near_repeats") / F.col("findings")))


def episodes(inspections: DataFrame, gap_days: int = 180) -> DataFrame:
    """Rat findings per property in episodes: a finding more than ``gap_days`` after the one before starts a new one.

    One row per episode: ``bbl, start_ts, end_ts, findings`` and ``clear_ts``, the first visit after its end, and
    before the next episode, whose result shows no rat signs. Rows without a property or time are left out.

    Days are summed up first, so the ordered pass over a property has at most one row for each day,
    whatever the number of its inspections."""
    ts, rat = F.col("inspection_ts"), rat_flag()
    clear = F.when(F.col("result").isNotNull() & ~rat, ts)
    # A day's distinct times are bounded by its seconds.
    by_day = (inspections.where(F.col("bbl").isNotNull() & ts.isNotNull()).groupBy("bbl", utc_date(ts).alias("day"))
              .agg(F.min(F.when(rat, ts)).alias("first"), F.max(F.when(rat, ts)).alias("last"), F.count_if(rat).alias("n"),
                   F.collect_set(clear).alias("clear"))
              .withColumns({"first_clear": F.array_min("clear"), "clear_after": F.expr("array_min(filter(clear, c -> c > last))")}))
    ordered = "over (partition by bbl order by day)"
    finding_days = (by_day.selectExpr(
        "*", f"lag(last) ignore nulls {ordered} as before", f"lead(first) ignore nulls {ordered} as next_start",
        f"lead(first_clear) ignore nulls {ordered} as later_clear").where("n > 0")
        .withColumn("cleared", F.coalesce("clear_after", "later_clear"))
        .withColumn("cleared", F.when(F.col("next_start").isNull() | (F.col("cleared") < F.col("next_start")), F.col("cleared")))
        .withColumn("starts", F.col("before").isNull() | (F.unix_micros("first") - F.unix_micros("before") > gap_days * DAY * 1_000_000)))
    return (finding_days.selectExpr("*", f"count_if(starts) {ordered} as episode").groupBy("bbl", "episode")
            .agg(F.min("first").alias("start_ts"), F.max("last").alias("end_ts"), F.sum("n").alias("findings"), F.max_by("cleared", "day").alias("clear_ts"))
            .drop("episode"))
