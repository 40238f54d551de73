"""Grouped counts, rankings and trends over curated inspection rows.

All of them aggregate with partial (map-side) aggregation before the shuffle,
so a hot group such as one property or borough holding a third of the rows
costs one partial row per input partition, not a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestgrid.functions.columns import RAT_NEEDLE, flag_contains
from pestgrid.session import shared_dir


def rat_flag(result_col: str = "result", needle: str = RAT_NEEDLE) -> Column:
    """Whether a row shows rat signs: its result holds the needle (case-sensitive)."""
    return flag_contains(F.col(result_col), needle)


def count_with_flag(
    df: DataFrame,
    keys: Sequence[str],
    total: str = "inspections",
    flagged: str = "rat_signs",
    flag: Column | None = None,
) -> DataFrame:
    """Rows and flagged rows per key; a null key value is a group."""
    flag = rat_flag() if flag is None else flag
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(flag).alias(flagged),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def monthly_trend(df: DataFrame) -> DataFrame:
    """Inspections and rat findings per year and month, oldest first."""
    return (count_with_flag(df, ["year", "month"], "total_inspections", "rat_signs")
            .orderBy("year", "month"))


def area_hotspots(df: DataFrame, area: str = "borough") -> DataFrame:
    """Inspections and rat findings per area, most rat findings first, ties by area
    (null first). The ranking is by count, not rate."""
    return (count_with_flag(df, [area])
            .orderBy(F.col("rat_signs").desc(), F.col(area).asc_nulls_first()))


def yearly_counts(df: DataFrame, year_col: str = "year", name: str = "rows") -> DataFrame:
    """Rows per year, ascending; a null year is a group."""
    return df.groupBy(year_col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(year_col).asc_nulls_first())


def month_counts(df: DataFrame, name: str = "rows") -> DataFrame:
    """Rows per month present, ascending; no zero months."""
    return df.groupBy("month").agg(F.count(F.lit(1)).alias(name)).orderBy("month")


def result_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null result text."""
    return df.where(F.col("result").isNotNull()).groupBy("result").agg(F.count(F.lit(1)).alias("rows"))


def with_grand_total(counts: DataFrame, measure: str, name: str = "_total") -> DataFrame:
    """Add the sum of ``measure`` over all rows as a column.

    The total is a scalar subquery (a partial-then-final aggregate reusing the
    grouped rows' exchange), so the grouped rows never meet in one task."""
    return counts.withColumn(name, counts.agg(F.sum(measure)).scalar())


def result_share(df: DataFrame) -> DataFrame:
    """Rows per non-null result and their share of all rows with a result."""
    counts = result_counts(df)
    return (with_grand_total(counts, "rows")
            .withColumn("share", F.col("rows") / F.col("_total")).drop("_total"))


def area_counts(df: DataFrame, area: str = "borough") -> DataFrame:
    """Rows per area."""
    return df.groupBy(area).agg(F.count(F.lit(1)).alias("rows"))


def area_result_counts(df: DataFrame, area: str = "borough", result: str = "result") -> DataFrame:
    """Rows per (area, result) in long form, ordered by area."""
    return (df.groupBy(area, result).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col(area).asc_nulls_first()))


def top_k(
    df: DataFrame,
    key: str,
    measure: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending with
    null first, numbered from 1. Planned as a bounded top-k, not a full sort."""
    ranked = df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_first())
    return ranked.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of a column (null can be one), with ranks."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return top_k(counts, key, "rows", k).select("rank", key, "rows")


def rate_ranking(df: DataFrame, area: str = "borough") -> DataFrame:
    """Areas ranked by the share of inspections with rat signs; null area left out."""
    counts = count_with_flag(df.where(F.col(area).isNotNull()), [area])
    rated = counts.withColumn("rate", F.col("rat_signs") / F.col("inspections"))
    w = Window.orderBy(F.col("rate").desc(), F.col(area).asc())
    return rated.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", area, "inspections", "rat_signs", "rate")


def year_over_year(df: DataFrame, area: str = "borough") -> DataFrame:
    """Yearly inspections and rat findings per area with the change against the
    previous calendar year (null when that year has no rows)."""
    counts = count_with_flag(df, [area, "year"])
    prev = counts.select(
        F.col(area).alias("_a"), (F.col("year") + 1).alias("_y"),
        F.col("inspections").alias("prev_inspections"))
    joined = counts.join(
        prev, (counts[area].eqNullSafe(prev["_a"])) & (counts["year"] == prev["_y"]), "left")
    return joined.select(
        area, "year", "inspections", "rat_signs", "prev_inspections",
        ((F.col("inspections") - F.col("prev_inspections")) / F.col("prev_inspections")).alias("change"),
    )


def monthly_trend_zero_filled(df: DataFrame) -> DataFrame:
    """Monthly inspections and rat findings for every month from the first to the
    last present, empty months as zero.

    The calendar is generated from the one-row min/max aggregate, so its size is
    the number of months spanned, independent of the row count."""
    counts = count_with_flag(df, ["year", "month"], "total_inspections", "rat_signs")
    idx = F.col("year") * 12 + F.col("month") - 1
    bounds = counts.agg(F.min(idx).alias("lo"), F.max(idx).alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("m"))
    calendar = months.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"))
    return (calendar.join(counts, ["year", "month"], "left")
            .select("year", "month",
                    F.coalesce("total_inspections", F.lit(0)).cast("long").alias("total_inspections"),
                    F.coalesce("rat_signs", F.lit(0)).cast("long").alias("rat_signs"))
            .orderBy("year", "month"))


def lag_days(approved: str = "approved_ts", inspected: str = "inspection_ts") -> Column:
    """Days from inspection to approval, fractional (seconds / 86400)."""
    return (F.unix_micros(F.col(approved)) - F.unix_micros(F.col(inspected))) / 86400e6


def approval_lag_summary(df: DataFrame, area: str = "borough") -> DataFrame:
    """Per area and year: approvals, mean, min and max lag in days, negative lags."""
    lagged = df.where(F.col("approved_ts").isNotNull()).withColumn("lag_days", lag_days())
    return lagged.groupBy(area, "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") < 0).alias("negative"),
    )


def property_repeats(df: DataFrame, k: int = 20, key: str = "bbl") -> DataFrame:
    """The ``k`` properties with the most rows: rat findings, distinct tickets,
    first and last inspection time."""
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(rat_flag()).alias("rat_signs"),
        F.count_distinct(F.col("job_ticket_or_work_order_id")).alias("tickets"),
        F.min("inspection_ts").alias("first_ts"),
        F.max("inspection_ts").alias("last_ts"),
    )
    return top_k(grouped, key, "inspections", k).select(
        "rank", key, "inspections", "rat_signs", "tickets", "first_ts", "last_ts")


def type_rat_share(df: DataFrame) -> DataFrame:
    """Per inspection type and year: inspections, rat findings and their share."""
    return count_with_flag(df, ["inspection_type", "year"]).withColumn(
        "share", F.col("rat_signs") / F.col("inspections"))


def zip_rat_hotspots(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ZIP codes with the most rat findings, with inspections and rate."""
    counts = count_with_flag(df, ["zip_code"])
    return top_k(counts, "zip_code", "rat_signs", k).select(
        "rank", "zip_code", "inspections", "rat_signs",
        (F.col("rat_signs") / F.col("inspections")).alias("rate"))


def ordered_index(df: DataFrame, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Add the 1-based position of each row in a total order, computed without
    moving all rows to one task.

    The rows are range-partitioned and sorted; each row's position is its
    partition's offset (a running total over per-partition counts, one row per
    partition, broadcast) plus its place inside the partition."""
    shared_dir(df.sparkSession)
    # Checkpointed (reliably, to the shared checkpoint folder) so both uses below
    # see the same partitioning even if an executor is lost and work is redone.
    sorted_df = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}).checkpoint()
    per_part = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = per_part.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    joined = sorted_df.join(F.broadcast(offsets.select("_pid", "_off", "_base")), "_pid")
    return joined.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast("long")) \
        .drop("_pid", "_mid", "_off", "_base")


def ticket_followups(df: DataFrame) -> DataFrame:
    """Per work-order ticket (null tickets left out): visits, and the borough, year
    and rat finding of the first visit and the rat finding of the last visit.

    First and last are the smallest and largest (inspection time, job id). Tickets
    hold a few inspections each, so grouping by ticket spreads evenly."""
    t = df.where(F.col("job_ticket_or_work_order_id").isNotNull())
    order = F.struct("inspection_ts", "job_id")
    per = t.groupBy("job_ticket_or_work_order_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min_by(F.struct("borough", "year", rat_flag().alias("rat")), order).alias("first"),
        F.max_by(rat_flag(), order).alias("last_rat"))
    return per.select("job_ticket_or_work_order_id", "visits", F.col("first.borough").alias("borough"),
                      F.col("first.year").alias("year"), F.col("first.rat").alias("first_rat"), "last_rat")


def followup_summary(tickets: DataFrame) -> DataFrame:
    """Per borough and year of the first visit: tickets, mean visits, tickets whose
    first visit found rat signs, how many of those a later visit found clear, and
    that share."""
    cleared = F.col("first_rat") & (F.col("visits") > 1) & ~F.col("last_rat")
    out = tickets.groupBy("borough", "year").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("visits").alias("mean_visits"),
        F.count_if("first_rat").alias("first_rat_tickets"),
        F.count_if(cleared).alias("cleared_tickets"))
    return out.withColumn("cleared_share", F.try_divide(F.col("cleared_tickets"), F.col("first_rat_tickets")))


def repeat_rat_properties(df: DataFrame, area: str = "borough") -> DataFrame:
    """Per area and year: properties with rat findings that year, and how many of
    them also had rat findings the previous calendar year (repeat infestations).

    Rows are first reduced to one per (property, year) with partial aggregation,
    so a property holding a large share of rows is one row per year; the
    previous-year match is an equi-join of those reduced rows on (property, year)."""
    per = (df.where(F.col("bbl").isNotNull() & rat_flag())
           .groupBy("bbl", "year").agg(F.min(area).alias(area)))
    prev = per.select("bbl", (F.col("year") + 1).alias("year"), F.lit(True).alias("_prev"))
    joined = per.join(prev, ["bbl", "year"], "left")
    out = joined.groupBy(area, "year").agg(
        F.count(F.lit(1)).alias("rat_properties"),
        F.count_if(F.col("_prev").isNotNull()).alias("repeat_properties"))
    return out.withColumn("repeat_share", F.col("repeat_properties") / F.col("rat_properties"))


def seasonality(df: DataFrame, area: str = "borough") -> DataFrame:
    """Per area and calendar month, months without rows included: ``inspections``, ``rat_signs``, and each as an
    index, where 1 is the area's average month (null if it has none).

    An area's months are gathered as at most twelve counts."""
    monthly = count_with_flag(df.where(F.col(area).isNotNull()), [area, "month"])
    counts = F.map_from_entries(F.collect_list(F.struct("month", F.struct("inspections", "rat_signs"))))
    areas = monthly.groupBy(area).agg(counts.alias("_of"), F.sum("inspections").alias("_all"), F.sum("rat_signs").alias("_all_rats"))
    grid = areas.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn("_n", F.try_element_at("_of", F.col("month")))
    number = lambda c: F.coalesce(F.col("_n").getField(c), F.lit(0)).cast("long").alias(c)
    index = lambda c, total: F.try_divide(12.0 * F.col(c), F.col(total))
    return grid.select(area, "month", number("inspections"), number("rat_signs"), "_all", "_all_rats").select(
        area, "month", "inspections", "rat_signs", index("inspections", "_all").alias("inspection_index"), index("rat_signs", "_all_rats").alias("rat_index"))
