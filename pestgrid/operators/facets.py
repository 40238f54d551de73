"""Dashboard facets: filter options, a selection, and its figures.

The dashboard population is curated rows of 2009-2025 with both coordinates
present (zero and NaN pass). Options are the distinct non-null years, boroughs
and results of the population, independent of the selection. A selection is
one year and lists of boroughs and results; ``None`` means every option, an
empty list selects nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestgrid.operators.analytics import ordered_index
from pestgrid.operators.cleaning import filter_has_coordinates, filter_year_range
from pestgrid.operators.geo import round_coordinates

FACETS = ("year", "borough", "result")


def dashboard_population(curated: DataFrame, lo: int = 2009, hi: int = 2025) -> DataFrame:
    """Curated rows the dashboard shows: years ``lo``-``hi`` with both coordinates present."""
    return filter_has_coordinates(filter_year_range(curated, lo, hi)).select(
        "latitude", "longitude", "year", "borough", "result", "month")


def facet_options(df: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Sorted distinct non-null values per facet as ``facet, value, rank``.

    One scan: the facet columns are unpivoted to ``(facet, value)`` and
    de-duplicated together; years rank numerically, text by code point."""
    arr = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"),
                             (F.col(f).cast("long") if f == "year" else F.lit(None).cast("long")).alias("num"))
                    for f in facets])
    long = df.select(F.explode(arr).alias("o")).select("o.*").where(F.col("value").isNotNull()).distinct()
    # Free-text results make the option list grow with the data, so positions come
    # from a distributed sort; each facet's start is its first position.
    idx = ordered_index(long, [F.col("facet"), F.col("num").asc_nulls_last(), F.col("value")])
    starts = idx.groupBy("facet").agg(F.min("idx").alias("_start"))
    return (idx.join(F.broadcast(starts), "facet")
            .select("facet", "value", (F.col("idx") - F.col("_start") + 1).cast("int").alias("rank")))


def filter_facets(df: DataFrame, year: int | Column, boroughs: Sequence[str] | None = None,
                  results: Sequence[str] | None = None) -> DataFrame:
    """Rows of the selection: the year, borough in the list and result in the list.

    ``year`` is a number or a Column (such as :func:`default_year`). ``None``
    keeps every non-null value; an empty list keeps nothing."""
    cond = F.col("year") == (year if isinstance(year, Column) else F.lit(year))
    for col, values in (("borough", boroughs), ("result", results)):
        if values is None:
            cond = cond & F.col(col).isNotNull()
        elif len(values) == 0:
            cond = cond & F.lit(False)
        else:
            cond = cond & F.col(col).isin(list(values))
    return df.where(cond)


def selection_is_empty(df: DataFrame) -> bool:
    """Whether a selection has no rows (reads at most one row)."""
    return df.isEmpty()


def default_year(df: DataFrame) -> Column:
    """The dashboard's initial year: the smallest year option, as a scalar subquery."""
    return df.agg(F.min("year")).scalar()


def empty_combinations(population: DataFrame) -> DataFrame:
    """Combinations of one year, one borough and one result option that no row of the population has.

    They are built from the distinct options alone: each result is paired with the lists of years and
    boroughs, which are short, and what is present is taken out."""
    present = population.select(*FACETS).distinct()
    options = lambda c: population.agg(F.collect_set(c)).scalar()
    results = population.where("result is not null").select("result").distinct()
    every = (results.select("result", F.explode(options("year")).alias("year"))
             .select("result", "year", F.explode(options("borough")).alias("borough")))
    return every.join(present, list(FACETS), "left_anti").select(*FACETS)


def all_empty(empty: DataFrame, year: int, boroughs: Sequence[str], results: Sequence[str]) -> bool:
    """Whether a selection holds no inspections, by the list of :func:`empty_combinations`: one of its
    lists of options is empty, or all of its combinations are listed."""
    chosen = len(set(boroughs)) * len(set(results))
    return chosen == 0 or filter_facets(empty, year, boroughs, results).count() == chosen


def summarise(curated: DataFrame, lo: int = 2009, hi: int = 2025) -> DataFrame:
    """Counts that answer every dashboard selection: ``section`` ``month`` has the inspections per year, borough,
    result and month, ``cell`` those per year, borough, result and 0.001-degree cell (without NaN coordinates).

    Both come from one pass over the rows that any selection can reach."""
    rows = dashboard_population(curated, lo, hi).dropna(subset=["borough", "result"])
    cells = round_coordinates(rows)
    by_month = [F.col(c) for c in (*FACETS, "month")]
    by_cell = [F.col(c) for c in (*FACETS, "lat_rounded", "lon_rounded")]
    counted = (cells.groupingSets([by_month, by_cell], *by_month, *by_cell[3:])
               .agg(F.grouping("month").alias("_cell"), F.count(F.lit(1)).alias("inspections")))
    placed = ~F.isnan("lat_rounded") & ~F.isnan("lon_rounded")
    return counted.where((F.col("_cell") == 0) | placed).select(
        F.when(F.col("_cell") == 0, "month").otherwise("cell").alias("section"), *FACETS, "month", "lat_rounded", "lon_rounded", "inspections")


def selected_months(summary: DataFrame, year: int, boroughs: Sequence[str] | None = None, results: Sequence[str] | None = None) -> DataFrame:
    """A selection's inspections per month, from a stored summary; they add up to its total."""
    chosen = filter_facets(summary.where("section = 'month'"), year, boroughs, results)
    return chosen.groupBy("month").agg(F.sum("inspections").alias("rows")).orderBy("month")
