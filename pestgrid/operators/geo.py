"""Map operators: heat points, density grids, hottest cells and connected hot regions.

Coordinates are binned into 0.001-degree cells by ``rint(x * 1000)`` (ties to
even). Binning collapses any number of points into a bounded set of cells, so
everything downstream of the first aggregate is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestgrid.functions.columns import cell_index, round_coordinate
from pestgrid.operators.analytics import rat_flag
from pestgrid.session import stored


def heat_points(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Distinct coordinate pairs (neither null nor NaN; zero passes) with a weight:
    the rows at that exact point."""
    ok = F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return df.where(ok).groupBy(lat, lon).agg(F.count(F.lit(1)).alias("weight"))


def round_coordinates(df: DataFrame, digits: int = 3, lat: str = "latitude", lon: str = "longitude",
                      out: tuple[str, str] = ("lat_rounded", "lon_rounded")) -> DataFrame:
    """Add coordinates rounded to ``digits`` decimals, ties to even, ``-0.0`` as ``0.0``."""
    return df.withColumns({out[0]: round_coordinate(F.col(lat), digits),
                           out[1]: round_coordinate(F.col(lon), digits)})


def density_grid(df: DataFrame, digits: int = 3, keys: Sequence[str] = (),
                 lat: str = "latitude", lon: str = "longitude", count_col: str = "count") -> DataFrame:
    """Rows per rounded cell (and per extra key) over rows whose coordinates are
    numbers (null and NaN dropped)."""
    ok = F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    cells = round_coordinates(df.where(ok), digits, lat, lon)
    return cells.groupBy(*keys, "lat_rounded", "lon_rounded").agg(F.count(F.lit(1)).alias(count_col))


def hottest_cells(df: DataFrame, groups: Sequence[str] = ("borough", "year"), k: int = 5,
                  digits: int = 3) -> DataFrame:
    """Per group, the ``k`` cells with the most rows, ties by cell ascending.

    The ranking window runs over cell counts, one row per group and cell."""
    cells = round_coordinates(df, digits).groupBy(*groups, "lat_rounded", "lon_rounded") \
        .agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*groups).orderBy(F.col("rows").desc(), "lat_rounded", "lon_rounded")
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*groups, "rank", "lat_rounded", "lon_rounded", "rows")


def yearly_trends(points: DataFrame, lo: int = 2009, hi: int = 2025, digits: int = 3) -> DataFrame:
    """Per rounded cell: ``findings`` (rows), ``first_year``, ``last_year`` and ``slope``, the yearly change by a
    least-squares line over all years from ``lo`` to ``hi``, a year without rows counting zero.

    ``points`` has ``latitude, longitude, year``. Around the middle year the slope needs only the sum of the
    rows' years, so one aggregate gives it and absent years cost nothing."""
    middle, years = (lo + hi) / 2, range(lo, hi + 1)
    spread = float(sum((y - middle) ** 2 for y in years)) or 1.0
    rows = round_coordinates(points.where(F.col("year").between(lo, hi)).dropna(subset=["latitude", "longitude"]), digits)
    return rows.groupBy("lat_rounded", "lon_rounded").agg(
        F.count(F.lit(1)).alias("findings"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (F.round(F.sum(F.col("year") - middle) / spread, 4) + 0.0).alias("slope"))


# The eight neighbours of a grid cell and the cell itself.
NEIGHBOUR_OFFSETS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


def _neighbour_edges(cells: DataFrame) -> DataFrame:
    """Directed edges between cells whose indices differ by at most 1 in both axes.

    Each cell proposes its nine candidate neighbours; an equi-join on the index
    keeps those that exist, so the work is nine rows per cell, never all pairs."""
    offs = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in NEIGHBOUR_OFFSETS])
    proposals = cells.select("i", "j", F.explode(offs).alias("o")).select(
        "i", "j", (F.col("i") + F.col("o.di")).alias("ni"), (F.col("j") + F.col("o.dj")).alias("nj"))
    targets = cells.select(F.col("i").alias("ni"), F.col("j").alias("nj"))
    return proposals.join(targets, ["ni", "nj"], "inner").select("i", "j", "ni", "nj")


def connected_cells(spark: SparkSession, cells: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label each cell ``(i, j)`` with the smallest ``(i, j)`` of its connected
    region under 8-neighbourhood.

    Each round takes the smallest label among a cell's neighbours, tells it to the
    cell that the old label names, then jumps: a cell adopts the label of the cell
    its label names (always in the same region). Telling and jumping join whole
    stretches at once, so the number of rounds grows with the logarithm of a
    region's diameter. Each round is a few equi-joins over the cell set and is
    stored, so the next one starts from a plain scan; it stops when no label changes."""
    edges = stored(_neighbour_edges(cells), "cell-edges")
    labels = stored(edges.groupBy("i", "j").agg(F.min(F.struct("ni", "nj")).alias("near"))
                    .select("i", "j", F.struct(F.col("near.ni").alias("i"), F.col("near.nj").alias("j")).alias("label")), "cell-labels")
    for _ in range(max_rounds):
        near = (edges.join(labels.select(F.col("i").alias("ni"), F.col("j").alias("nj"), "label"), ["ni", "nj"])
                .groupBy("i", "j").agg(F.min("label").alias("near")))
        told = (labels.join(near, ["i", "j"]).select("label.i", "label.j", "near").union(near)
                .groupBy("i", "j").agg(F.min("near").alias("near")))
        lower = labels.join(told, ["i", "j"]).select("i", "j", "label", F.least("label", "near").alias("new"))
        owners = lower.select(F.col("i").alias("oi"), F.col("j").alias("oj"), F.col("new").alias("jump"))
        updated = stored(lower.join(owners, (F.col("new.i") == F.col("oi")) & (F.col("new.j") == F.col("oj")))
                         .select("i", "j", F.col("jump").alias("label"), (F.col("jump") < F.col("label")).alias("changed")), "cell-labels")
        labels = updated.select("i", "j", "label")
        if updated.where("changed").isEmpty():
            return labels
    raise RuntimeError(f"regions are not complete after {max_rounds} rounds")


def hot_cell_regions(spark: SparkSession, points: DataFrame, min_rat: int = 25,
                     digits: int = 3) -> DataFrame:
    """Cells with at least ``min_rat`` rat findings, joined into regions of touching cells.

    One row per hot cell: its rounded coordinates, rat findings, the region's
    anchor cell (smallest latitude index, then longitude index) and its size."""
    scale = float(10 ** digits)
    hot = stored(points.where(rat_flag())
                 .select(cell_index("latitude", digits).alias("i"), cell_index("longitude", digits).alias("j"))
                 .groupBy("i", "j").agg(F.count(F.lit(1)).alias("rat_signs"))
                 .where(F.col("rat_signs") >= min_rat), "hot-cells")
    labels = connected_cells(spark, hot.select("i", "j"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("region_cells"))
    sized = labels.join(sizes, "label")
    out = hot.join(sized, ["i", "j"]).select(
        (F.col("i") / scale).alias("lat_rounded"), (F.col("j") / scale).alias("lon_rounded"),
        "rat_signs",
        (F.col("label.i") / scale).alias("region_lat"), (F.col("label.j") / scale).alias("region_lon"),
        F.col("region_cells").cast("long"))
    return out
