"""Spatial clustering of inspection points.

k-means: Lloyd iterations as DataFrame jobs over distinct weighted points (the
hot property collapses to one point), initialised by Spark ML's k-means||, run
until the centres stop moving, so the result is a true fixed point. Only the k
centres travel to the driver.

Density clustering: grid cells with enough rat findings are dense; touching
dense cells form clusters of any shape; points in a non-dense cell touching a
cluster join it as border points, the rest are noise. No pairwise distances are
computed, so dense areas cost no more than sparse ones.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestgrid.functions.columns import cell_index
from pestgrid.operators.geo import NEIGHBOUR_OFFSETS, connected_cells
from pestgrid.session import stored


def weighted_points(points: DataFrame, flag: Column) -> DataFrame:
    """Distinct ``(lat, lon)`` with ``w`` rows and ``flagged`` rows there."""
    return points.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(
        F.count(F.lit(1)).cast("double").alias("w"), F.count_if(flag).alias("flagged"))


def _assign(pts: DataFrame, centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance), ties to the lower index."""
    d = F.array(*[(F.col("lat") - F.lit(a)) ** 2 + (F.col("lon") - F.lit(b)) ** 2 for a, b in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_fixed_point(spark: SparkSession, pts: DataFrame, k: int, seed: int = 7,
                       max_rounds: int = 1000, tol: float = 1e-9) -> list[tuple[float, float]]:
    """Centres of a k-means fixed point of weighted points ``lat, lon, w``.

    Spark ML's k-means (centres broadcast as data) runs close to convergence;
    exact Lloyd rounds as DataFrame aggregates then finish until no centre moves
    by more than ``tol`` degrees. An emptied cluster is reseeded at the point
    farthest from its nearest centre."""
    n_distinct = pts.count()
    k = min(k, n_distinct)
    if k == 0:
        return []
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, weightCol="w", maxIter=1000, tol=1e-12, initMode="k-means||").fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        sums = (pts.withColumn("c", _assign(pts, centers)).groupBy("c")
                .agg(F.sum(F.col("w") * F.col("lat")).alias("sl"), F.sum(F.col("w") * F.col("lon")).alias("so"),
                     F.sum("w").alias("sw")).collect())
        new = list(centers)
        got = {r["c"]: (r["sl"] / r["sw"], r["so"] / r["sw"]) for r in sums}
        for i in range(len(centers)):
            if i in got:
                new[i] = got[i]
        missing = [i for i in range(len(centers)) if i not in got]
        if missing:
            d = F.array_min(F.array(*[(F.col("lat") - F.lit(a)) ** 2 + (F.col("lon") - F.lit(b)) ** 2
                                      for a, b in new]))
            far = pts.orderBy(d.desc(), "lat", "lon").limit(len(missing)).collect()
            for i, r in zip(missing, far):
                new[i] = (float(r["lat"]), float(r["lon"]))
        moved = max(max(abs(a - c), abs(b - e)) for (a, b), (c, e) in zip(new, centers))
        centers = new
        if not missing and moved <= tol:
            return centers
    raise RuntimeError(f"centres still move after {max_rounds} rounds")


def kmeans_clusters(spark: SparkSession, points: DataFrame, flag: Column, k: int = 20,
                    seed: int = 7) -> DataFrame:
    """k-means clusters of points: ``cluster_id`` (ordered by centre latitude, then
    longitude), centre, points and flagged points per cluster."""
    pts = weighted_points(points, flag).persist()
    centers = sorted(kmeans_fixed_point(spark, pts, k, seed))
    if not centers:
        pts.unpersist()
        return spark.createDataFrame(
            [], "cluster_id int, center_lat double, center_lon double, points long, rat_signs long")
    assigned = pts.withColumn("cluster_id", _assign(pts, centers))
    counts = assigned.groupBy("cluster_id").agg(
        F.sum("w").cast("long").alias("points"), F.sum("flagged").cast("long").alias("rat_signs"))
    cdf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(centers)],
                                "cluster_id int, center_lat double, center_lon double")
    return cdf.join(counts, "cluster_id", "left").select(
        "cluster_id", "center_lat", "center_lon",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("rat_signs", F.lit(0)).cast("long").alias("rat_signs"))


def density_clusters(spark: SparkSession, points: DataFrame, min_points: int = 10,
                     digits: int = 3) -> DataFrame:
    """Density clusters of points over a grid of ``10^-digits`` degree cells.

    One row per cluster (``cluster_id`` from 0, ordered by anchor cell) with its
    dense cells, border cells, points, centre and bounding box, plus one row with
    a null ``cluster_id`` for the noise points."""
    scale = float(10 ** digits)
    cells = stored(points.select(cell_index("latitude", digits).alias("i"), cell_index("longitude", digits).alias("j"),
                                 "latitude", "longitude")
                   .groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("slat"),
                                          F.sum("longitude").alias("slon"),
                                          F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                                          F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon")),
                   "density-cells")
    dense = cells.where(F.col("n") >= min_points).select("i", "j")
    labels = connected_cells(spark, dense)
    # Border cells: non-dense cells touching a dense cell take the smallest touching label.
    offs = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in NEIGHBOUR_OFFSETS])
    spread = labels.select(F.explode(offs).alias("o"), "i", "j", "label").select(
        (F.col("i") + F.col("o.di")).alias("i"), (F.col("j") + F.col("o.dj")).alias("j"), "label")
    touching = spread.groupBy("i", "j").agg(F.min("label").alias("near"))
    tagged = (cells.join(labels, ["i", "j"], "left").join(touching, ["i", "j"], "left")
              .withColumn("dense", F.col("label").isNotNull())
              .withColumn("cluster", F.coalesce("label", "near")))
    per = tagged.groupBy("cluster").agg(
        F.count_if("dense").alias("dense_cells"),
        F.count_if(~F.col("dense")).alias("border_cells"),
        F.sum("n").alias("points"),
        (F.sum("slat") / F.sum("n")).alias("center_lat"), (F.sum("slon") / F.sum("n")).alias("center_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"))
    # Cluster ids follow anchor order; the window runs over one row per cluster.
    ids = per.where(F.col("cluster").isNotNull()).select(
        "cluster", F.row_number().over(Window.orderBy("cluster.i", "cluster.j")).alias("_rn"))
    out = per.join(ids, "cluster", "left").select(
        (F.col("_rn") - 1).cast("int").alias("cluster_id"),
        (F.col("cluster.i") / scale).alias("anchor_lat"), (F.col("cluster.j") / scale).alias("anchor_lon"),
        F.col("dense_cells").cast("long"), F.col("border_cells").cast("long"), F.col("points").cast("long"),
        "center_lat", "center_lon", "min_lat", "max_lat", "min_lon", "max_lon")
    return out
