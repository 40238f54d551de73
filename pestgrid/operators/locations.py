"""Missing places of inspections, taken from other inspections of the same property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestgrid.functions.columns import usable_coordinates
from pestgrid.operators.skew import split_crowded


def fill_locations(inspections: DataFrame, crowd: int | None = None) -> DataFrame:
    """The same rows with missing coordinates and boroughs filled, and what was filled.

    A row without a usable coordinate pair (null, NaN or zero) takes its property's most frequent usable
    pair (ties: smallest latitude, then longitude); a row without a borough takes the property's most
    frequent one (ties: first in byte order). Without a property or a value the row stays as it is.

    Properties are reduced to one row from grouped counts. Only rows that lack something are joined with
    them, and the rows of a crowded property are dealt out over several tasks."""
    usable = F.coalesce(usable_coordinates(), F.lit(False))
    known = inspections.where("bbl is not null")
    pairs = (known.where(usable).groupBy("bbl", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bbl").agg(F.min(F.struct(-F.col("n"), "latitude", "longitude")).alias("pair")))
    boroughs = (known.where("borough is not null").groupBy("bbl", "borough").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("bbl").agg(F.min(F.struct(-F.col("n"), "borough")).alias("area")))
    values = pairs.join(boroughs, "bbl", "full").select(
        "bbl", F.col("pair.latitude").alias("_lat"), F.col("pair.longitude").alias("_lon"), F.col("area.borough").alias("_borough"))
    lacking = F.col("bbl").isNotNull() & (~usable | F.col("borough").isNull())
    split, values = split_crowded(inspections.where(lacking), values, ["bbl"], crowd)
    filled = split.join(values, ["bbl", "_split"], "left").withColumns({
        "coordinates_filled": ~usable & F.col("_lat").isNotNull(), "borough_filled": F.col("borough").isNull() & F.col("_borough").isNotNull()})
    filled = filled.withColumns({
        "latitude": F.when(F.col("coordinates_filled"), F.col("_lat")).otherwise(F.col("latitude")),
        "longitude": F.when(F.col("coordinates_filled"), F.col("_lon")).otherwise(F.col("longitude")),
        "borough": F.coalesce("borough", "_borough")})
    whole = inspections.where(~lacking).withColumns({"coordinates_filled": F.lit(False), "borough_filled": F.lit(False)})
    return whole.unionByName(filled.select(whole.columns))
