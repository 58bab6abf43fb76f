"""Nearest place on the globe without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordlys.session import stored

EARTH_KM = 6371.0
# Edge of the first grid's cells; each further grid is four times as coarse.
FIRST_CELL_KM = 10.0


def valid_place(lat: str, lon: str) -> Column:
    """Whether both coordinates are numbers within their range."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(lat: str, lon: str, size: float) -> list[Column]:
    """Cell of a place in a grid of cubes through the globe."""
    level = F.cos(F.radians(lat)) * EARTH_KM
    axes = (level * F.cos(F.radians(lon)), level * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_KM)
    return [F.floor(axis / size).cast("int") for axis in axes]


def nearest_place(places: DataFrame, targets: DataFrame, first_cell_km: float = FIRST_CELL_KM) -> DataFrame:
    """(id, target, distance_km): the nearest target of each place.

    ``places`` holds unique (id, lat, lon), ``targets`` (target, lat, lon); rows
    without valid coordinates take no part. Of equally near targets the smallest
    wins. Places meet the targets of their own and the neighbouring cells, which
    hold every target within one cell's edge. Places without a target that near
    go on to a coarser grid, whose last level spans the globe.
    """
    targets = stored(targets.where(valid_place("lat", "lon")).groupBy("lat", "lon")
                     .agg(F.min("target").alias("target")))
    waiting = stored(places.where(valid_place("lat", "lon")).select("id", "lat", "lon"))
    found = waiting.select("id", F.lit(None).cast(targets.schema["target"].dataType).alias("target"),
                           F.lit(None).cast("double").alias("distance_km")).limit(0)
    if targets.isEmpty():
        return found
    size = first_cell_km
    while not waiting.isEmpty():
        x, y, z = _cell("lat", "lon", size)
        near = waiting
        for name, own in (("x", x), ("y", y), ("z", z)):
            near = near.withColumn(name, F.explode(F.sequence(own - 1, own + 1)))
        cells = targets.select("target", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"),
                               x.alias("x"), y.alias("y"), z.alias("z"))
        away = distance_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"))
        best = stored(near.join(cells, ["x", "y", "z"]).groupBy("id")
                      .agg(F.min(F.struct(away.alias("km"), "target")).alias("best"))
                      .where(F.col("best.km") < size))
        found = found.unionByName(best.select("id", "best.target", F.col("best.km").alias("distance_km")))
        waiting = stored(waiting.join(best, "id", "left_anti"))
        size *= 4
    return found
