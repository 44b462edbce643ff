"""Nearest points on the globe, found through a grid instead of comparing all pairs.

Points lie on a sphere of radius 1, in a grid of cubes. Whatever is nearer to a
point than the side of a cube lies in its cube or in one of the 26 around it.
Points that don't find enough others so near are asked again in a coarser
grid; these are the few that lie apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0

#: Sides of the cubes: the first is 640 m, the last one takes in the whole globe.
SIDES = tuple(1e-4 * 8**i for i in range(6))


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance along a great circle, by the haversine formula."""
    turn = F.sin(F.radians(lat_b - lat_a) / 2) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(
        F.radians(lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(turn, F.lit(1.0))))


def nearest(points: DataFrame, k: int, within_km: float | None = None) -> DataFrame:
    """The ``k`` nearest others of each point, by distance and then id; fewer if fewer exist.

    points: ``sensor_id``, ``lon``, ``lat``; points without a position have no
    neighbours and are nobody's. within_km: leaves out what lies farther
    away. Columns: sensor_id, neighbour, rank, distance_km.
    """
    placed = points.where("lon IS NOT NULL AND lat IS NOT NULL").select(
        "sensor_id", "lon", "lat",
        (F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"),
        (F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"), F.sin(F.radians("lat")).alias("z")).checkpoint()
    # A straight line through the globe, a little longer than the distance asked for.
    sides = SIDES if within_km is None else (2 * math.sin(min(within_km / EARTH_KM, math.pi) / 2) * (1 + 1e-6) + 1e-12,)
    open_points, found = placed, None
    for side in sides:
        last = side == sides[-1]
        cubes = {f"c{axis}": F.floor(F.col(axis) / side) for axis in "xyz"}
        asked = open_points.withColumns(cubes)
        for axis in cubes:
            asked = asked.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
        others = placed.withColumns(cubes).select(
            F.col("sensor_id").alias("neighbour"), *cubes, *[F.col(c).alias(f"to_{c}") for c in ("lon", "lat", "x", "y", "z")])
        line = F.sqrt(sum((F.col(axis) - F.col(f"to_{axis}")) ** 2 for axis in "xyz"))
        pairs = asked.join(others, list(cubes)).where((F.col("sensor_id") != F.col("neighbour")) & (F.lit(side >= 2) | (line <= side)))
        distance = great_circle_km(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
        order = Window.partitionBy("sensor_id").orderBy("distance_km", "neighbour")
        ranked = pairs.select("sensor_id", "neighbour", distance.alias("distance_km")).where(
            F.lit(True) if within_km is None else F.col("distance_km") <= within_km)
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()
        done = ranked.where(F.col("rank") == k).select("sensor_id")
        part = ranked if last else ranked.join(done, "sensor_id", "left_semi")
        found = part if found is None else found.unionByName(part)
        open_points = open_points.join(done, "sensor_id", "left_anti")
        if last or open_points.isEmpty():
            return found.select("sensor_id", "neighbour", "rank", "distance_km")
    return found
