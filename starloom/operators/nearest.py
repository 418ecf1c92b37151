"""Nearest neighbours on a sphere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir

EARTH_KM = 6371.0
#: Edges of the grid's cells, as parts of the radius: from about 3 km to the whole sphere.
CELLS = tuple(4.0**n / 2048 for n in range(7))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column, radius: float = EARTH_KM) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat, other_lat), (lon, other_lon))]
    part = half[0] * half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1] * half[1]
    return 2 * radius * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def nearest_neighbours(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of every point, by distance in whole metres, then by id.

    Takes unique ``id`` with ``lat`` and ``lon`` in degrees; returns ``id``, ``rank``, ``other_id`` and
    ``distance_km``.

    Points at one place are searched as one, and only its ``k + 1`` smallest ids can be anyone's
    neighbours. Places lie in a grid of cubes around the sphere, so neither the poles nor the 180th
    meridian are edges. A place is compared with its own and the adjoining cells; if fewer than ``k``
    neighbours are sure to be the nearest, it is searched again among cells four times as wide.
    """
    shared_dir(points.sparkSession)
    by_id = Window.partitionBy("lat", "lon").orderBy("id")
    known = points.select("id", F.col("lat") + 0.0, F.col("lon") + 0.0).toDF("id", "lat", "lon")
    numbered = known.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
    up, along = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(up) * F.cos(along), "y": F.cos(up) * F.sin(along), "z": F.sin(up)}
    places = numbered.groupBy("lat", "lon").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumns(axes).checkpoint()
    left, found = places.drop("ids"), []
    for edge in CELLS:
        cell = [F.floor(F.col(a) / edge) for a in axes]
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in cell]
        seekers = left
        for name, near in zip(("cx", "cy", "cz"), around, strict=True):
            seekers = seekers.withColumn(name, near)
        there = places.select(
            F.col("lat").alias("there_lat"), F.col("lon").alias("there_lon"), "ids", *[c.alias(n) for n, c in zip(("cx", "cy", "cz"), cell, strict=True)]
        )
        away = distance_km(F.col("lat"), F.col("lon"), F.col("there_lat"), F.col("there_lon"))
        pairs = seekers.join(there, ["cx", "cy", "cz"]).withColumn("distance_km", away)
        ranked = pairs.select("lat", "lon", "distance_km", F.explode("ids").alias("other_id")).withColumn(
            "_n", F.row_number().over(Window.partitionBy("lat", "lon").orderBy(F.round("distance_km", 3), "other_id"))
        )
        # One more than k, since a point finds itself.
        best = ranked.where(F.col("_n") <= k + 1).checkpoint()
        # Whatever lies closer than a cell's edge is in the cells that were searched.
        sure = 2 * EARTH_KM * F.asin(F.lit(min(1.0, edge / 2))) - 0.001
        done = best.groupBy("lat", "lon").agg(F.count("*").alias("n"), F.max("distance_km").alias("far"))
        if edge < 2:
            done = done.where((F.col("n") > k) & (F.col("far") <= sure))
        found.append(best.join(done.select("lat", "lon"), ["lat", "lon"], "left_semi"))
        left = left.join(done, ["lat", "lon"], "left_anti").checkpoint()
        if left.isEmpty():
            break
    lists = reduce(DataFrame.unionByName, found).groupBy("lat", "lon").agg(
        F.sort_array(F.collect_list(F.struct("_n", "other_id", "distance_km"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n["other_id"] != F.col("id")), 1, k)
    return (
        known.join(lists, ["lat", "lon"])
        .select("id", F.posexplode(others).alias("at", "n"))
        .select("id", (F.col("at") + 1).alias("rank"), "n.other_id", "n.distance_km")
    )
