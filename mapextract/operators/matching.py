"""Finding points near others on the sphere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapextract.functions.geo import EARTH_RADIUS_M, decode, great_circle

AXES = ("x", "y", "z")
#: Metres by which a search reaches too far, as positions in space are rounded.
SLACK = 0.01
#: Metres that two names of one position, such as both sides of the antimeridian, may seem to be apart.
ROUNDING = 1e-6


def in_space() -> dict[str, Column]:
    """A node's position in metres from the earth's centre, where neither the poles nor the antimeridian are special."""
    lat, lon = F.radians(decode("latitude")), F.radians(decode("longitude"))
    return {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def nodes_near(points: DataFrame, nodes: DataFrame, radius: float) -> DataFrame:
    """(id, node_id, metres): each node of ``nodes`` at most ``radius`` metres from one of ``points``, save that with its id.

    Both tables have id, latitude and longitude. Space is cut into cubes twice as wide as the radius, so a
    point looks into eight cubes at most and each node lies in one: a join on equal cubes finds every pair once.
    """
    reach = radius + SLACK
    cube = lambda place: F.floor(place / (2 * reach))
    looks = points.select("id", "latitude", "longitude", *[c.alias(a) for a, c in in_space().items()])
    for axis in AXES:
        cubes = F.explode(F.sequence(cube(F.col(axis) - reach), cube(F.col(axis) + reach)))
        looks = looks.withColumn(axis, cubes)
    held = nodes.select(
        F.col("id").alias("node_id"), F.col("latitude").alias("node_latitude"), F.col("longitude").alias("node_longitude"),
        *[cube(c).alias(a) for a, c in in_space().items()],
    )
    metres = great_circle(decode("latitude"), decode("longitude"), decode("node_latitude"), decode("node_longitude"))
    near = looks.join(held, list(AXES)).where("id != node_id").select("id", "node_id", metres.alias("metres"))
    return near.where(F.col("metres") <= radius + ROUNDING).groupBy("id", "node_id").agg(F.min("metres").alias("metres"))
