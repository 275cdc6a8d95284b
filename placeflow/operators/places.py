"""Joins of places by their distance on the earth.

Positions are put into cubes around the earth's centre instead of cells of latitude and
longitude. Cubes have no poles and no longitude 180, and the straight line between two
positions grows with their distance on the ground.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0088
#: Sizes of cubes, as halvings of the cube around the earth; the smallest are 1.6 km wide.
LEVELS = (2, 5, 8, 11, 13)
#: Cubes of this size or larger are few (the surface meets under 25,000 of them).
FEW_CUBES = 5
#: What rounding may add to a squared line; the earth's radius is 1.
ROUNDING = 1e-12
AXES = ("x", "y", "z")


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether coordinates are numbers within their ranges."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere of the earth's mean radius."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin(F.radians(other_lon - lon) / 2), 2
    )
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _with_axes(places: DataFrame) -> DataFrame:
    """Places with their position x, y, z on a sphere of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    )


def _cube(level: int, shift: tuple[Column, ...] | None = None) -> Column:
    """Number of the cube of a level that holds (x, y, z), or of one ``shift`` beside it."""
    side = 2**level
    at = [F.least(F.floor((F.col(c) + 1) * (side / 2)), F.lit(side - 1)) + 1 for c in AXES]
    if shift:
        at = [a + s for a, s in zip(at, shift)]
    # Numbers leave room for a cube on either side of the outermost ones.
    return ((at[0] * (side + 2) + at[1]) * (side + 2) + at[2]).cast("bigint")


def _cubes(places: DataFrame, level: int, above: int) -> DataFrame:
    """The cubes that hold places: the box around these, one place, and the cube above."""
    return places.groupBy(_cube(level).alias("cube")).agg(
        F.min(_cube(above)).alias("above"),
        *[F.min(c).alias(f"{c}0") for c in AXES],
        *[F.max(c).alias(f"{c}1") for c in AXES],
        F.min(F.struct(*AXES)).alias("one"),
    )


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct (lat, lon) of ``points`` with the nearest place, its ``distance_km``
    and the place's other columns; of equally near places, the one with the smallest
    ``rank``.

    The search goes from large cubes to small ones. A cube is left out as soon as another
    one is sure to hold a nearer place. That leaves a few cubes for each point, wherever it
    is and however many places there are, and at the end the few places in the smallest.
    Points and places outside the ranges of coordinates take no part.
    """
    valid = on_earth(F.col("lat"), F.col("lon"))
    wanted = _with_axes(points.where(valid).select("lat", "lon").distinct())
    others = [c for c in places.columns if c not in ("lat", "lon", "rank")]
    first = places.where(valid).groupBy("lat", "lon").agg(F.min(F.struct("rank", *others)).alias("place"))
    first = _with_axes(first).checkpoint()

    above = 0
    left = wanted.withColumn("cube", _cube(above))
    for level in LEVELS:
        cubes = _cubes(first, level, above)
        if level <= FEW_CUBES:
            cubes = F.broadcast(cubes)
        # Squared lines to the nearest corner of the box, and to one place inside it.
        least = sum(F.pow(F.greatest(F.col(f"{c}0") - F.col(c), F.col(c) - F.col(f"{c}1"), F.lit(0.0)), 2) for c in AXES)
        most = sum(F.pow(F.col(f"one.{c}") - F.col(c), 2) for c in AXES)
        below = left.withColumnRenamed("cube", "above").join(cubes, "above")
        found = below.groupBy("lat", "lon", *AXES).agg(
            F.min(most).alias("most"), F.collect_list(F.struct("cube", least.alias("least"))).alias("cubes")
        )
        near = F.filter("cubes", lambda c: c["least"] <= F.col("most") + ROUNDING)
        left = found.select("lat", "lon", *AXES, F.explode(F.transform(near, lambda c: c["cube"])).alias("cube"))
        above = level
    there = first.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "place", _cube(above).alias("cube"))
    far = distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    best = left.join(there, "cube").groupBy("lat", "lon").agg(F.min(F.struct(far.alias("km"), "place")).alias("best"))
    return best.select("lat", "lon", F.col("best.km").alias("distance_km"), *[f"best.place.{c}" for c in others])


def places_within(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Every pair of a point and a place at most ``radius_km`` apart, with ``distance_km``.

    Both sides have lat and lon, and otherwise different column names. Each point looks
    into the cubes that a sphere of this radius around it can meet. These are two in each
    direction, as cubes are at least as wide as the sphere.
    """
    # Straight lines are shorter than the way on the ground, never longer.
    line = 2 * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) + 1e-9
    level = max(0, min(20, math.floor(math.log2(1 / line))))
    side = F.lit(2.0**level / 2)
    valid = on_earth(F.col("lat"), F.col("lon"))
    # The half of its cube that a point lies in says which neighbours can be in reach.
    towards = []
    for c in AXES:
        inside = (F.col(c) + 1) * side - F.floor((F.col(c) + 1) * side)
        towards.append(F.when(inside < 0.5, -1).otherwise(1))
    near = F.explode(F.sequence(F.lit(0), F.lit(7)))
    looks = _with_axes(points.where(valid)).withColumn("n", near)
    shift = tuple(F.getbit(F.col("n"), F.lit(k)).cast("int") * t for k, t in enumerate(towards))
    looks = looks.withColumn("cube", _cube(level, shift)).drop("n", *AXES)
    there = _with_axes(places.where(valid)).withColumn("cube", _cube(level)).drop(*AXES)
    there = there.withColumnsRenamed({"lat": "lat2", "lon": "lon2"})
    pairs = looks.join(there, "cube").withColumn(
        "distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    )
    return pairs.where(F.col("distance_km") <= radius_km).drop("cube", "lat2", "lon2")


def nearest_listed_city(networks: DataFrame, records: DataFrame, capacities: DataFrame) -> DataFrame:
    """Each network with the nearest city record, whatever its label says.

    ``networks`` comes from ``located_networks``, ``records`` has rank, city, state, lat and
    lon, ``capacities`` comes from ``detail_capacity``. Networks without a position on the
    earth are left out. ``capacity`` is null if the network has no valid detail.
    """
    cities = nearest_place(networks, records.select("rank", "city", "state", "lat", "lon"))
    return (
        networks.join(cities, ["lat", "lon"])
        .join(capacities.select("network_id", "capacity"), "network_id", "left")
        .select("network_id", "label", "city", "state", "distance_km", "capacity")
    )


def bike_reach(records: DataFrame, stations: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Each city record on the earth with the stations at most ``radius_km`` away: their
    number, their docks and the distance to the nearest one.

    ``stations`` has lat, lon and capacity, one row per station. Stations and cities at one
    position are paired once.
    """
    cities = records.where(on_earth(F.col("lat"), F.col("lon"))).select("city", "state", "pop", "lat", "lon")
    docks = stations.groupBy("lat", "lon").agg(F.count("*").alias("n"), F.sum("capacity").alias("docks"))
    spots = cities.select("lat", "lon", F.struct("lat", "lon").alias("spot")).distinct()
    found = (
        places_within(spots, docks, radius_km)
        .groupBy("spot")
        .agg(
            F.sum("n").alias("n_stations"), F.sum("docks").alias("capacity"), F.min("distance_km").alias("nearest_km")
        )
        .select("spot.*", "n_stations", "capacity", "nearest_km")
    )
    return cities.join(found, ["lat", "lon"], "left").select(
        "city",
        "state",
        "pop",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_stations", "capacity")],
        "nearest_km",
    )
