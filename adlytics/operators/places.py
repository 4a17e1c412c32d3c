"""Business areas at the place nearest to an event, by a grid through the sphere.

Longitudes meet at the poles and jump at the 180th meridian.  A grid of cubes
through the globe has neither problem: points less than a cube's side apart
always lie in the same or in touching cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.text import not_blank
from adlytics.sources.snapshots import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Places whose distances differ by less count as equally near.
TIE_KM = 0.001
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def point(longitude: Column, latitude: Column) -> Column:
    """``struct<lon, lat>`` of two plain decimal numbers within range and not both 0, else NULL."""
    texts = (longitude, latitude)
    lon, lat = (F.when(t.rlike(rf"\A{_NUMBER}\z"), t.try_cast("double")) for t in texts)
    usable = (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))
    return F.when(usable, F.struct(lon.alias("lon"), lat.alias("lat")))


def area_places(pois: DataFrame) -> DataFrame:
    """Distinct ``(place, area)`` from POIs with their response's ``location``."""
    area, sides = F.col("businessarea"), F.split("location", ",", -1)
    place = F.when(F.size(sides) == 2, point(F.get(sides, F.lit(0)), F.get(sides, F.lit(1))))
    usable = pois.where(not_blank(area) & (area != "[]")).select(place.alias("place"), area.alias("area"))
    return usable.where("place is not null").distinct()


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two points."""
    lon_a, lat_a, lon_b, lat_b = (F.radians(f"{p}.{c}") for p in (a, b) for c in ("lon", "lat"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _axes(p: str) -> list[Column]:
    """Where the point lies in the globe: km from its centre along three axes."""
    lon, lat = F.radians(f"{p}.lon"), F.radians(f"{p}.lat")
    return [axis * EARTH_KM for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _in_cubes(points: DataFrame, km: float) -> DataFrame:
    """Each point with the cube ``(x, y, z)`` that holds it, for a search within ``km``."""
    return points.select("point", *(F.floor(a / (2 * km)).alias(x) for a, x in zip(_axes("point"), "xyz", strict=True)))


def _near_cubes(places: DataFrame, km: float) -> DataFrame:
    """Each place in all eight cubes that may hold a point within ``km``: cubes are twice as wide, so two along each axis."""
    spread = places.select("place", *(F.floor((a - km) / (2 * km)).alias(x) for a, x in zip(_axes("place"), "xyz", strict=True)))
    for axis in "xyz":
        spread = spread.withColumn(axis, F.explode(F.array(F.col(axis), F.col(axis) + 1)))
    return spread


def nearest_areas(points: DataFrame, places: DataFrame, max_km: float = 20.0, first_km: float = 1.25, step: float = 4.0) -> DataFrame:
    """``(point, area)``: the areas at the nearest place of each distinct ``point``, if within ``max_km``.

    The search widens: points with a place within ``first_km`` are settled in
    fine cubes, and only the others look ``step`` times further.  So where
    places lie close together, a point meets few of them.
    """
    ensure_checkpoint_dir(points.sparkSession)
    todo, places = points.select("point").distinct().checkpoint(), places.checkpoint()
    found, reach = None, min(first_km, max_km)
    while True:
        settled = _within(todo, places, reach).checkpoint()
        made = settled.select("point", "area")
        found = made if found is None else found.unionByName(made)
        if reach >= max_km:
            return found.distinct()
        todo = todo.join(settled.select("point").distinct(), "point", "left_anti")
        reach = min(reach * step, max_km)


def _within(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """The areas of each point's nearest place within ``km``, and of places that tie with it.

    Pairs of points and places are many where places lie close together.  So
    they are only streamed, first for the least distance of each point and then
    for the places at that distance, and never shuffled or sorted.
    """
    reach = km * 1.000001 + 2 * TIE_KM  # leaves room for rounding
    spots = _near_cubes(places.select("place").distinct(), reach)
    cubes = _in_cubes(points, reach).join(spots, ["x", "y", "z"]).where(_km_north() <= reach)
    least = cubes.groupBy("x", "y", "z", "point").agg(F.min(distance_km("point", "place")).alias("least")).where(F.col("least") <= km)
    limit = F.col("least") + TIE_KM
    nearest = least.join(spots, ["x", "y", "z"]).where((_km_north() <= limit + TIE_KM) & (distance_km("point", "place") <= limit))
    return nearest.select("point", "place").join(places, "place").select("point", "area")


def _km_north() -> Column:
    """How far place and point are apart from north to south: a quick lower bound of their distance."""
    return F.abs(F.radians(F.col("point.lat") - F.col("place.lat"))) * EARTH_KM


def business_area_tags(log: DataFrame, places: DataFrame, max_km: float = 20.0) -> DataFrame:
    """``(sessionid, tag, weight)``: each event's nearest business areas; repeated events repeat."""
    events = log.select("sessionid", point(F.col("longing"), F.col("lat")).alias("point")).where("point is not null")
    areas = nearest_areas(events, places, max_km)
    return events.join(areas, "point").select("sessionid", F.col("area").alias("tag"), F.lit(1).cast("bigint").alias("weight"))
