"""Where in a scored market a new cafe would find the most residents per cafe.

Places are points of a sphere in three dimensions, dealt into cubes as wide as
the search radius: everything in reach lies in a place's own cube or one of its
neighbours, at the poles and across the 180th meridian too.
"""

from __future__ import annotations

from math import sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.parsing import normalize_code

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")


def has_position() -> Column:
    """Whether lat and lon are finite and in range."""
    return F.coalesce(F.abs("lat").between(0, 90) & F.abs("lon").between(0, 180), F.lit(False))


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def count_nearby(places: DataFrame, others: DataFrame, place_id: str, km: float) -> DataFrame:
    """(place_id, nearby): how many ``others`` lie within ``km`` by great-circle distance; places without any have no row.

    Others at the same point are counted before the join.
    """
    reach = 2 * sin(km / EARTH_KM / 2)  # length of the straight line through the sphere
    cell = lambda axis: F.floor(F.col(axis) / reach)
    spots = _on_sphere(others.where(has_position()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")))
    spots = spots.select("n", *(F.col(a).alias(f"o{a}") for a in _AXES), *(cell(a).alias(f"c{a}") for a in _AXES))
    around = _on_sphere(places.where(has_position())).select(place_id, *_AXES)
    for a in _AXES:
        around = around.withColumn(f"c{a}", F.explode(F.sequence(cell(a) - 1, cell(a) + 1)))
    apart = F.sqrt(sum(((F.col(a) - F.col(f"o{a}")) ** 2 for a in _AXES), F.lit(0.0)))
    met = around.join(spots, [f"c{a}" for a in _AXES]).where(2 * EARTH_KM * F.asin(F.least(apart / 2, F.lit(1.0))) <= km)
    return met.groupBy(place_id).agg(F.sum("n").alias("nearby"))


def opening_sites(score: DataFrame, towns: DataFrame, cafes: DataFrame, km: float = 10.0) -> DataFrame:
    """The towns of every scored market, ranked by residents per cafe once one more has opened.

    A town without a position or population has no figure and ranks last;
    ties go to the smaller town_id.
    """
    ours = towns.withColumn("country_id", normalize_code("area_code")).join(score.select("country_id", "market_rank"), "country_id")
    counted = ours.join(count_nearby(ours, cafes, "town_id", km), "town_id", "left")
    n_cafes = F.when(has_position(), F.coalesce("nearby", F.lit(0)))
    sized = counted.withColumn("n_cafes", n_cafes).withColumn("residents_per_cafe", F.col("population") / (F.col("n_cafes") + 1))
    order = Window.partitionBy("country_id").orderBy(F.desc_nulls_last("residents_per_cafe"), "town_id")
    return sized.select("country_id", "market_rank", "town_id", "town_name", "population", "n_cafes", "residents_per_cafe",
                        F.row_number().over(order).cast("bigint").alias("town_rank"))
