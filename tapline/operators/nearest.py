"""The nearest other place on a sphere, found exactly and without comparing all pairs.

Places become points in space, where the straight distance orders them as
the one along the surface does, and neither a meridian nor the poles are
special. Space is cut into cubes. All points within one cube's width of a
point lie in its cube or the 26 around it, so a neighbour found that near is
the nearest one. Points without one look again with wider cubes, until a cube
spans the whole sphere. A point only still looks if it is remote, so few
points meet a crowded cube in each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Width of the first cubes in earth radii (about 300 m), and how much wider each round's are.
FIRST_WIDTH, WIDENING = 5e-5, 4.0
AXES = ("x", "y", "z")


def _around(value: Column) -> Column:
    return F.array(value - 1, value, value + 1)


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in km along the surface, for coordinates in degrees."""
    half = F.pow(F.sin(F.radians(lat - other_lat) / 2), F.lit(2)) + (
        F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(lon - other_lon) / 2), F.lit(2))
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_places(places: DataFrame) -> DataFrame:
    """``id, nearest_id, distance_km`` for every row of ``places(id, latitude, longitude)`` with both coordinates.

    Ids are unique. Of equally near places (to the micrometre) the smallest id
    counts. A single place has no nearest one.
    """
    located = places.where("id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "id", F.col("latitude").alias("lat"),
        F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude")).alias("lon"),
    ).withColumns({"lat": F.col("lat") + 0.0, "lon": F.col("lon") + 0.0})
    spots = located.groupBy("lat", "lon").agg(F.min("id").alias("spot_id"), F.count(F.lit(1)).alias("n"))
    here = located.join(spots, ["lat", "lon"]).checkpoint()
    shared = here.where("n > 1")
    second = shared.where("id != spot_id").groupBy("spot_id").agg(F.min("id").alias("second_id"))
    found = shared.join(second, "spot_id").select(
        "id", F.when(F.col("id") == F.col("spot_id"), F.col("second_id")).otherwise(F.col("spot_id")).alias("nearest_id"),
        F.lit(0.0).alias("distance_km"),
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    points = here.where("id = spot_id").select(
        "id", "lat", "lon", "n", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    ).checkpoint()
    looking, width = points.where("n = 1"), FIRST_WIDTH
    while not looking.isEmpty():
        cube = [F.floor(F.col(axis) / width).alias(f"cube_{axis}") for axis in AXES]
        asking = looking.select("*", *cube)
        for axis in AXES:
            asking = asking.withColumn(f"cube_{axis}", F.explode(_around(F.col(f"cube_{axis}"))))
        others = points.select(F.col("id").alias("other_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), *cube)
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        best = (
            asking.join(others, [f"cube_{axis}" for axis in AXES]).where("id != other_id").withColumn("km", distance)
            .groupBy("id").agg(F.min(F.struct(F.round("km", 9).alias("rounded"), "other_id", "km")).alias("best"))
        )
        # a chord as long as a cube is wide spans a slightly longer arc, so this bound is safe
        sure = best.where((F.col("best.km") <= width * EARTH_RADIUS_KM) | F.lit(width >= 2)).select(
            "id", F.col("best.other_id").alias("nearest_id"), F.col("best.km").alias("distance_km")
        ).checkpoint()
        found = found.unionByName(sure)
        looking = looking.join(sure, "id", "left_anti").checkpoint()
        if width >= 2:
            found = found.unionByName(looking.select("id", F.lit(None).cast("string").alias("nearest_id"), F.lit(None).cast("double").alias("distance_km")))
            break
        width *= WIDENING
    return found
