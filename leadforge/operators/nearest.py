"""Nearest places on the globe by two grids that are refined together.

Places are points on a unit sphere in space, so neither the date line nor the poles are
borders.  Cells of places that ask are paired with cells of known places.  Each round cuts
both into smaller cells and drops the pairs that can't hold a nearest neighbour, since
another cell is closer throughout.  Places are compared one by one only once few pairs of
them are left, however far from or close to each other they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root

RADIUS_KM = 6371.0
TIE_KM = 0.001
FINEST = 20  # halvings of the radius; the smallest cells are six metres wide
COMPARED_PER_PLACE = 50


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda x: F.pow(F.sin(F.radians(x) / 2), 2)
    h = half(lat_a - lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a - lon_b)
    return 2 * RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _with_point(places: DataFrame) -> DataFrame:
    """``places`` with the smallest cell that each lies in, as a number for each axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return places.withColumn("point", F.array(*[F.floor((at + 1) * 2**FINEST).cast("long") for at in axes]))


def _cell(level: int) -> Column:
    return F.transform("point", lambda at: F.shiftright(at, FINEST - level))


def _closest_cells(pairs: DataFrame, level: int) -> DataFrame:
    """``pairs`` of cells (a, k) without those in which every place of k is farther from a than another cell's."""
    apart = [F.abs(F.get("a", i) - F.get("k", i)) for i in range(3)]
    length = lambda sides: F.sqrt(sum((side * side for side in sides[1:]), sides[0] * sides[0]).cast("double"))
    least = length([F.greatest(side - 1, F.lit(0)) for side in apart])
    most = F.min(length([side + 1 for side in apart])).over(Window.partitionBy("a"))
    slack = (TIE_KM / RADIUS_KM + 1e-9) * 2**level  # neighbours that tie with the nearest stay
    return pairs.withColumn("least", least).withColumn("most", most).filter(F.col("least") <= F.col("most") + slack).drop("least", "most")


def nearest_places(asked: DataFrame, known: DataFrame, compared_per_place: int = COMPARED_PER_PLACE) -> DataFrame:
    """latitude, longitude, neighbour and distance_km: the nearest of ``known`` to each place in ``asked``.

    Both hold latitude and longitude; ``known`` also a neighbour, its sortable name.  Of
    neighbours less than a metre farther away than the nearest, the first by name counts.
    Places without coordinates have no row, and none has one if nothing is known.  Cells are
    refined until at most ``compared_per_place`` pairs of places are left per place.
    """
    checkpoint_root(asked.sparkSession)
    # Places at the same spot are looked up once, and answer once.
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    known = _with_point(known.filter(placed).groupBy("latitude", "longitude").agg(F.min("neighbour").alias("neighbour"))).checkpoint()
    asked = _with_point(asked.filter(placed).select("latitude", "longitude").distinct()).checkpoint()
    most_pairs = compared_per_place * (asked.count() + known.count())

    # The coarsest cells are as wide as the radius: three along each axis at most.
    level, every = 0, F.array(*[F.lit(k).cast("long") for k in range(3)])
    pairs = asked.select(_cell(0).alias("a")).distinct()
    for axis in "xyz":
        pairs = pairs.withColumn(axis, F.explode(every))
    pairs = pairs.select("a", F.array("x", "y", "z").alias("k"))
    while True:
        left = pairs.join(asked.groupBy(_cell(level).alias("a")).agg(F.count("*").alias("asking")), "a").join(
            known.groupBy(_cell(level).alias("k")).agg(F.count("*").alias("answering")), "k"
        )
        pairs = _closest_cells(left, level).checkpoint()
        if level == FINEST or (pairs.agg(F.sum(F.col("asking") * F.col("answering"))).first()[0] or 0) <= most_pairs:
            break
        level += 1
        for side, places in (("a", asked), ("k", known)):
            parts = places.select(_cell(level - 1).alias(side), _cell(level).alias("part")).distinct()
            pairs = pairs.join(parts, side).drop(side).withColumnRenamed("part", side)
        pairs = pairs.select("a", "k")

    theirs = known.select(_cell(level).alias("k"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "neighbour")
    away = pairs.select("a", "k").join(asked.withColumn("a", _cell(level)), "a").join(theirs, "k").select(
        "latitude", "longitude", "neighbour", distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("km")
    )
    nearest = F.min("km").over(Window.partitionBy("latitude", "longitude"))
    tied = away.withColumn("nearest", nearest).filter(F.col("km") < F.col("nearest") + TIE_KM)
    best = tied.groupBy("latitude", "longitude").agg(F.min(F.struct("neighbour", "km")).alias("best"))
    return best.select("latitude", "longitude", "best.neighbour", F.col("best.km").alias("distance_km"))
