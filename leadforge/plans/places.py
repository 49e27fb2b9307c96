"""Places of locations that have no answer of their own: by the nearest spelling or the nearest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators.nearest import nearest_places
from leadforge.operators.spelling import nearest_spellings
from leadforge.plans.locations import geocode, region_answers
from leadforge.sources.tables import Tables

LEAST_SIMILARITY = 0.7


def places_by_spelling(lookups: DataFrame, t: Tables) -> DataFrame:
    """``lookups`` with the answered address nearest to their lookup text: match, similarity and its place_id."""
    answered = geocode(t).filter(F.col("status") == "OK").groupBy(F.col("FullPostalAddress").alias("match")).agg(F.min("place_id").alias("place_id"))
    found = nearest_spellings(lookups.select(F.col("lookup").alias("text")), answered.select(F.col("match").alias("text")), LEAST_SIMILARITY)
    places = found.join(answered, "match").withColumnRenamed("text", "lookup")
    return lookups.join(places, "lookup", "left").select(*lookups.columns, "match", "similarity", "place_id")


def region_by_neighbour(spark: SparkSession, root: str) -> DataFrame:
    """Region of every location with coordinates but no valid region answer, from its nearest neighbour that has one."""
    t = Tables(spark, root)
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    placed = geocode(t).filter(on_globe).select("LocationID", "latitude", "longitude").distinct()
    regions = region_answers(t).select("LocationID", F.col("Classification").alias("region"))
    rows = placed.join(regions, "LocationID", "left").checkpoint()
    asked = rows.filter("region IS NULL").drop("region")
    # The coordinates of a virtual site say nothing about where it is.
    known = rows.filter("region <> 'Virtual'").select("latitude", "longitude", F.col("LocationID").alias("neighbour"))
    near = nearest_places(asked, known).join(regions.withColumnRenamed("LocationID", "neighbour"), "neighbour")
    return asked.join(near, ["latitude", "longitude"], "left").select("LocationID", "latitude", "longitude", "neighbour", "region", "distance_km")
