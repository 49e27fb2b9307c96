"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the smallest node it reaches.

    Every node points to a smaller one, at first its smallest neighbour.  In a pass,
    a node takes the least of what its neighbours' parents point to, and hands that
    on to its own parent, so whole trees join at once and long chains need few
    passes.  A pass ends in a checkpoint; only whether a node still moved is asked.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    state = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("parent")
    ).checkpoint()
    while True:
        above = state.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = state.join(above, "parent").select("node", "parent", "grand")
        near = (
            ends.join(known.select(F.col("node").alias("b"), "grand"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("near"))
        )
        offers = known.join(near, "node")
        own = offers.select("node", F.least("grand", "near").alias("offer"), F.col("parent").alias("before"))
        handed_on = offers.select(F.col("parent").alias("node"), F.col("near").alias("offer"), F.lit(None).cast("long").alias("before"))
        moved = own.unionByName(handed_on).groupBy("node").agg(F.min("offer").alias("parent"), F.max("before").alias("before")).checkpoint()
        state = moved.select("node", "parent")
        if moved.where("parent <> before").isEmpty():
            return state.withColumnRenamed("parent", "component")
