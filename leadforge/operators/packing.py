"""Batches of bounded length over a total order of rows, cut as a loop over all rows would, but in parallel.

Running totals tell, for every row, where a batch that began there would end.  Which rows do
begin a batch follows by pointer jumping: each round doubles the number of batches looked
ahead.  No task sees more than its own share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root


def running_total(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows up to and including each, in a total ``order``."""
    checkpoint_root(df.sparkSession)
    tagged = df.withColumn("_value", value).sort(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_at", 33))
    # One row per partition.
    totals = tagged.groupBy("_part").agg(F.sum("_value").alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_before") + F.sum("_value").over(within))
    return summed.drop("_value", "_at", "_part", "_before")


def bounded_batches(rows: DataFrame, group: str, key: str, length: str, most: int) -> DataFrame:
    """``rows`` with batch and pos (both from 1) and batch_length.

    Within each ``group``, rows are taken in order of ``key``, which is unique there.  A row
    joins the current batch if the batch's lengths then sum to at most ``most``, and begins
    the next otherwise.  A longer row is a batch of its own.
    """
    order = [F.col(group), F.col(key)]
    placed = running_total(running_total(rows, order, F.lit(1), "_i"), order, F.col(length), "_end").withColumn("_begin", F.col("_end") - F.col(length)).checkpoint()
    groups = placed.groupBy(group).agg(F.min("_i").alias("_first"), F.max("_i").alias("_last"))
    # How many rows end within the bound of each row's batch: both kinds of places in one order.
    ends = placed.select(F.col("_end").alias("_at"), F.lit(0).alias("_asks"), F.lit(None).cast("long").alias("_i"), F.lit(None).cast("string").alias("_group"))
    asks = placed.select((F.col("_begin") + most).alias("_at"), F.lit(1), "_i", F.col(group).cast("string"))
    counted = running_total(ends.union(asks), [F.col("_at"), F.col("_asks"), F.col("_i")], 1 - F.col("_asks"), "_within").filter("_asks = 1")
    past = F.greatest(F.col("_i") + 1, F.col("_within") + 1)
    jumps = counted.join(groups.select(F.col(group).cast("string").alias("_group"), "_last"), "_group").select(
        F.col("_i").alias("a"), F.least(past, F.col("_last") + 1).alias("b"), "_last"
    ).filter("b <= _last").select("a", "b").checkpoint()

    begins = groups.select(F.col("_first").alias("a")).checkpoint()
    while not jumps.isEmpty():
        more = begins.join(jumps, "a").select(F.col("b").alias("a"))
        begins = begins.union(more).distinct().checkpoint()
        jumps = jumps.join(jumps.select(F.col("a").alias("b"), F.col("b").alias("c")), "b").select("a", F.col("c").alias("b")).checkpoint()

    flagged = placed.join(begins.select(F.col("a").alias("_i"), F.lit(1).alias("_new")), "_i", "left")
    numbered = running_total(flagged, order, F.coalesce("_new", F.lit(0)), "_batch").checkpoint()
    whole = numbered.groupBy("_batch").agg(F.min("_i").alias("_from"), F.sum(length).cast("long").alias("batch_length"))
    first = numbered.groupBy(group).agg(F.min("_batch").alias("_before"))
    return numbered.join(whole, "_batch").join(first, group).select(
        *rows.columns, (F.col("_batch") - F.col("_before") + 1).alias("batch"), (F.col("_i") - F.col("_from") + 1).cast("int").alias("pos"), "batch_length"
    )
