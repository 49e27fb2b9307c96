"""Fixed-size request batches over a total row order, without a global window.

A window with no partition key would pull every row into one task.  Instead the
rows are range-sorted, each row gets (partition, position in partition) from
``monotonically_increasing_id``, the sorted frame is checkpointed so those stay
fixed, and a tiny table of per-partition row counts (one row per partition, a
proven size bound) gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def dense_index(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Add a 0-based dense index ``name`` following ``order`` (ties in any order)."""
    checkpoint_root(df.sparkSession)
    tagged = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).drop(
        "_mid", "_pid", "_off"
    )


def assign_batches(df: DataFrame, order: list[Column], size: int = 20) -> DataFrame:
    """Add batch (0-based), pos (1-based) and batch_size for batches of ``size`` rows."""
    indexed = dense_index(df, order, "_i")
    # The row total is one number, attached as a one-row broadcast on a constant key.
    total = indexed.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    out = indexed.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")
    batch = F.floor(F.col("_i") / size).cast("bigint")
    last_size = F.col("_total") - batch * size
    return out.select(
        *df.columns,
        batch.alias("batch"),
        ((F.col("_i") % size) + 1).cast("int").alias("pos"),
        F.least(F.lit(size).cast("bigint"), last_size).cast("int").alias("batch_size"),
    )
