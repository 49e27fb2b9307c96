"""Broadcast behind a size check.

A join side is broadcast only when it is materialized and measured first and
its data stays within a stated number of bytes; beyond that the join stays a
shuffle join.  The side is checkpointed before it is measured, so the
measurement and the join read the same rows and the measurement does not
recompute its lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.session import checkpoint_root

# Largest side that is broadcast: every executor holds a copy.
DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Data bytes of a row: UTF-8 length of text columns, 8 bytes for any other field."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8)
        for f in df.schema.fields
    ]
    return reduce(lambda a, b: a + b, sizes, F.lit(0))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``df`` materialized, with a broadcast hint when its data is at most ``max_bytes``."""
    checkpoint_root(df.sparkSession)
    held = df.checkpoint(eager=True)
    measured = held.agg(F.sum(_row_bytes(held).cast("long")).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(held) if measured <= max_bytes else held
