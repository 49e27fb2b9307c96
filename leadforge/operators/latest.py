"""Latest-row-per-key selection as an aggregate.

``max`` over a struct whose leading fields are the ordering keys picks the winning
row per key.  Being an ordinary aggregate it is computed partially on the map
side, so a key holding a large share of the rows is reduced before the shuffle
instead of being sorted whole in one task, as a window would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns must be non-null for a total order (ties broken by the
    later ones).  ``extra`` adds aggregates over all rows of the key.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in payload],
    )
    aggs = [F.max(packed).alias("_winner")]
    extra = dict(extra or {})
    aggs += [e.alias(n) for n, e in extra.items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys, *[F.col("_winner")[c].alias(c) for c in payload], *list(extra)
    )
