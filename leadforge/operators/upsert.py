"""Keyed upserts into a versioned Parquet table (no table format needed).

Each apply reads the newest complete version, merges the new batch by key with
a commutative, idempotent merge, and writes the next version beside it.  Because
the merge is a per-key aggregate over (old rows union new rows), applying the
same rows again, or any split of them in any order, gives the same table.

``upsert_keyed`` keeps two datasets per version: ``current`` (the winning row
per key) and ``ids`` (one row per key and id seen), so a count of distinct ids
per key stays exact under replays without gathering any key's ids in one place.
``current`` is written last, so a version counts only once both are complete.

Streams store each batch's reduced rows once, under the batch's id, and merge them
when the table is read, so a batch costs time in proportion to its own rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadforge.operators.latest import latest_rows
from leadforge.session import committed_subfolders

_KEYED_MARKER = "current/_SUCCESS"


def _versions(spark: SparkSession, path: str, marker: str = _KEYED_MARKER) -> list[int]:
    out = []
    for name in committed_subfolders(spark, path, marker):
        if name.startswith("v="):
            try:
                out.append(int(name[2:]))
            except ValueError:
                pass
    return sorted(out)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a stream batch's reduced rows in a new folder that carries the batch's id."""
    rows.write.parquet(f"{path.rstrip('/')}/{batch_id}-{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all batches that ``write_batch`` stored at ``path``, or None; the caller merges them.

    Of a batch that was replayed, one complete copy counts.
    """
    copies = {name.split("-")[0]: name for name in sorted(committed_subfolders(spark, path))}
    return spark.read.parquet(*[f"{path.rstrip('/')}/{name}" for name in copies.values()]) if copies else None


def read_keyed(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame, DataFrame] | None:
    """(current, ids) of the newest complete keyed version at ``path`` (below ``before``), or None."""
    versions = [v for v in _versions(spark, path, _KEYED_MARKER) if before is None or v < before]
    if not versions:
        return None
    folder = f"{path.rstrip('/')}/v={versions[-1]:08d}"
    return spark.read.parquet(f"{folder}/current"), spark.read.parquet(f"{folder}/ids")


def upsert_keyed(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    id_col: str,
    version: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge ``rows`` into the keyed table at ``path``; return the new (current, ids).

    current: per ``keys`` the row with the greatest ``order`` tuple; ids: the
    distinct (``keys``, ``id_col``) pairs seen.  Both merges are per-key
    aggregates over old and new rows, so replays and any batch order agree.
    """
    ids = rows.select(*keys, id_col)
    previous = read_keyed(spark, path, version)
    if previous is not None:
        rows = previous[0].unionByName(rows)
        ids = previous[1].unionByName(ids)
    nxt = version if version is not None else (_versions(spark, path, _KEYED_MARKER) or [0])[-1] + 1
    target = f"{path.rstrip('/')}/v={nxt:08d}"
    mode = "overwrite" if version is not None else "errorifexists"
    ids.distinct().write.mode(mode).parquet(f"{target}/ids")
    latest_rows(rows, keys, order).write.mode(mode).parquet(f"{target}/current")
    return spark.read.parquet(f"{target}/current"), spark.read.parquet(f"{target}/ids")
