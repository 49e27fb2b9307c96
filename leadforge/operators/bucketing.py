"""Tables joined on one key round after round, stored bucketed on that key.

A checkpointed frame keeps its rows but not its partitioning, so every later
join on its key would shuffle it again.  An iterative job that joins a large
table on the same key each round (the site walks join page facts by url and
link edges by source url) writes that table once as a bucketed table; each
round's join then shuffles only its small side to the table's buckets.

The table is external, written under the session's checkpoint folder, and
registered in the catalog only for as long as the job needs it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadforge.session import delete_folder, scratch_path

DEFAULT_BUCKETS = 200
_folders: dict[str, str] = {}  # tables made by this process and not yet released


def bucket_count(spark: SparkSession) -> int:
    """The session's shuffle partition count, so joined sides meet without a resize."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return DEFAULT_BUCKETS


def write_bucketed(df: DataFrame, key: str, hint: str) -> tuple[DataFrame, str]:
    """Write ``df`` bucketed on ``key``; return the table and its catalog name.

    The frame is hash-partitioned on the key first, so each task writes one
    bucket file.
    """
    spark = df.sparkSession
    n = bucket_count(spark)
    name = f"{hint}_{uuid.uuid4().hex}"
    _folders[name] = scratch_path(spark, name)
    df.repartition(n, key).write.bucketBy(n, key).option("path", _folders[name]).saveAsTable(name)
    return spark.table(name), name


def release(spark: SparkSession, name: str) -> None:
    """Drop a table made by ``write_bucketed`` in this process, with its files.  Nothing may read it afterwards."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    folder = _folders.pop(name, None)
    if folder:
        delete_folder(spark, folder)
