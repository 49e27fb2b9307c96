"""Reading and holding tables for the operators of this package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators.sizing import broadcast_if_small
from leadforge.session import bound_batches, scratch_path
from leadforge.sources.tables import require_columns, table_path

ROW_KEY = "row_key"  # names a row even where its doc_id is missing or repeated


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    The written files cut the lineage, survive lost executors, and tell the
    planner the true size, so it picks broadcast or shuffle joins by it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id long, text string) of a documents table and ``carried`` columns of whole numbers."""
    require_columns(docs, ["doc_id", "text", *carried], "documents")
    bound_batches(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        *[F.col(c).cast("long").alias(c) for c in carried],
    )


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number of each row, stored so that it never changes; as it is if it has one."""
    if ROW_KEY in docs.columns:
        return docs
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "rows")


def without(docs: DataFrame, rejected: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in ``rejected``."""
    keys = broadcast_if_small(rejected.select(key).distinct())
    return docs.join(keys, key, "left_anti").select(docs.columns)
