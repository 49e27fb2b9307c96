"""Nearest spellings: a similarity join of texts by the three-character pieces they share.

Two texts of similarity t or more share one of their rarest pieces: of n pieces, one among
the first n - ceil(t n) + 1.  Only those meet in the join, so common pieces never do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.lists import explode_items
from leadforge.operators.sizing import broadcast_if_small
from leadforge.session import checkpoint_root

PIECE = 3


def folded(text: Column) -> Column:
    """Lower case, trimmed, each run of white space as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def pieces(text: Column) -> Column:
    """The distinct pieces of three characters in a text; none if it is shorter."""
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - PIECE + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def numbers(text: Column) -> Column:
    """The runs of digits in a text, in order."""
    return F.array_join(F.regexp_extract_all(text, F.lit(r"\d+"), F.lit(0)), " ")


def nearest_spellings(asked: DataFrame, known: DataFrame, least: float = 0.7) -> DataFrame:
    """text, match and similarity: the text of ``known(text)`` most similar to each of ``asked(text)``.

    Similarity is the share of distinct pieces that both texts have, of those that either
    has.  Texts with other numbers in them never match.  Ties go to the first text by code
    point.  Texts without a match of at least ``least`` have no row.
    """
    checkpoint_root(asked.sparkSession)

    def shaped(texts: DataFrame) -> DataFrame:
        same = folded(F.col("text"))
        return texts.select("text", same.alias("folded")).select("text", pieces(F.col("folded")).alias("pieces"), numbers(F.col("folded")).alias("numbers"))

    both = shaped(asked.distinct()).withColumn("asks", F.lit(True)).union(shaped(known.distinct()).withColumn("asks", F.lit(False)))
    both = both.filter((F.size("pieces") > 0) & F.col("text").isNotNull()).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    spread = explode_items(both, ["id", "asks", "numbers"], F.col("pieces"), "piece")
    # One row per piece in use: letters bound their number, however many texts there are.
    common = broadcast_if_small(spread.groupBy("piece").agg(F.count(F.lit(1)).alias("n")))
    # A text's own pieces are gathered again, rarest first.
    ordered = spread.join(common, "piece").groupBy("id", "asks", "numbers").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("by_rarity"))
    size = F.size("by_rarity")
    first = F.slice("by_rarity", F.lit(1), size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1)
    keys = ordered.select("id", "asks", "numbers", size.alias("size"), F.explode(F.transform(first, lambda p: p["piece"])).alias("piece")).checkpoint()
    left = keys.filter("asks").select("piece", "numbers", F.col("id").alias("a"), F.col("size").alias("size_a"))
    right = keys.filter("NOT asks").select("piece", "numbers", F.col("id").alias("b"), F.col("size").alias("size_b"))
    # Sizes that differ too much rule a pair out before its pieces are compared.
    close = F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b") - 1e-9
    pairs = left.join(right, ["piece", "numbers"]).filter(close).select("a", "b").distinct()
    compared = (
        pairs.join(both.filter("asks").select(F.col("id").alias("a"), "text", F.col("pieces").alias("own")), "a")
        .join(both.filter("NOT asks").select(F.col("id").alias("b"), F.col("text").alias("match"), F.col("pieces").alias("theirs")), "b")
    )
    shared = F.size(F.array_intersect("own", "theirs"))
    similarity = shared / (F.size("own") + F.size("theirs") - shared)
    near = compared.select("text", "match", similarity.alias("similarity")).filter(F.col("similarity") >= least)
    best = near.groupBy("text").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "match")).alias("best"))
    return best.select("text", "best.match", (-F.col("best.s")).alias("similarity"))
