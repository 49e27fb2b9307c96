"""Which of several conflicting values is right, by how far the sources that state them can be trusted.

All sources start with the same weight.  The value with the most weight behind it wins.  A
source whose values win often then gains weight, and the vote is repeated until no winner
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root

MOST_ROUNDS = 20
EQUAL = 1e-9  # sums of weights that are this close are ties


def agreed_values(claims: DataFrame, keys: list[str], most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``keys`` and the winning value of each question that ``claims(*keys, value, source)`` answer.

    A source's weight is (won + 1) / (claims + 2) over its distinct claims, whatever the
    question.  Ties go to the first value by code point.
    """
    checkpoint_root(claims.sparkSession)
    claims = claims.select(*keys, "value", "source").distinct().checkpoint()
    weights = claims.select("source", F.lit(1.0).alias("weight")).distinct()
    winners = None
    for _ in range(most_rounds):
        backed = claims.join(weights, "source").groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
        most = backed.groupBy(*keys).agg(F.max("weight").alias("most"))
        won = backed.join(most, keys).filter(F.col("weight") >= F.col("most") - EQUAL).groupBy(*keys).agg(F.min("value").alias("value")).checkpoint()
        if winners is not None and won.join(winners, [*keys, "value"], "left_anti").isEmpty():
            break
        winners = won
        judged = claims.join(winners.withColumn("won", F.lit(1)), [*keys, "value"], "left")
        weights = judged.groupBy("source").agg(((F.count("won") + 1) / (F.count(F.lit(1)) + 2)).alias("weight"))
    return winners
