"""Which listed entity is a record's own: probabilistic matching with weights learned from the records themselves.

Every pair of a record and a candidate shows one of a few patterns of agreement.  At most one
candidate of a record is its match.  How often each kind of agreement occurs among matches
and among others is fitted by expectation maximisation, without labels.  A round is one
aggregate over the records' patterns, equal ones counted together.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root

# Levels of agreement of names and of hosts, with first guesses of their share among matches and others.
NAME = {"same": (0.70, 0.05), "most words": (0.15, 0.05), "a word": (0.10, 0.20), "no word": (0.05, 0.70)}
HOST = {"same": (0.50, 0.30), "other": (0.20, 0.40), "unknown": (0.30, 0.30)}
GUESS_WEIGHT = 2.0  # records that the first guesses count as
ROUNDS = 30


def name_words(name: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(name, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def name_level(a: Column, b: Column) -> Column:
    """How far two names agree, word by word; letter case and marks between words don't matter."""
    x, y = name_words(a), name_words(b)
    shared = F.size(F.array_intersect(x, y))
    every = F.size(F.array_union(x, y))
    return F.when(shared == 0, "no word").when(shared == every, "same").when(2 * shared >= every, "most words").otherwise("a word")


def host_level(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), "unknown").when(a == b, "same").otherwise("other")


def _ratios(chances: dict) -> dict[tuple[str, str], float]:
    """How much likelier each pattern is for a match.  Without a shared word or host there is none."""
    ratio = lambda levels, level: levels[level][0] / levels[level][1]
    return {
        (n, h): 0.0 if n == "no word" and h != "same" else ratio(chances["name"], n) * ratio(chances["host"], h)
        for n, h in product(NAME, HOST)
    }


def _with_odds(patterns: DataFrame, chances: dict, matched: float) -> DataFrame:
    """``patterns`` with each candidate's probability to be the record's match."""
    ratio = F.create_map(*[F.lit(x) for (n, h), r in _ratios(chances).items() for x in (f"{n}|{h}", r)])
    each = F.transform("levels", lambda p: F.element_at(ratio, p) * F.lit(matched) / F.size("levels"))
    odds = patterns.withColumn("odds", each)
    whole = F.aggregate("odds", F.lit(1 - matched).cast("double"), lambda a, x: a + x)
    return odds.withColumn("chance", F.transform("odds", lambda x: x / whole)).drop("odds")


def match_chances(pairs: DataFrame) -> DataFrame:
    """``pairs(record, name_level, host_level, ...)`` with chance, the probability that the pair is a match.

    ``pairs`` holds each candidate of a record once.
    """
    checkpoint_root(pairs.sparkSession)
    level = F.concat_ws("|", "name_level", "host_level")
    # A record's candidates are few: one reply lists them.
    records = pairs.groupBy("record").agg(F.array_sort(F.collect_list(level)).alias("levels"))
    patterns = records.groupBy("levels").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    chances, matched = {"name": dict(NAME), "host": dict(HOST)}, 0.5
    for _ in range(ROUNDS):
        pair = F.arrays_zip("levels", "chance")
        seen = _with_odds(patterns, chances, matched).select("n", F.explode(pair).alias("p")).groupBy("p.levels").agg(
            F.sum(F.col("n") * F.col("p.chance")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p.chance"))).alias("no")
        ).collect()  # one row per pattern, twelve at most
        if not seen:
            break
        fitted = {}
        for k, (kind, guess) in enumerate((("name", NAME), ("host", HOST))):
            totals = {v: [GUESS_WEIGHT * g for g in guess[v]] for v in guess}
            for r in seen:
                total = totals[r["levels"].split("|")[k]]
                total[0] += r["yes"]
                total[1] += r["no"]
            sums = [sum(t[side] for t in totals.values()) for side in (0, 1)]
            fitted[kind] = {v: (t[0] / sums[0], t[1] / sums[1]) for v, t in totals.items()}
        yes, records_seen = sum(r["yes"] for r in seen), patterns.agg(F.sum("n")).first()[0]
        before, matched = matched, (yes + GUESS_WEIGHT / 2) / (records_seen + GUESS_WEIGHT)
        settled = abs(before - matched) < 1e-6
        chances = fitted
        if settled:
            break
    # Candidates with the same pattern have the same chance.
    found = _with_odds(patterns, chances, matched).select("levels", F.map_from_entries(F.array_distinct(F.arrays_zip("levels", "chance"))).alias("by_level"))
    per_record = records.join(found, "levels").select("record", "by_level")
    return pairs.join(per_record, "record").withColumn("chance", F.element_at("by_level", level)).drop("by_level")
