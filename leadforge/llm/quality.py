"""Document quality: a text classifier combined with what is known of its site.

A logistic model over counts of a text's characters and words gives each document
its own evidence.  Grouped sums of that evidence give each host, and each path
within it, a rate of good documents.  Hierarchical empirical Bayes shrinks small
sites towards their parent: path to host, host to the whole corpus.  A
document's final score is its own evidence under its site's rate as the prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored
from leadforge.llm.worker import text_buffer

ship_by_value(__name__)

CLASSES = (  # characters whose shares of a text are features
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:'\"-()", b"!", b"?", b"|", b"#$%&*+/<=>@[\\]^_`{}~",
)
FEATURES = 2 * len(CLASSES) + 7


def features(raw: np.ndarray) -> np.ndarray:
    """Numbers that tell prose from debris, from the UTF-8 bytes of one text."""
    counts = np.bincount(raw, minlength=256)
    size = max(1, len(raw))
    shares = np.array([counts[np.frombuffer(c, np.uint8)].sum() / size for c in CLASSES])
    words = raw.tobytes().split()
    n = max(1, len(words))
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    marked = sum(w[-1] in b"#$%&*!|" for w in words) / n
    return np.concatenate([
        shares, np.sqrt(shares),
        [1.0, np.log1p(len(raw)), np.log1p(n), distinct / n, pairs / n, min(40, size / n), marked],
    ])


class QualityModel:
    """Ridge-penalised logistic regression, fitted by Newton steps."""

    def __init__(self, x: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 30):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        z = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        self.weights = np.zeros(z.shape[1])
        penalty = np.diag([1e-6] + [ridge] * (z.shape[1] - 1))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            gradient = z.T @ (good - p) - penalty @ self.weights
            self.weights += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, gradient)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(((x - self.mean) / self.scale) @ self.weights[1:] + self.weights[0], -12, 12)))


def fit(docs: DataFrame, labels: DataFrame, most: int = 8000) -> QualityModel | None:
    """The model from at most ``most`` labelled documents (smallest hashes); None without both kinds."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "quality-labels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column(0))
            found = [features(raw[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["x", "quality"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
    rows = sample.mapInArrow(run, "x array<double>, quality int").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    return QualityModel(np.stack(rows["x"]), (rows["quality"].to_numpy() > 0).astype(float))


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many documents a parent's rate is worth, by the spread of group rates around it."""
    rate = F.col("good") / F.col("n")
    noise = parent * (1 - parent)
    sums = groups.agg(
        F.sum(F.col("n") * (rate - parent) ** 2).alias("spread"), F.sum(noise).alias("noise"),
        F.sum(F.col("n") * noise).alias("scale"),
    ).first()
    if not sums["scale"]:
        return 1.0
    between = max(0.0, (sums["spread"] - sums["noise"]) / sums["scale"])
    return float(min(1e4, max(1.0, 1 / between - 1))) if between > 1e-4 else 1e4


def rate(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.5, carried: Sequence[str] = ()
) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_score, site_rate, score, kept.

    ``labels(doc_id, quality)`` holds 1 for good and 0 for poor documents; a bounded
    sample of them fits the text model.  Without examples of both kinds every text
    scores 0.5.  ``host`` and ``path`` name the columns that place a document; nulls
    form a group of their own.  ``kept`` is whether the score reaches ``threshold``.
    A text that is null or blank scores 0 and is not kept.  ``carried`` names
    whole-number columns that the result keeps.
    """
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        *[F.col(c).cast("long").alias(c) for c in carried],
    )
    model = fit(placed, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column(1))
            found = np.array([features(raw[a:b]) for a, b in zip(offsets, offsets[1:])]).reshape(-1, FEATURES)
            score = model(found) if model else np.full(len(found), 0.5)
            empty = [not raw[a:b].tobytes().strip() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(np.where(empty, np.nan, score), from_pandas=True)],
                names=["doc_id", "host", "path", *carried, "text_score"],
            )

    kinds = "".join(f"{c} long, " for c in carried)
    scored = stored(placed.mapInArrow(run, f"doc_id long, host string, path string, {kinds}text_score double"), "quality-scores")
    paths = stored(
        scored.where("text_score IS NOT NULL").groupBy("host", "path").agg(F.sum("text_score").alias("good"), F.count("*").alias("n")),
        "paths",
    )
    hosts = stored(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "hosts")
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = F.lit(total["good"] / total["n"] if total["n"] else 0.5)
    weight = _strength(hosts, overall)
    known = hosts.select(
        "host", F.col("good").alias("host_good"), F.col("n").alias("host_n"), ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_rate")
    )
    within = stored(paths.join(known, "host"), "path-rates")
    path_weight = _strength(within, F.col("host_rate"))
    # A document's own evidence is left out of its site's record, or it would count twice.
    own = F.coalesce("text_score", F.lit(0.0))
    one = F.when(F.col("text_score").isNull(), 0).otherwise(1)
    host_rate = (F.col("host_good") - own + weight * overall) / (F.col("host_n") - one + weight)
    site_rate = (F.col("good") - own + path_weight * host_rate) / (F.col("n") - one + path_weight)
    odds = _logit(F.col("text_score")) + _logit(F.col("site_rate")) - _logit(overall)
    score = F.when(F.col("text_score").isNull(), 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return (
        scored.join(within.drop("host_rate"), ["host", "path"], "left")
        .withColumn("site_rate", site_rate)
        .select("doc_id", *carried, "text_score", "site_rate", score.alias("score"))
        .withColumn("kept", F.col("score") >= threshold)
    )
