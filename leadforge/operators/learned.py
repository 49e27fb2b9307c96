"""Learned location classing: fit on locations that have a validated model answer.

Spark ML pipeline over the location's text (tokens of its text columns plus the
rule class as one extra token): RegexTokenizer, HashingTF, IDF, multinomial
logistic regression.  Ids whose ``xxhash64(LocationID)`` (Spark's built-in
64-bit xxHash, seed 42) is 0 mod 5 are held out of training and used to measure
agreement with the model answers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.operators.latest import latest_rows

log = logging.getLogger(__name__)

HOLDOUT_MOD = 5
RULE_TOKEN_REPEATS = 8


def holdout(id_col: Column) -> Column:
    """True for ids held out of training: xxhash64(id) mod 5 == 0."""
    return F.pmod(F.xxhash64(id_col), F.lit(HOLDOUT_MOD)) == 0


@dataclass
class FitResult:
    model: PipelineModel
    predictions: DataFrame
    heldout_agreement: float | None
    heldout_rows: int


def fit_and_predict(
    locations: DataFrame,
    labels: DataFrame,
    label_set: list[str],
    rule_token: Column | None = None,
    model_path: str | None = None,
) -> FitResult:
    """Fit on labelled, non-held-out ids; predict one label and score per distinct LocationID.

    ``labels``: LocationID, label (null when none).  Predictions carry LocationID,
    predicted (one of ``label_set``) and score (the predicted class probability).
    """
    text_cols = ["Country", "FullPostalAddress", "LocationName", "City", "State", "Street1", "Street2"]
    rows = locations.select("LocationID", *text_cols).withColumn(
        "_order", F.coalesce(F.col("FullPostalAddress"), F.lit(""))
    )
    one_per_id = latest_rows(rows, ["LocationID"], ["_order"]).drop("_order")
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols])
    if rule_token is not None:
        # The rule class enters as a repeated token so that its weight is comparable
        # to the many address tokens even when few labelled ids exist.
        token = F.concat(F.lit("rule_"), F.regexp_replace(F.lower(F.coalesce(rule_token, F.lit("none"))), r"\s+", "_"))
        text = F.concat_ws(" ", text, *([token] * RULE_TOKEN_REPEATS))
    data = one_per_id.select("LocationID", text.alias("text"), *text_cols).join(labels, "LocationID", "left")
    label_idx = F.array_position(F.array(*[F.lit(x) for x in label_set]), F.col("label")) - 1
    data = data.withColumn("label_idx", F.when(label_idx >= 0, label_idx.cast("double"))).withColumn(
        "held_out", holdout(F.col("LocationID"))
    )
    train = data.filter(F.col("label_idx").isNotNull() & ~F.col("held_out")).withColumnRenamed("label_idx", "y")
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", regParam=0.01, maxIter=40),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data)
    names = F.array(*[F.lit(x) for x in label_set])
    probs = vector_to_array(F.col("probability"))
    predictions = scored.select(
        "LocationID",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(probs).alias("score"),
        "label",
        "held_out",
    )
    check = predictions.filter(F.col("held_out") & F.col("label").isin(label_set)).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("agree")
    ).first()
    agreement = check["agree"] if check and check["n"] else None
    log.info("held-out agreement %s over %s ids", agreement, check["n"] if check else 0)
    return FitResult(model, predictions.select("LocationID", "predicted", "score"), agreement, check["n"] if check else 0)
