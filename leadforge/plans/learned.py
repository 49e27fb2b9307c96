"""Learned region and facility classes, trained on validated model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions.replies import FACILITY_LABELS, REGION_LABELS_7
from leadforge.operators import classify as C
from leadforge.operators.learned import FitResult, fit_and_predict
from leadforge.plans.locations import facility_answers, region_answers
from leadforge.session import scratch_path
from leadforge.sources.tables import Tables


def fit_region_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> FitResult:
    """Fit the seven-way region classifier; the fitted pipeline is saved to ``model_path``."""
    t = Tables(spark, root)
    labels = region_answers(t).select("LocationID", F.col("Classification").alias("label"))
    rule = C.region_7(F.col("Country"), F.col("FullPostalAddress"), F.col("LocationName"))
    path = model_path or scratch_path(spark, "region-model")
    return fit_and_predict(t.locations, labels, REGION_LABELS_7, rule, path)


def fit_facility_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> FitResult:
    """Fit the facility classifier; the fitted pipeline is saved to ``model_path``."""
    t = Tables(spark, root)
    per_id = facility_answers(t).groupBy("LocationID").agg(F.max("Category").alias("label"))
    rule = C.facility_rule(F.col("LocationName"), F.col("FullPostalAddress"))
    path = model_path or scratch_path(spark, "facility-model")
    return fit_and_predict(t.locations, per_id, FACILITY_LABELS, rule, path)


def region_class_learned(spark: SparkSession, root: str) -> DataFrame:
    """Predicted seven-way region and its probability for every distinct LocationID."""
    return fit_region_classifier(spark, root).predictions


def facility_class_learned(spark: SparkSession, root: str) -> DataFrame:
    """Predicted facility category and its probability for every distinct LocationID."""
    return fit_facility_classifier(spark, root).predictions
