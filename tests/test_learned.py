"""Learned region and facility classes: held-out agreement, one prediction per id, saved model."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel

from leadforge.functions.replies import FACILITY_LABELS, REGION_LABELS_7
from leadforge.plans import learned
from tests.conftest import data_root

# The smaller scales hold too few labelled ids in the hold-out fifth to measure agreement.
SCALE = "sf0.1"


@pytest.mark.parametrize(
    "fit, labels",
    [(learned.fit_region_classifier, REGION_LABELS_7), (learned.fit_facility_classifier, FACILITY_LABELS)],
)
def test_learned_class_quality(spark, scratch, fit, labels):
    root = os.path.join(data_root(), SCALE)
    model_path = os.path.join(scratch, "model")
    result = fit(spark, root, model_path)
    assert result.heldout_rows >= 30
    assert result.heldout_agreement >= 0.7
    rows = result.predictions.collect()
    ids = [r["LocationID"] for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["LocationID"] for r in spark.read.parquet(f"{root}/locations.parquet").select("LocationID").collect()}
    assert {r["predicted"] for r in rows} <= set(labels)
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len(PipelineModel.load(model_path).stages) == 4
