"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

from leadforge import cli


def test_flat_for_csv_renders_nested_values_as_text(spark):
    df = spark.sql(
        "SELECT 1 AS id, array('a', 'b') AS items, map('k', 'v') AS m, named_struct('x', 2) AS r, "
        "CAST('hi' AS BINARY) AS raw"
    )
    row = cli.flat_for_csv(df).first()
    assert (row["id"], row["items"], row["m"], row["r"], row["raw"]) == (1, '["a","b"]', '{"k":"v"}', '{"x":2}', "aGk=")
