"""Input checks: required columns, CSV headers with a byte-order mark, back-end choice."""

from __future__ import annotations

import os

import pytest

from leadforge.plans import leads, locations
from leadforge.sources.tables import LOCATION_COLUMNS, LOCATIONS, MissingColumnsError, read_table, require_columns
from tests.conftest import data_root


def test_missing_required_column_fails_before_any_job(spark):
    df = spark.createDataFrame([("LOC-1", "x")], "LocationID string, Country string")
    with pytest.raises(MissingColumnsError, match="FullPostalAddress"):
        require_columns(df, ["LocationID", "FullPostalAddress"], "locations")


def test_table_without_a_declared_column_is_refused(spark, scratch):
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame([("LOC-1",)], "LocationID string").write.parquet(os.path.join(folder, "locations.parquet"))
    with pytest.raises(MissingColumnsError):
        read_table(spark, folder, "locations")


def test_csv_header_with_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "bom")
    os.makedirs(path)
    header = ",".join(LOCATION_COLUMNS)
    # Made-up rows; the file starts with a UTF-8 byte-order mark as spreadsheet exports write it.
    body = '"LOC-1-0000001","Hauptstraße 1, 10115 Berlin",DE,Berlin,"Büro, Nord",,10115,Hauptstraße 1,\n'
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8-sig") as f:
        f.write(header + "\n" + body)
    rows = locations.read_csv(spark, path, LOCATIONS).collect()
    assert len(rows) == 1
    assert rows[0]["LocationID"] == "LOC-1-0000001"
    assert rows[0]["LocationName"] == "Büro, Nord"
    assert rows[0]["State"] is None


def test_backend_choice(spark):
    root = os.path.join(data_root(), "sf0.001")
    assert "plus_code" in leads.enrich_hotels(spark, root, "places").columns
    assert "national_phone_number" in leads.enrich_hotels(spark, root, "places_new").columns
    assert leads.enrich_hotels(spark, root, "entity").columns == ["lead_id", "HotelName", "name", "url", "hit"]
    with pytest.raises(ValueError):
        leads.enrich_hotels(spark, root, "other")


def test_region_file_round_trip(spark, scratch):
    from pyspark.sql import types as T

    root = os.path.join(data_root(), "sf0.01")
    regions = locations.region_batch_classify(spark, root)
    path = os.path.join(scratch, "regions")
    locations.write_region_file(regions, path)
    schema = T.StructType([T.StructField("LocationID", T.StringType()), T.StructField("category", T.StringType())])
    back = {(r["LocationID"], r["category"]) for r in locations.read_csv(spark, path, schema).collect()}
    assert back == {(r["LocationID"], r["category"]) for r in regions.collect()}


def test_record_defaults_for_absent_columns(spark, scratch):
    src = os.path.join(data_root(), "sf0.001")
    folder = os.path.join(scratch, "tables")
    spark.read.parquet(f"{src}/hotel_leads.parquet").drop("HotelName", "website", "formatted_address").write.parquet(
        f"{folder}/hotel_leads.parquet"
    )
    spark.read.parquet(f"{src}/locations.parquet").drop("FullPostalAddress").write.parquet(f"{folder}/locations.parquet")
    spark.read.parquet(f"{src}/model_replies.parquet").write.parquet(f"{folder}/model_replies.parquet")

    chosen = leads.best_email_select(spark, folder).collect()
    full = {r["lead_id"]: r["SelectedEmail"] for r in leads.best_email_select(spark, src).collect()}
    assert {r["HotelName"] for r in chosen} == {"Unknown Hotel"}
    assert {r["lead_id"]: r["SelectedEmail"] for r in chosen} == full

    assert {r["FullPostalAddress"] for r in locations.facility_categorize(spark, folder).collect()} == {"N/A"}
    assert locations.region_select(spark, folder).count() > 0
    with pytest.raises(MissingColumnsError, match="FullPostalAddress"):
        locations.location_geocode(spark, folder)
