"""Location queries: cleaning, lookups, prompts and batches, region and facility classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions import replies as R
from leadforge.operators import classify as C
from leadforge.operators import lookups as L
from leadforge.operators.answers import latest_answers, read_replies
from leadforge.operators.batching import assign_batches
from leadforge.operators.latest import latest_rows
from leadforge.plans import prompts as PR
from leadforge.session import scratch_path
from leadforge.sources.tables import LOCATION_COLUMNS, LOCATIONS, Tables, require_columns

REQUIRED = ["LocationID", "FullPostalAddress"]


def _clean_value(c):
    t = F.regexp_replace(F.col(c), r"^(?U)\s+|(?U)\s+$", "")
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("string")).otherwise(t).alias(c)


def _clean_split(t: Tables):
    raw = require_columns(t.locations, REQUIRED, "locations")
    cleaned = raw.select(*[_clean_value(c) for c in LOCATION_COLUMNS]).distinct()
    per_id = cleaned.groupBy("LocationID").agg(F.count(F.lit(1)).alias("_variants"))
    return cleaned.join(per_id, "LocationID", "left")  # a row without an id has no count


def clean_locations(t: Tables) -> DataFrame:
    split = _clean_split(t)
    return split.filter(F.col("LocationID").isNotNull() & (F.col("_variants") == 1)).select(*LOCATION_COLUMNS)


def locations_clean(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, null-marked, de-duplicated locations; ids with conflicting rows left out."""
    return clean_locations(Tables(spark, root))


def locations_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows without an id, or of ids that have more than one distinct row, with the reason."""
    split = _clean_split(Tables(spark, root))
    conflict = F.concat(F.lit("conflicting rows: "), F.col("_variants").cast("string"))
    return split.filter(F.col("LocationID").isNull() | (F.col("_variants") > 1)).select(
        *LOCATION_COLUMNS, F.when(F.col("LocationID").isNull(), F.lit("no LocationID")).otherwise(conflict).alias("reason")
    )


def _row_order():
    return [F.col(c).asc_nulls_first() for c in LOCATION_COLUMNS]


def locations_head(spark: SparkSession, root: str) -> DataFrame:
    """The first ten locations by LocationID then the other columns (nulls first)."""
    top = Tables(spark, root).locations.orderBy(*_row_order()).limit(10)
    # At most ten rows reach this window.
    w = Window.orderBy(*_row_order())
    return top.select(F.row_number().over(w).cast("int").alias("rn"), *LOCATION_COLUMNS)


CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed all-text CSV folder that keeps blanks, quotes and line breaks."""
    df.select([F.col(c).cast("string") for c in df.columns]).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)


def locations_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write locations as a CSV folder and read it back with the declared all-text schema."""
    path = scratch_path(spark, "locations-csv")
    write_csv(Tables(spark, root).locations, path)
    return read_csv(spark, path, LOCATIONS)


def _distinct_locations(t: Tables) -> DataFrame:
    return require_columns(t.locations, REQUIRED, "locations").distinct()


def geocode(t: Tables) -> DataFrame:
    return geocode_rows(_distinct_locations(t), t.service_replies, LOCATION_COLUMNS)


def geocode_rows(locs: DataFrame, service_replies: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``locs`` plus the first text-search hit of its FullPostalAddress and a status."""
    replies = L.current_replies(service_replies, "textsearch").select(
        F.col("request_key").alias("_lookup"),
        F.from_json("body", R.TEXTSEARCH_SCHEMA).alias("r"),
    )
    no_input = F.col("FullPostalAddress").isNull() | (F.col("FullPostalAddress") == "")
    # Rows without an address get keys of their own, or all of them would meet in one task.
    own_key = F.concat(F.lit("\0"), F.xxhash64(*keep).cast("string"))
    keyed = locs.withColumn("_lookup", F.when(no_input, own_key).otherwise(F.col("FullPostalAddress")))
    j = keyed.join(replies, "_lookup", "left")
    status_text = F.col("r.status")
    results = F.col("r.results")
    ok = (status_text == "OK") & F.coalesce(F.size(results) > 0, F.lit(False))
    status = (
        F.when(no_input, F.lit("NO_INPUT"))
        .when(F.col("r").isNull(), F.lit("MISSING"))
        .when(ok, F.lit("OK"))
        .when((status_text == "ZERO_RESULTS") | F.coalesce(F.size(results) == 0, F.lit(False)), F.lit("ZERO_RESULTS"))
        .otherwise(F.lit("ERROR"))
    )
    first = F.get(results, 0)
    okc = status == "OK"
    return j.select(
        *keep,
        F.when(okc, first["place_id"]).alias("place_id"),
        F.when(okc, first["formatted_address"]).alias("formatted_address"),
        F.when(okc, first["types"]).alias("location_type"),
        F.when(okc, first["rating"].try_cast("double")).alias("rating"),
        F.when(okc, first["user_ratings_total"].try_cast("bigint")).alias("user_ratings_total"),
        F.when(okc, first["geometry"]["location"]["lat"].try_cast("double")).alias("latitude"),
        F.when(okc, first["geometry"]["location"]["lng"].try_cast("double")).alias("longitude"),
        status.alias("status"),
    )


def location_geocode(spark: SparkSession, root: str) -> DataFrame:
    """First text-search hit per distinct location, with a status for every row."""
    return geocode(Tables(spark, root))


def formatted_addresses(t: Tables) -> DataFrame:
    return formatted_address_rows(_distinct_locations(t), t.service_replies, LOCATION_COLUMNS)


def formatted_address_rows(locs: DataFrame, service_replies: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``locs`` plus the formatted address found for its FullPostalAddress."""
    j = L.two_step_place(locs, "FullPostalAddress", service_replies)
    empty = F.col("FullPostalAddress").isNull() | (F.col("FullPostalAddress") == "")
    return j.select(
        *keep,
        F.when(~empty & F.col("hit"), F.col("result")["formatted_address"]).alias("GoogleFormattedAddress"),
    )


def location_formatted_address(spark: SparkSession, root: str) -> DataFrame:
    """Looked-up formatted address per distinct location via find-place and details replies."""
    return formatted_addresses(Tables(spark, root))


def _line(t: Tables) -> DataFrame:
    def v(c):
        return F.coalesce(F.col(c), F.lit(""))

    line = F.concat(
        F.lit("LocationID: ["), v("LocationID"), F.lit("], Full Address: "), v("FullPostalAddress"),
        F.lit(", Country: "), v("Country"), F.lit(", City: "), v("City"),
        F.lit(", Location Name: "), v("LocationName"), F.lit(", State: "), v("State"),
        F.lit(", Zip: "), v("Zip"), F.lit(", Street Information: "), v("Street1"), F.lit(" "), v("Street2"),
    )
    return t.locations.withColumn("line", line)


def prompt_lines(spark: SparkSession, root: str) -> DataFrame:
    """One labelled text line per location row, as the batched region prompt lists them."""
    return _line(Tables(spark, root)).select("LocationID", "line")


def location_batches(t: Tables, size: int = 20) -> DataFrame:
    return assign_batches(_line(t), _row_order(), size)


def batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of twenty locations in a fixed total order, the last one short."""
    return location_batches(Tables(spark, root)).select("LocationID", "batch", "pos", "batch_size")


def batch_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One region-class prompt per batch: instructions, then the batch's lines in order."""
    b = location_batches(Tables(spark, root))
    # A batch holds at most twenty lines, so gathering them per batch is bounded.
    grouped = b.groupBy("batch").agg(
        F.max("batch_size").alias("batch_size"),
        F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("lines"),
    )
    head = PR.fill(PR.BATCH_REGION_HEAD, n=F.col("batch_size"))
    prompt = F.concat(head, F.array_join(F.transform("lines", lambda x: x["line"]), "\n"))
    return grouped.select(
        "batch",
        "batch_size",
        prompt.alias("prompt"),
        F.sha2(prompt, 256).alias("request_hash"),
    )


def row_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Few-shot prompts per row: region and facility per location, best e-mail per lead."""
    t = Tables(spark, root)
    locs = t.locations.select("LocationID", "FullPostalAddress", "LocationName").distinct()
    region = locs.select(
        F.lit("region").alias("task"), F.col("LocationID").alias("request_key"),
        PR.fill(PR.REGION_ROW, address=F.col("FullPostalAddress")).alias("prompt"),
    )
    facility = locs.select(
        F.lit("facility").alias("task"), F.col("LocationID").alias("request_key"),
        PR.fill(PR.FACILITY_ROW, name=F.col("LocationName"), address=F.col("FullPostalAddress")).alias("prompt"),
    )
    from leadforge.functions.lists import join_or_na, parse_list_literal

    leads = t.hotel_leads.select(
        F.lit("best_email").alias("task"), F.col("lead_id").cast("string").alias("request_key"),
        PR.fill(
            PR.BEST_EMAIL_ROW, name=F.col("HotelName"), address=F.col("formatted_address"),
            emails=join_or_na(parse_list_literal(F.col("email"))),
        ).alias("prompt"),
    )
    return region.unionByName(facility).unionByName(leads).dropDuplicates(["task", "request_key", "prompt"])


def _rule_input(t: Tables) -> DataFrame:
    return t.locations.select("LocationID", "FullPostalAddress", "Country", "LocationName").distinct()


def region_7(spark: SparkSession, root: str) -> DataFrame:
    """Seven-way region by rule: virtual terms, then the country, else the address tail."""
    df = _rule_input(Tables(spark, root))
    return df.select(
        "LocationID", "FullPostalAddress",
        C.region_7(F.col("Country"), F.col("FullPostalAddress"), F.col("LocationName")).alias("region"),
    )


def region_5(spark: SparkSession, root: str) -> DataFrame:
    """Five-way region by rule (the United States counts as North America)."""
    df = _rule_input(Tables(spark, root))
    return df.select(
        "LocationID", "FullPostalAddress",
        C.region_5(F.col("Country"), F.col("FullPostalAddress"), F.col("LocationName")).alias("region"),
    )


def facility_class(spark: SparkSession, root: str) -> DataFrame:
    """Facility category by keyword rules on name and address, first rule in priority wins."""
    df = _rule_input(Tables(spark, root))
    return df.select(
        "LocationID", "FullPostalAddress",
        C.facility_rule(F.col("LocationName"), F.col("FullPostalAddress")).alias("category"),
    )


# Location columns the per-location classing can do without, with the text a
# record gets when its file lacks the column.
LOCATION_RECORD_DEFAULTS = {"locations": {"FullPostalAddress": "N/A"}}


def region_answers(t: Tables) -> DataFrame:
    ids = t.locations.select("LocationID").distinct()
    ans = latest_answers(t.model_replies, "region", "task").select(
        F.col("request_key").alias("LocationID"), F.trim(F.col("value")).alias("Classification")
    )
    return ids.join(ans, "LocationID", "left")


def region_select(spark: SparkSession, root: str) -> DataFrame:
    """Region class per location from the latest reply that names an allowed label."""
    return region_answers(Tables(spark, root, LOCATION_RECORD_DEFAULTS))


def facility_answers(t: Tables) -> DataFrame:
    pairs = t.locations.select("LocationID", "FullPostalAddress").distinct()
    ans = latest_answers(t.model_replies, "facility", "task").select(
        F.col("request_key").alias("LocationID"), F.trim(F.col("value")).alias("Category")
    )
    return pairs.join(ans, "LocationID", "left")


def facility_categorize(spark: SparkSession, root: str) -> DataFrame:
    """Facility category per location from the latest reply naming an allowed category."""
    return facility_answers(Tables(spark, root, LOCATION_RECORD_DEFAULTS))


def batch_entries(model_replies: DataFrame) -> DataFrame:
    """reply_id, request_key, received_at, LocationID, address, category, is_object per entry."""
    r = read_replies(model_replies, ["region_batch"]).dropDuplicates(["reply_id"])
    entries = r.filter(F.col("obj").isNotNull()).select(
        "reply_id", "request_key", "received_at", F.explode(F.col("fields")).alias("LocationID", "entry")
    )
    is_obj = F.coalesce(F.trim(F.col("entry")).startswith("{"), F.lit(False))
    parsed = F.from_json(F.when(is_obj, F.col("entry")), "map<string,string>")
    return entries.select(
        "reply_id", "request_key", "received_at", "LocationID",
        parsed.getItem("address").alias("address"),
        parsed.getItem("category").alias("category"),
        is_obj.alias("is_object"),
    )


def region_batch_answers(t: Tables) -> DataFrame:
    e = batch_entries(t.model_replies).filter("is_object").select(
        "LocationID", "received_at", "reply_id", "address", "category"
    )
    latest = latest_rows(e, ["LocationID"], ["received_at", "reply_id"])
    ids = t.locations.select("LocationID").distinct()
    cat = F.trim(F.col("category"))
    return latest.join(ids, "LocationID").select(
        "LocationID", "address", F.when(cat.isin(R.REGION_LABELS_7), cat).alias("category")
    )


def region_batch_classify(spark: SparkSession, root: str) -> DataFrame:
    """Region class per location from batched replies, latest entry per id across batches."""
    return region_batch_answers(Tables(spark, root))


def write_region_file(regions: DataFrame, path: str, with_address: bool = False) -> None:
    """Write batched region answers as the region file: LocationID and category (and address).

    A headed all-text CSV folder; a location without an allowed category is written
    with an empty category.
    """
    cols = ["LocationID", *(["address"] if with_address else []), "category"]
    write_csv(regions.select(*cols), path)


def region_batch_pending(spark: SparkSession, root: str) -> DataFrame:
    """Batch requests without any reply that yields an object: to be asked again."""
    r = read_replies(Tables(spark, root).model_replies, ["region_batch"])
    per = r.groupBy("request_key").agg(
        F.max(F.col("obj").isNotNull().cast("int")).alias("valid"), F.max("attempt").alias("max_attempt")
    )
    return per.filter(F.col("valid") == 0).select(
        "request_key", (F.col("max_attempt") + 1).cast("int").alias("next_attempt")
    )


def location_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean location: geocode, formatted address, region and facility answers."""
    t = Tables(spark, root)
    clean = clean_locations(t).select("LocationID", "FullPostalAddress")
    # Each raw spelling of a location's address is looked up once, straight on
    # the (id, spelling) rows; a missing address flows through as NO_INPUT.
    raw = t.locations.select(
        "LocationID", "FullPostalAddress", _clean_value("FullPostalAddress").alias("clean_address"),
        _clean_value("LocationID").alias("clean_id"),
    ).distinct()
    keep = ["LocationID", "FullPostalAddress", "clean_address", "clean_id"]
    # The geocode's place id is carried under its own name: the formatted-address
    # lookup adds the find-place id as place_id.
    geo = geocode_rows(raw, t.service_replies, keep).select(
        *keep, F.col("place_id").alias("geo_place_id"), "latitude", "longitude", F.col("status").alias("geo_status"),
    )
    found = formatted_address_rows(
        geo, t.service_replies, [*keep, "geo_place_id", "latitude", "longitude", "geo_status"]
    )
    # Preferred: the address as cleaned (a missing one included), then a geocode hit, then the first spelling.
    rank = [
        (~F.col("FullPostalAddress").eqNullSafe(F.col("clean_address"))).alias("other"), (F.col("geo_status") != "OK").alias("no_hit"),
        F.col("LocationID").alias("raw_id"), F.col("FullPostalAddress").alias("raw_address"),
    ]
    answers = ["geo_place_id", "latitude", "longitude", "geo_status", "GoogleFormattedAddress"]
    best = found.groupBy(F.col("clean_id").alias("LocationID")).agg(F.min(F.struct(*rank, *answers)).alias("best"))
    region = region_answers(t).withColumnRenamed("LocationID", "raw_id")
    facility = latest_answers(t.model_replies, "facility", "task").select(
        F.col("request_key").alias("raw_id"), F.trim(F.col("value")).alias("facility")
    )
    return (
        clean.join(best, "LocationID", "left").select("LocationID", "FullPostalAddress", "best.raw_id", *[f"best.{c}" for c in answers])
        .join(region, "raw_id", "left")
        .join(facility, "raw_id", "left")
        .select(
            "LocationID", "FullPostalAddress", F.col("geo_place_id").alias("place_id"), "latitude", "longitude", "geo_status",
            F.col("GoogleFormattedAddress").alias("formatted_address"),
            F.col("Classification").alias("region"), "facility",
        )
    )


# Reference SQL (DuckDB, tables as views under their names) for results SQL can state.

_ROW_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in LOCATION_COLUMNS)

LOCATIONS_HEAD_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_ROW_ORDER_SQL}))::INTEGER AS rn, *
FROM (SELECT * FROM locations ORDER BY {_ROW_ORDER_SQL} LIMIT 10)
"""

PROMPT_LINES_SQL = """
SELECT LocationID,
       'LocationID: [' || coalesce(LocationID, '') || '], Full Address: ' || coalesce(FullPostalAddress, '')
       || ', Country: ' || coalesce(Country, '') || ', City: ' || coalesce(City, '')
       || ', Location Name: ' || coalesce(LocationName, '') || ', State: ' || coalesce(State, '')
       || ', Zip: ' || coalesce(Zip, '') || ', Street Information: ' || coalesce(Street1, '')
       || ' ' || coalesce(Street2, '') AS line
FROM locations
"""

BATCHES_SQL = f"""
WITH o AS (
  SELECT LocationID, row_number() OVER (ORDER BY {_ROW_ORDER_SQL}) - 1 AS i, count(*) OVER () AS total
  FROM locations)
SELECT LocationID, (i // 20)::BIGINT AS batch, (i % 20 + 1)::INTEGER AS pos,
       least(20, total - (i // 20) * 20)::INTEGER AS batch_size
FROM o
"""

_CLEAN_SQL = ", ".join(
    f"CASE WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('', 'nan') THEN NULL "
    f"ELSE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END AS {c}"
    for c in LOCATION_COLUMNS
)

LOCATIONS_CLEAN_SQL = f"""
WITH c AS (SELECT DISTINCT {_CLEAN_SQL} FROM locations),
n AS (SELECT LocationID, count(*) AS k FROM c GROUP BY LocationID)
SELECT c.* FROM c JOIN n USING (LocationID) WHERE n.k = 1
"""

LOCATION_GEOCODE_SQL = """
WITH locs AS (SELECT DISTINCT * FROM locations),
ranked AS (
  SELECT request_key, body,
         row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM service_replies WHERE service = 'textsearch' AND json_valid(body)),
cur AS (
  SELECT request_key, json_extract_string(body, '$.status') AS st,
         coalesce(json_array_length(body, '$.results'), 0) AS n, json_extract(body, '$.results[0]') AS r
  FROM ranked WHERE rn = 1),
j AS (
  SELECT l.*, c.st, c.n, c.r, c.request_key IS NOT NULL AS has_reply,
         CASE WHEN l.FullPostalAddress IS NULL OR l.FullPostalAddress = '' THEN 'NO_INPUT'
              WHEN c.request_key IS NULL THEN 'MISSING'
              WHEN c.st = 'OK' AND c.n > 0 THEN 'OK'
              WHEN c.st = 'ZERO_RESULTS' OR c.n = 0 THEN 'ZERO_RESULTS'
              ELSE 'ERROR' END AS status
  FROM locs l LEFT JOIN cur c ON c.request_key = l.FullPostalAddress)
SELECT LocationID, FullPostalAddress, Country, City, LocationName, State, Zip, Street1, Street2,
       CASE WHEN status = 'OK' THEN json_extract_string(r, '$.place_id') END AS place_id,
       CASE WHEN status = 'OK' THEN json_extract_string(r, '$.formatted_address') END AS formatted_address,
       CASE WHEN status = 'OK' AND json_type(r, '$.types') = 'ARRAY'
            THEN CAST(json_extract(r, '$.types') AS VARCHAR[]) END AS location_type,
       CASE WHEN status = 'OK' THEN TRY_CAST(trim(json_extract_string(r, '$.rating')) AS DOUBLE) END AS rating,
       CASE WHEN status = 'OK' THEN TRY_CAST(trim(json_extract_string(r, '$.user_ratings_total')) AS BIGINT) END
         AS user_ratings_total,
       CASE WHEN status = 'OK' THEN TRY_CAST(json_extract_string(r, '$.geometry.location.lat') AS DOUBLE) END
         AS latitude,
       CASE WHEN status = 'OK' THEN TRY_CAST(json_extract_string(r, '$.geometry.location.lng') AS DOUBLE) END
         AS longitude,
       status
FROM j
"""

LOCATION_FORMATTED_ADDRESS_SQL = """
WITH locs AS (SELECT DISTINCT * FROM locations),
ranked AS (
  SELECT service, request_key, body,
         row_number() OVER (PARTITION BY service, request_key ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM service_replies WHERE service IN ('findplace', 'details') AND json_valid(body)),
fp AS (
  SELECT request_key, json_extract_string(body, '$.candidates[0].place_id') AS place_id
  FROM ranked
  WHERE rn = 1 AND service = 'findplace' AND json_extract_string(body, '$.status') = 'OK'),
det AS (
  SELECT request_key AS place_id, json_extract_string(body, '$.result.formatted_address') AS fa
  FROM ranked
  WHERE rn = 1 AND service = 'details' AND json_type(body, '$.result') = 'OBJECT')
SELECT l.*, CASE WHEN l.FullPostalAddress IS NOT NULL AND l.FullPostalAddress <> '' THEN d.fa END
         AS GoogleFormattedAddress
FROM locs l
LEFT JOIN fp ON fp.request_key = l.FullPostalAddress AND fp.place_id IS NOT NULL
LEFT JOIN det d ON d.place_id = fp.place_id
"""
