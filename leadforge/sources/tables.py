"""Input tables: declared schemas, readers and column checks.

Every reader takes the folder that holds the tables as an argument; a table
``name`` is read from ``<root>/<name>.parquet``.  Schemas are declared so that
readers never infer types and so that a missing column fails before any job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.session import bound_batches, scratch_path

LOCATION_COLUMNS = [
    "LocationID",
    "FullPostalAddress",
    "Country",
    "City",
    "LocationName",
    "State",
    "Zip",
    "Street1",
    "Street2",
]

LOCATIONS = T.StructType([T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS])

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("website", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

SITE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SITEMAPS = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("sitemap_url", T.StringType()),
        T.StructField("xml", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

HOTEL_LEADS = T.StructType(
    [
        T.StructField("lead_id", T.LongType()),
        T.StructField("HotelName", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("CompanyName", T.StringType()),
        T.StructField("CompanyDescription", T.StringType()),
    ]
)

SERVICE_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "sites": SITES,
    "site_pages": SITE_PAGES,
    "sitemaps": SITEMAPS,
    "hotel_leads": HOTEL_LEADS,
    "companies": COMPANIES,
    "service_replies": SERVICE_REPLIES,
    "model_replies": MODEL_REPLIES,
}

TABLE_NAMES = list(SCHEMAS)


class MissingColumnsError(ValueError):
    """Raised before any job when an input lacks a required column."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail fast when ``df`` lacks any of ``required`` (checked on the schema only)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one input table with its declared schema (columns in declared order).

    A column named in ``defaults`` may be absent from the stored table: every row
    then holds that default text, as a record projection of a file without the
    column gives.  Any other absent column fails before a job starts.

    Pages hold long texts, so their batches for Python are bounded here for every query.
    """
    bound_batches(spark)
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    defaults = dict(defaults or {})
    require_columns(df, [c for c in schema.fieldNames() if c not in defaults], name)
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        [
            f.name if stored.get(f.name) == f.dataType
            else (F.col(f.name) if f.name in stored else F.lit(defaults[f.name])).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


class Tables:
    """Lazy access to the input tables under one root folder.

    ``defaults`` maps a table name to the defaults of its optional columns
    (see ``read_table``); a job that projects records with defaults passes them.
    """

    def __init__(self, spark: SparkSession, root: str, defaults: Mapping[str, Mapping[str, str]] | None = None):
        self.spark = spark
        self.root = root
        self._defaults = dict(defaults or {})
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self._defaults.get(name))
        return self._cache[name]


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    A table stored as a folder is streamed as is; a table stored as a single file
    is streamed from its parent folder restricted to that file name.
    """
    from leadforge.session import is_file

    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table of its own under the session's shared folder, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
