"""Fixed schemas and readers for the stored and landed tables.

Every reader takes the folder that holds the tables; a table is either a single
Parquet file ``<name>.parquet`` or a Parquet dataset folder ``<name>`` (such as
the raw store, partitioned by tenant, entity and branch). Reading with a fixed
schema keeps dirty files from changing column types, and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("source_created_at", T.TimestampType()),
        T.StructField("payload_checksum", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

BRANCH_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("id_branch_nro", T.IntegerType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("source_branch_ref", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

BRANCH_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("list_position", T.IntegerType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("source_branch_ref", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("id_branch_nro", T.IntegerType()),
    ]
)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("last_extracted_at", T.TimestampType()),
    ]
)

ENTITY_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("load_mode", T.StringType()),
        T.StructField("cursor_field", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("field_group", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS = {
    "raw_records": RAW_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "branch_registry": BRANCH_REGISTRY_SCHEMA,
    "branch_config": BRANCH_CONFIG_SCHEMA,
    "extraction_cursors": CURSOR_SCHEMA,
    "entity_settings": ENTITY_SETTINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: a Parquet file or a dataset folder."""
    base = folder.rstrip("/")
    single = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return single
    local = base[len("file:"):] if base.startswith("file:") else base
    if os.path.exists(f"{local}/{name}.parquet"):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, with its fixed schema when the library owns one.

    On storage the driver cannot list directly, the single-file form is tried
    first and the dataset folder second, through Spark's own file system.
    """
    from pyspark.errors import AnalysisException

    schema = SCHEMAS.get(name)

    def load(path: str) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)

    path = table_path(folder, name)
    try:
        df = load(path)
    except AnalysisException:
        if not path.endswith(".parquet"):
            raise
        df = load(path[: -len(".parquet")])
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


class Tables:
    """The input tables of one deployment (or test scale), read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw_records(self) -> DataFrame:
        return self.read("raw_records")

    def api_pages(self) -> DataFrame:
        return self.read("api_pages")

    def branch_registry(self) -> DataFrame:
        return self.read("branch_registry")

    def branch_config(self) -> DataFrame:
        return self.read("branch_config")

    def extraction_cursors(self) -> DataFrame:
        return self.read("extraction_cursors")

    def entity_settings(self) -> DataFrame:
        return self.read("entity_settings")
