"""Queries over the raw store of record versions: scans, current versions,
version statistics, the change history of prices and a catalog of fields."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import casts as C
from tillwise.functions.json import attr, parse
from tillwise.operators.branches import registered
from tillwise.operators.versions import RECORD_KEY, current_versions
from tillwise.session import ship_package, use_utc
from tillwise.sources.tables import RAW_COLUMNS, Tables


def stored_entity(name: str) -> str:
    """Entity name as stored (``product_categories``); the API spelling with
    hyphens (``product-categories``) names the same entity."""
    return name.replace("-", "_")


def raw_scan(raw: DataFrame, entity: str) -> DataFrame:
    """Every stored version of one entity, all tenants and branches.

    On a raw store partitioned by tenant, entity and branch the filter prunes
    partitions; on a single file it is pushed into the Parquet scan.
    """
    return raw.where(F.col("entity") == stored_entity(entity)).select(*RAW_COLUMNS)


def latest_version(raw: DataFrame) -> DataFrame:
    """Current stored version of every record, per tenant, entity and branch;
    documents without an id are kept."""
    return current_versions(raw, RECORD_KEY).select(*RAW_COLUMNS)


def raw_version_stats(raw: DataFrame) -> DataFrame:
    """Size and change history per tenant, entity and branch.

    Two-level aggregation: first per record (versions), then per branch slice,
    each partial before its shuffle.
    """
    per_record = raw.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_at"),
        F.max("extracted_at").alias("last_at"),
    )
    return per_record.groupBy("tenant", "entity", "branch_id").agg(
        F.sum("versions").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("versions") >= 2, F.lit(1))).alias("revised_records"),
        F.max("versions").cast("bigint").alias("max_versions"),
        F.min("first_at").alias("first_extracted_at"),
        F.max("last_at").alias("last_extracted_at"),
    )


def orphan_branch_records(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored records of branches missing from the registry (gold drops them)."""
    known = registered(registry).select("tenant", "branch_id")
    orphans = raw.join(known, ["tenant", "branch_id"], "left_anti")
    per_record = orphans.groupBy("tenant", "branch_id", "entity", "record_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("extracted_at").alias("first_at"),
        F.max("extracted_at").alias("last_at"),
    )
    return per_record.groupBy("tenant", "branch_id", "entity").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("first_at").alias("first_extracted_at"),
        F.max("last_at").alias("last_extracted_at"),
    )


# Attributes that a typed view or gold table casts, per stored entity, with
# their target type.
CAST_FIELDS: dict[str, list[tuple[str, str]]] = {
    "sales": [("total", "double"), ("createdAt", "timestamp"), ("closedAt", "timestamp"), ("people", "int")],
    "items": [("price", "double"), ("quantity", "double")],
    "payments": [("amount", "double"), ("createdAt", "timestamp")],
    "expenses": [
        ("amount", "double"),
        ("canceled", "boolean"),
        ("useInCashCount", "boolean"),
        ("date", "timestamp"),
        ("dueDate", "timestamp"),
        ("createdAt", "timestamp"),
        ("paymentDate", "timestamp"),
    ],
    "products": [
        ("active", "boolean"),
        ("cost", "double"),
        ("price", "double"),
        ("stock", "double"),
        ("position", "int"),
        ("preparationTime", "int"),
    ],
    "product_categories": [
        ("enableOnlineMenu", "boolean"),
        ("active", "boolean"),
        ("position", "int"),
        ("preparationTime", "int"),
    ],
    "expense_categories": [("active", "boolean")],
    "customers": [("active", "boolean"), ("createdAt", "timestamp")],
    "discounts": [("amount", "double")],
    "ingredients": [("cost", "double")],
    "product_modifiers": [("price", "double")],
    "tables": [("number", "int"), ("column", "int"), ("row", "int")],
}


def uncastable_values(raw: DataFrame) -> DataFrame:
    """Stored values that a typed view or gold cast would reject, and whether
    they sit in their record's current version.

    One pass over the raw store finds the failing (row, field) pairs; the
    current-version test then only looks at the records that have one, joined
    back on the record key (the failing set is small, so adaptive execution
    broadcasts it).
    """
    doc = parse(F.col("payload"))
    checks = None
    for entity, fields in CAST_FIELDS.items():
        values = F.array(
            *[
                F.struct(
                    F.lit(name).alias("field"),
                    attr(F.col("doc"), name).alias("value"),
                    F.lit(target).alias("target_type"),
                )
                for name, target in fields
            ]
        )
        cond = F.col("entity") == entity
        checks = F.when(cond, values) if checks is None else checks.when(cond, values)
    exploded = (
        raw.select(*RECORD_KEY, "extracted_at", "ingest_seq", "payload_checksum", doc.alias("doc"))
        .select(*RECORD_KEY, "extracted_at", "ingest_seq", "payload_checksum", F.explode(checks).alias("f"))
        .select(*RECORD_KEY, "extracted_at", "ingest_seq", "payload_checksum", "f.*")
        .where(F.col("value").isNotNull())
    )
    failing = None
    for target, fn in C.TRY_CASTS.items():
        cond = (F.col("target_type") == target) & fn(F.col("value")).isNull()
        failing = cond if failing is None else (failing | cond)
    bad = exploded.where(failing)
    records = bad.select(*RECORD_KEY).distinct()
    newest = (
        raw.join(records, list(RECORD_KEY), "left_semi")
        .groupBy(*RECORD_KEY)
        .agg(F.max(F.struct("extracted_at", "ingest_seq", "payload_checksum")).alias("newest"))
    )
    return bad.join(newest, list(RECORD_KEY), "left").select(
        "tenant",
        "entity",
        "branch_id",
        "record_id",
        "extracted_at",
        "field",
        "value",
        "target_type",
        (
            F.struct("extracted_at", "ingest_seq", "payload_checksum") == F.col("newest")
        ).alias("is_current"),
    )


def product_price_history(raw: DataFrame) -> DataFrame:
    """Every change of a product's price as validity intervals per branch.

    A version is kept when it is its record's first or its price differs from
    the version before it (a change to or from NULL counts); it is valid until
    the next kept version.
    """
    order = ["extracted_at", "ingest_seq", "payload_checksum"]
    record = ["tenant", "branch_id", "record_id"]
    versions = (
        raw.where(F.col("entity") == "products")
        .where(F.get_json_object(F.col("payload"), "$.id").isNotNull())
        .select(
            *record,
            *order,
            C.to_double(attr(parse(F.col("payload")), "price"), "price").alias("price"),
        )
    )
    history = Window.partitionBy(*record).orderBy(*order)
    changes = versions.select(
        "*", F.lag("price").over(history).alias("previous_price"), F.row_number().over(history).alias("place")
    ).where((F.col("place") == 1) | ~F.col("price").eqNullSafe(F.col("previous_price")))
    return changes.select(
        "tenant",
        "branch_id",
        F.col("record_id").alias("product_id"),
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(history).alias("valid_to"),
        "price",
        "previous_price",
    )


def document_fields(payload: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value inside a document; ``[]`` stands for an array's elements."""
    found, left = set(), [("", json.loads(payload))]
    while left:
        path, value = left.pop()
        if path:
            found.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            left += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


_JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def payload_field_catalog(raw: DataFrame) -> DataFrame:
    """Every field that stored documents carry, per entity and JSON type, with its first and last sighting.

    Covers superseded versions too. The fields of a document are found in Python,
    since JSON of any depth has no fixed schema; counting stays in Spark.
    """
    ship_package(raw.sparkSession)

    @F.pandas_udf("array<struct<path:string,json_type:string>>")
    def fields(payloads: pd.Series) -> pd.Series:
        return pd.Series([[{"path": p, "json_type": t} for p, t in document_fields(doc)] for doc in payloads], dtype=object)

    seen = raw.select("entity", "extracted_at", F.explode(fields("payload")).alias("field"))
    return seen.groupBy("entity", "field.path", "field.json_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )


# --- entry points over a table folder -------------------------------------------


def latest_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_version(Tables(spark, folder).raw_records())


DEFAULT_SCAN_ENTITY = "sales"


def raw_scan_job(spark: SparkSession, folder: str, entity: str = DEFAULT_SCAN_ENTITY) -> DataFrame:
    return raw_scan(Tables(spark, folder).raw_records(), entity)


def raw_version_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_version_stats(Tables(spark, folder).raw_records())


def orphan_branch_records_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_branch_records(t.raw_records(), t.branch_registry())


def uncastable_values_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return uncastable_values(Tables(spark, folder).raw_records())


def product_price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return product_price_history(Tables(spark, folder).raw_records())


def payload_field_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return payload_field_catalog(Tables(spark, folder).raw_records())


# --- DuckDB statements ---------------------------------------------------------------
# Independent statements of some raw-store queries; tests compare with them.

LATEST_VERSION_SQL = """
SELECT tenant, entity, record_id, branch_id, extracted_at, payload, source_created_at,
       payload_checksum, ingest_seq
FROM raw_records
QUALIFY row_number() OVER (PARTITION BY tenant, entity, branch_id, record_id
                           ORDER BY extracted_at DESC, ingest_seq DESC, payload_checksum DESC) = 1
"""

RAW_VERSION_STATS_SQL = """
WITH r AS (
  SELECT tenant, entity, branch_id, record_id, COUNT(*) AS n,
         MIN(extracted_at) AS f, MAX(extracted_at) AS l
  FROM raw_records GROUP BY ALL
)
SELECT tenant, entity, branch_id,
       CAST(SUM(n) AS BIGINT) AS rows,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE n >= 2) AS revised_records,
       CAST(MAX(n) AS BIGINT) AS max_versions,
       MIN(f) AS first_extracted_at,
       MAX(l) AS last_extracted_at
FROM r GROUP BY ALL
"""

ORPHAN_BRANCH_RECORDS_SQL = """
SELECT tenant, branch_id, entity, COUNT(*) AS rows, COUNT(DISTINCT record_id) AS records,
       MIN(extracted_at) AS first_extracted_at, MAX(extracted_at) AS last_extracted_at
FROM raw_records r
WHERE NOT EXISTS (SELECT 1 FROM branch_registry b
                  WHERE b.tenant = r.tenant AND b.branch_id = r.branch_id)
GROUP BY ALL
"""
