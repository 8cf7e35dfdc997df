"""The branch registry and the extraction plan per branch and entity."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.casts import cursor_text
from tillwise.operators.branches import active, registered
from tillwise.session import use_utc
from tillwise.sources.tables import BRANCH_REGISTRY_SCHEMA, Tables

REGISTRY_COLUMNS = [f.name for f in BRANCH_REGISTRY_SCHEMA.fields]


def branch_registry_upsert(registry: DataFrame, entries: DataFrame, now: _dt.datetime) -> DataFrame:
    """Apply each tenant's branch list to the registry.

    A listed branch that is registered gets the entry's reference and name
    (NULLs included) and ``updated_at = now``; its number, active flag and
    creation time stay. An unknown branch is added as active, numbered by the
    entry when it gives a number, else by the tenant's highest number (over
    registry and explicit entry numbers) plus 1, 2, ... in list order.
    Nothing is deleted or renumbered, and tenants never mix.
    """
    now_col = F.lit(now).cast("timestamp")
    current = registered(registry).select(*REGISTRY_COLUMNS)
    listed = entries.dropDuplicates(["tenant", "branch_id"]).select(
        "tenant",
        "branch_id",
        "list_position",
        F.col("source_branch_ref").alias("e_ref"),
        F.col("branch_name").alias("e_name"),
        F.col("id_branch_nro").alias("e_nro"),
    )
    merged = current.join(listed, ["tenant", "branch_id"], "full")
    is_new = F.col("id_branch_nro").isNull() & F.col("list_position").isNotNull()

    highest = (
        current.select("tenant", F.col("id_branch_nro").alias("n"))
        .unionByName(listed.select("tenant", F.col("e_nro").alias("n")))
        .groupBy("tenant")
        .agg(F.coalesce(F.max("n"), F.lit(0)).alias("highest"))
    )
    numbering = Window.partitionBy("tenant", F.col("e_nro").isNull()).orderBy("list_position", "branch_id")
    new_rows = (
        merged.where(is_new)
        .join(highest, "tenant", "left")
        .select(
            "tenant",
            F.coalesce(
                F.col("e_nro"),
                (F.coalesce(F.col("highest"), F.lit(0)) + F.row_number().over(numbering)).cast("int"),
            ).alias("id_branch_nro"),
            "branch_id",
            F.col("e_ref").alias("source_branch_ref"),
            F.col("e_name").alias("branch_name"),
            F.lit(True).alias("is_active"),
            now_col.alias("created_at"),
            now_col.alias("updated_at"),
        )
    )
    listed_known = F.col("list_position").isNotNull()
    old_rows = merged.where(F.col("id_branch_nro").isNotNull()).select(
        "tenant",
        "id_branch_nro",
        "branch_id",
        F.when(listed_known, F.col("e_ref")).otherwise(F.col("source_branch_ref")).alias("source_branch_ref"),
        F.when(listed_known, F.col("e_name")).otherwise(F.col("branch_name")).alias("branch_name"),
        "is_active",
        "created_at",
        F.when(listed_known, now_col).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return old_rows.unionByName(new_rows)


def extraction_status(registry: DataFrame, settings: DataFrame, cursors: DataFrame) -> DataFrame:
    """Every active branch with every entity: load mode, cursor and the request
    parameters of its next pull.

    The product is branches x entities, where the settings table has one row
    per API entity.
    """
    entity_rows = settings.dropDuplicates(["entity"])
    branches = active(registry).select("tenant", "branch_id", "id_branch_nro")
    plan = branches.crossJoin(entity_rows)
    stored = cursors.groupBy("tenant", "branch_id", "entity").agg(
        F.max("last_extracted_at").alias("last_extracted_at")
    )
    with_cursor = plan.join(stored, ["tenant", "branch_id", "entity"], "left")
    incremental = (F.col("load_mode") == "incremental") & F.col("last_extracted_at").isNotNull()
    return with_cursor.select(
        "tenant",
        "branch_id",
        "id_branch_nro",
        "entity",
        "load_mode",
        "page_size",
        "last_extracted_at",
        F.when(incremental, F.concat(F.lit("gte."), cursor_text(F.col("last_extracted_at")))).alias(
            "created_filter"
        ),
        F.when(F.col("fields").isNotNull(), F.array_join("fields", ",")).alias("fields_param"),
    )


DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)
DEFAULT_MAX_AGE = _dt.timedelta(days=2)


def stale_cursors(
    status: DataFrame,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    max_age: _dt.timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """Active branch and entity pairs whose extraction is missing or older
    than ``max_age`` at ``as_of``, for alerting on stalled pulls."""
    as_of_col = F.lit(as_of).cast("timestamp")
    age_hours = (F.unix_micros(as_of_col) - F.unix_micros(F.col("last_extracted_at"))) / F.lit(3_600_000_000)
    return (
        status.select(
            "tenant",
            "branch_id",
            "id_branch_nro",
            "entity",
            "load_mode",
            "last_extracted_at",
            age_hours.alias("age_hours"),
        )
        .withColumn(
            "state",
            F.when(F.col("last_extracted_at").isNull(), F.lit("missing")).when(
                F.col("age_hours") > max_age.total_seconds() / 3600, F.lit("stale")
            ),
        )
        .where(F.col("state").isNotNull())
    )


def stale_cursors_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, folder)
    return stale_cursors(extraction_status(t.branch_registry(), t.entity_settings(), t.extraction_cursors()))


def extraction_status_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, folder)
    return extraction_status(t.branch_registry(), t.entity_settings(), t.extraction_cursors())


# --- DuckDB statements ---------------------------------------------------------------
# An independent statement of the extraction plan; tests compare with it.

EXTRACTION_STATUS_SQL = """
WITH b AS (SELECT DISTINCT tenant, branch_id, id_branch_nro FROM branch_registry WHERE is_active),
c AS (SELECT tenant, branch_id, entity, MAX(last_extracted_at) AS last_extracted_at
      FROM extraction_cursors GROUP BY ALL)
SELECT b.tenant, b.branch_id, b.id_branch_nro, s.entity, s.load_mode, s.page_size,
       c.last_extracted_at,
       CASE WHEN s.load_mode = 'incremental' AND c.last_extracted_at IS NOT NULL
            THEN 'gte.' || strftime(date_trunc('second', c.last_extracted_at), '%Y-%m-%dT%H:%M:%SZ')
       END AS created_filter,
       array_to_string(s.fields, ',') AS fields_param
FROM b CROSS JOIN entity_settings s
LEFT JOIN c ON c.tenant = b.tenant AND c.branch_id = b.branch_id AND c.entity = s.entity
"""
