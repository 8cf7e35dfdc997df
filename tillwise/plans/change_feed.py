"""What a refresh changed in the published gold tables, row by row.

A BI tool that holds a copy of the tables applies these changes instead of
importing everything again: it drops the keys of all changes and adds the rows
that are marked as added or changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.gold import GOLD_TABLES, Gold
from tillwise.plans.loads import raw_ingest_run_job
from tillwise.plans.publish import PARALLEL_TABLES
from tillwise.plans.tenant_publish import publish_tenants, published_tables
from tillwise.session import new_run_id, run_folder, use_utc
from tillwise.sources.tables import Tables

FEED_SCHEMA = "tenant string, table_name string, row_key string, change string"


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ in any column, and the keys that only ``before`` has.

    Adds ``change``: added, changed or removed; removed rows hold their tenant and
    key alone. Nulls equal each other, so do NaNs, and -0.0 equals 0.0. The
    key must be unique per tenant on both sides.
    """
    values = [c for c in after.columns if c not in ("tenant", key)]
    old = before.select("tenant", key, F.struct(*(F.col(c) if c in before.columns else F.lit(None).cast(after.schema[c].dataType).alias(c) for c in values)).alias("values"))
    new = after.select("tenant", key, F.struct(*values).alias("values"))
    same_row = F.col("old.tenant").eqNullSafe(F.col("new.tenant")) & F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
    change = (
        F.when(F.col("old.values").isNull(), "added")
        .when(F.col("new.values").isNull(), "removed")
        .when(~F.col("old.values").eqNullSafe(F.col("new.values")), "changed")
    )
    joined = old.alias("old").join(new.alias("new"), same_row, "full").withColumn("change", change).where("change is not null")
    ids = [F.when(F.col("change") == "removed", F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in ("tenant", key)]
    return joined.select(*ids, *(F.col(f"new.values.{c}").alias(c) for c in values), "change").select(*after.columns, "change")


def publish_changes(gold: Gold, root: str) -> DataFrame:
    """Publish every tenant's gold tables under ``root`` and report what changed since they were last published there.

    The changed rows of each table are written with all their columns to a new
    folder ``changes-<run>/<table>``. Returns one row per tenant, table and key.
    A tenant's table that fails to build has no changes, as it stays what it was;
    one that was never published before has none either and is to be imported whole.
    """
    spark = gold.raw.sparkSession
    before = published_tables(spark, root)
    built = {(r.tenant, r.table_name) for r in publish_tenants(gold, root).collect() if r.status == "ok"}
    after = published_tables(spark, root)
    folder = f"{root.rstrip('/')}/changes-{new_run_id()}"

    def write(name: str, key: str) -> DataFrame | None:
        tenants = [t for t in before[name].tenants if (t, name) in built] if name in before else []
        if not tenants:
            return None
        old, new = (side[name].rows.where(F.col("tenant").isin(tenants)) for side in (before, after))
        changes = table_changes(old, new, key)
        changes.write.parquet(f"{folder}/{name}")
        written = spark.read.schema(changes.schema).parquet(f"{folder}/{name}")
        return written.select("tenant", F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "change")

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        feeds = list(pool.map(lambda table: write(table[0], table[2]), GOLD_TABLES))
    return reduce(DataFrame.union, (f for f in feeds if f is not None), spark.createDataFrame([], FEED_SCHEMA))


def gold_change_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """What loading the landed pages of ``folder`` changes in the gold tables of its stored history."""
    use_utc(spark)
    tables, root = Tables(spark, folder), f"{run_folder(spark, 'gold_change_feed')}/gold"
    with ThreadPoolExecutor(max_workers=1) as pool:  # loading only reads the stored history, as publishing does
        loaded = pool.submit(raw_ingest_run_job, spark, folder)
        publish_tenants(Gold(tables.raw_records(), tables.branch_registry()), root)
    return publish_changes(Gold(loaded.result(), tables.branch_registry()), root)
