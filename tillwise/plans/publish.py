"""Materialising gold, publishing tables and views under stable names, tenant
models, and the scheduled run over every tenant.

Gold tables are written to a new run folder each time, partitioned by tenant,
checked, and only then published: the warehouse records which folder is a
table's current one. A failed table keeps its previous folder, readers never see
a half-built table, and a later session finds the same tables with
:func:`open_published`.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.plans.gold import GOLD_TABLES, MINOR_ENTITIES, MINOR_TABLES, Gold
from tillwise.plans.loads import DEFAULT_NOW, raw_ingest_run
from tillwise.plans.registry import branch_registry_upsert
from tillwise.plans.silver import publish_silver
from tillwise.session import new_run_id, read_parquet_if_present, run_folder, use_utc, warehouse_dir
from tillwise.sources.store import OverlaidStore, RawStore, write_table
from tillwise.sources.tables import Tables

REFRESH_SCHEMA = "table_name string, status string, rows bigint"

# Gold tables are independent, so a few are written at once; each write is
# itself a parallel Spark job.
PARALLEL_TABLES = 4


PUBLISHED_SCHEMA = "path string, columns string, published_at timestamp"
log = logging.getLogger(__name__)


def record_published(root: str, name: str, path: str, table: DataFrame) -> None:
    """Make ``path``, which holds ``table``, the current folder of table ``name`` for every session that uses ``root``."""
    spark = table.sparkSession
    row = spark.createDataFrame([(path, table.schema.json())], "path string, columns string").withColumn("published_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published/{name}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table last published as ``name``, or None."""
    folder = f"{root.rstrip('/')}/published/{name}"
    if read_parquet_if_present(spark, folder) is None:
        return None
    latest = spark.read.schema(PUBLISHED_SCHEMA).parquet(folder).orderBy(F.desc("published_at"), F.desc("path")).first()
    if latest is None:
        return None
    schema = StructType.fromJson(json.loads(latest.columns))
    return spark.read.schema(schema).parquet(latest.path).select(*schema.names)


def open_published(spark: SparkSession, root: str) -> list[str]:
    """Register the gold tables published under ``root`` in this session; returns their names."""
    found = {name: read_published(spark, root, name) for name, _, _ in GOLD_TABLES}
    for name, table in found.items():
        if table is not None:
            table.createOrReplaceTempView(name)
    return [name for name, table in found.items() if table is not None]


def materialize_table(
    spark: SparkSession, name: str, df: DataFrame, key: str, root: str, run: str
) -> int:
    """Write one table to the run folder, check its key is unique per tenant, and
    publish it under ``name``. Raises if the build or the check fails, in
    which case ``name`` still means the previous table."""
    path = f"{run}/{name}"
    df.write.mode("errorifexists").partitionBy("tenant").parquet(path)
    written = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    keys = written.groupBy("tenant", key).count()
    found = keys.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"), F.max("count").alias("most")).first()
    if found.rows and found.most > 1:
        duplicated = keys.where(F.col("count") > 1).first()
        raise ValueError(f"{name}: key {key} {duplicated[key]} is not unique within tenant {duplicated.tenant}")
    record_published(root, name, path, df)
    written.createOrReplaceTempView(name)
    return found.rows


def refresh_gold(spark: SparkSession, gold: Gold, root: str) -> DataFrame:
    """Rebuild every gold table into a new run folder under ``root``.

    Returns one row per table: ``ok`` with its row count, or ``failed`` with
    the row count of the table still published (NULL if none). One failure
    stops no other table; its cause is logged.
    """
    use_utc(spark)
    run = f"{root.rstrip('/')}/run-{new_run_id()}"

    def build(item: tuple[str, Callable[..., DataFrame], str]) -> tuple[str, str, int | None]:
        name, _, key = item
        source = small if name in MINOR_TABLES else gold
        try:
            return name, "ok", materialize_table(spark, name, source.table(name), key, root, run)
        except Exception:
            log.exception("gold table %s was not rebuilt", name)
        previous = read_published(spark, root, name)
        return name, "failed", None if previous is None else previous.count()

    # Eight tables read these few entities: they are picked out of the history once,
    # and kept on disk, where they take no memory from the tables' sorts and joins.
    minor = gold.raw.where(F.col("entity").isin(MINOR_ENTITIES)).persist(StorageLevel.DISK_ONLY)
    small = Gold(minor, gold.registry, gold.published)
    try:
        with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
            # The tables with a history of their own take longest and start first.
            built = {row[0]: row for row in pool.map(build, sorted(GOLD_TABLES, key=lambda table: table[0] in MINOR_TABLES))}
    finally:
        minor.unpersist()
    return spark.createDataFrame([built[name] for name, _, _ in GOLD_TABLES], REFRESH_SCHEMA)


def gold_refresh_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish all gold tables from the tables in ``folder``."""
    return refresh_gold(spark, Gold.at(spark, folder), f"{warehouse_dir(spark)}/gold")


def publish_gold_views(gold: Gold) -> list[str]:
    """Register every gold table as a (lazy) view under its stable name."""
    for name, _, _ in GOLD_TABLES:
        gold.table(name).createOrReplaceTempView(name)
    return [name for name, _, _ in GOLD_TABLES]


@contextmanager
def gold_views(gold: Gold) -> Iterator[None]:
    """Gold views for the models resolved meanwhile; afterwards tables that were published before stand again."""
    spark = gold.raw.sparkSession
    before = {name: spark.table(name) for name, _, _ in GOLD_TABLES if spark.catalog.tableExists(name)}
    publish_gold_views(gold)
    try:
        yield
    finally:
        for name, table in before.items():
            table.createOrReplaceTempView(name)


Model = str | Callable[[SparkSession], DataFrame]


def apply_model(spark: SparkSession, name: str, model: Model) -> DataFrame:
    """Add or replace the derived table ``name``, given as SQL text over the
    published views or as a function of the session; returns it and
    registers it under ``name`` for later models."""
    df = spark.sql(model) if isinstance(model, str) else model(spark)
    df.createOrReplaceTempView(name)
    return df


# A tenant model: order count and revenue per tenant, branch and sale state,
# for a dashboard of cancelled and open sales.
SALE_STATE_MIX_SQL = """
SELECT o.tenant,
       o.id_branch_nro,
       b.branch,
       o.sale_state,
       COUNT(*) AS orders,
       SUM(o.amount_total) AS revenue
FROM gold_sales_orders o
LEFT JOIN gold_branches b
  ON b.tenant = o.tenant AND b.id_branch_nro = o.id_branch_nro
GROUP BY o.tenant, o.id_branch_nro, b.branch, o.sale_state
"""


def custom_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver and gold views of ``folder`` and apply a tenant model."""
    use_utc(spark)
    gold = Gold.at(spark, folder)
    publish_silver(spark, gold.raw)
    with gold_views(gold):
        return apply_model(spark, "sale_state_mix", SALE_STATE_MIX_SQL)


RUN_REPORT_SCHEMA = "tenant string, step string, table_name string, rows bigint"


def tenant_refresh_run(
    spark: SparkSession,
    tables: Tables,
    store: RawStore | OverlaidStore,
    out: str,
    now: _dt.datetime = DEFAULT_NOW,
    state: str | None = None,
) -> DataFrame:
    """The scheduled run: upsert branches, ingest landed pages, rebuild gold.

    Every tenant goes through the same run at once: tenant is part of every
    key, join, window and partition, so tenants never mix, and one pass over
    all of them replaces a loop of per-tenant jobs. With ``state``, a folder kept
    from run to run, the run continues from the registry and cursors that the
    last one left there, and publishes its own. Returns per tenant the row
    counts of what the run wrote.
    """
    use_utc(spark)
    state = state or out
    registry = read_published(spark, state, "branch_registry")
    cursors = read_published(spark, state, "extraction_cursors")
    registry = tables.branch_registry() if registry is None else registry
    registry = branch_registry_upsert(registry, tables.branch_config(), now)
    write_table(registry, f"{out}/branch_registry")
    registry = spark.read.parquet(f"{out}/branch_registry")
    record_published(state, "branch_registry", f"{out}/branch_registry", registry)
    ingested = raw_ingest_run(
        spark,
        store,
        tables.api_pages(),
        tables.extraction_cursors() if cursors is None else cursors,
        tables.entity_settings(),
        registry,
        f"{out}/ingest",
    )
    record_published(state, "extraction_cursors", f"{out}/ingest/extraction_cursors", ingested["cursors"])
    gold = Gold(ingested["raw"], registry)
    refresh = refresh_gold(spark, gold, f"{state}/gold")
    built = [r["table_name"] for r in refresh.where(F.col("status") == "ok").collect()]
    counted = [
        ("registry", "branch_registry", registry),
        ("ingest", "raw_records", ingested["raw"]),
        ("ingest", "extraction_cursors", ingested["cursors"]),
        ("ingest", "load_audit", ingested["audit"]),
    ] + [("gold", name, spark.table(name)) for name in built]
    parts = [
        df.groupBy("tenant").agg(F.count(F.lit(1)).alias("rows")).select(
            "tenant", F.lit(step).alias("step"), F.lit(name).alias("table_name"), "rows"
        )
        for step, name, df in counted
    ]
    return reduce(DataFrame.unionByName, parts)


def tenant_refresh_run_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Run the scheduled refresh on the tables of ``folder``, over its stored history.

    With ``state``, a folder kept from run to run, the next run continues from
    the stored rows, registry and cursors that this one leaves.
    """
    tables = Tables(spark, folder)
    out = run_folder(spark, "tenant_refresh_run")
    if state is None:
        return tenant_refresh_run(spark, tables, OverlaidStore(tables.raw_records(), f"{out}/raw_records"), out)
    store = RawStore(spark, f"{state.rstrip('/')}/raw_records")
    if read_parquet_if_present(spark, store.path) is None:
        store.write_all(tables.raw_records())
    return tenant_refresh_run(spark, tables, store, out, state=state)
