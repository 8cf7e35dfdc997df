"""Publishing gold tables tenant by tenant.

One job builds a table for all tenants and writes it partitioned by tenant. A value
that cannot be cast is marked in its row, and fails the table of that tenant alone.
Where the value is needed to choose the rows, the whole job fails: a second one finds
every tenant with such a value, and the table is built again for all others at once.
Only a failure of another kind is narrowed down by halving the tenants. A log under
the warehouse records which folder holds a tenant's current table; a failed build adds
nothing there, and the tenant keeps its previous table.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.casts import REFUSED
from tillwise.plans.gold import GOLD_TABLES, MINOR_ENTITIES, MINOR_TABLES, Gold, marked_table, refused_values
from tillwise.plans.publish import PARALLEL_TABLES
from tillwise.session import new_run_id, read_parquet_if_present, use_utc, warehouse_dir
from tillwise.sources.store import write_table

REPORT_SCHEMA = "tenant string, table_name string, status string, rows bigint, reason string"
LOG_SCHEMA = "tenant string, table_name string, path string, columns string"
log = logging.getLogger(__name__)

Outcome = tuple[str, str, str, int | None, str | None]


def _cause(error: Exception) -> str:
    """The line of an error that names the value at fault."""
    lines = str(error).splitlines() or [type(error).__name__]
    return next((line for line in lines if "cannot cast" in line), lines[0])


def _write(table: DataFrame, name: str, key: str, path: str, tenants: list[str]) -> list[Outcome]:
    """Write a table and report each tenant's rows, or a value that was refused, or the key that it holds more than once."""
    write_table(table, path, ["tenant"])
    written = table.sparkSession.read.schema(table.schema).parquet(path)
    reason = F.col(REFUSED) if REFUSED in table.columns else F.lit(None).cast("string")
    keys = written.groupBy("tenant", F.col(key).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("n"), F.min(reason).alias("reason"))
    counted = keys.groupBy("tenant").agg(
        F.sum("n").alias("rows"), F.max("n").alias("most"), F.max_by(F.coalesce("key", F.lit("NULL")), "n").alias("key"), F.min("reason").alias("reason")
    )
    found = {r.tenant: r for r in counted.collect()}  # one row per tenant
    report: list[Outcome] = []
    for tenant in tenants:
        row = found.get(tenant)
        if row and row.reason:
            report.append((tenant, name, "failed", None, row.reason))
        elif row and row.most > 1:
            report.append((tenant, name, "failed", None, f"{key} {row.key} occurs {row.most} times"))
        else:
            report.append((tenant, name, "ok", row.rows if row else 0, None))
    return report


def publish_tenants(gold: Gold, root: str) -> DataFrame:
    """Build and publish every gold table of every registered tenant under ``root``.

    Returns one row per tenant and table: ``ok`` with its row count, or ``failed``
    with the reason.
    """
    spark = gold.raw.sparkSession
    use_utc(spark)
    root, run = root.rstrip("/"), new_run_id()
    tenants = sorted(r.tenant for r in gold.registry.select("tenant").distinct().collect())

    def refused(name: str, part: list[str]) -> dict[str, str]:
        """The reason for each tenant with a value that the table's casts refuse; none if these can't be told."""
        try:
            found = refused_values(name, gold.raw.where(F.col("tenant").isin(part)), gold.registry)
            return {r.tenant: r.reason for r in found.groupBy("tenant").agg(F.min("reason").alias("reason")).collect()}
        except Exception:
            log.warning("the values that fail table %s could not be found", name)
            return {}

    def build(item: tuple[str, Callable[..., DataFrame], str]) -> tuple[list[Outcome], list[tuple]]:
        name, _, key = item
        report, published, parts, searched, numbers = [], [], [tenants], False, count()
        while parts:
            part, path = parts.pop(), f"{root}/run-{run}/{name}-{next(numbers)}"
            raw = minor if name in MINOR_TABLES else gold.raw
            table = marked_table(name, raw.where(F.col("tenant").isin(part)), gold.registry.where(F.col("tenant").isin(part)))
            try:
                outcomes = _write(table, name, key, path, part)
                report += outcomes
                published += [(r[0], name, path, table.drop(REFUSED).schema.json()) for r in outcomes if r[2] == "ok"]
                continue
            except Exception as error:
                cause = _cause(error)
            reasons = {} if searched else refused(name, part)
            searched = True
            report += [(tenant, name, "failed", None, reason) for tenant, reason in reasons.items()]
            rest = [tenant for tenant in part if tenant not in reasons]
            if reasons:
                parts += [rest] if rest else []
            elif len(part) <= 1:
                report += [(tenant, name, "failed", None, cause) for tenant in part]
            else:
                parts += [part[: len(part) // 2], part[len(part) // 2 :]]
        return report, published

    # Eight tables read these few entities: they are picked out of the history once.
    minor = gold.raw.where(F.col("entity").isin(MINOR_ENTITIES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
            # The tables with a history of their own take longest and start first.
            results = list(pool.map(build, sorted(GOLD_TABLES, key=lambda table: table[0] in MINOR_TABLES)))
    finally:
        minor.unpersist()
    report = [row for rows, _ in results for row in rows]
    for tenant, name, status, _, reason in report:
        if status == "failed":
            log.error("tenant %s keeps its previous %s: %s", tenant, name, reason)
    published = spark.createDataFrame([row for _, rows in results for row in rows], LOG_SCHEMA)
    published.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/published-tenants")
    return spark.createDataFrame(report, REPORT_SCHEMA)


class TenantTable(NamedTuple):
    """A published table: the tenants that have it, also without rows, and their rows."""

    tenants: list[str]
    rows: DataFrame


def published_tables(spark: SparkSession, root: str) -> dict[str, TenantTable]:
    """The tables last published under ``root`` for each tenant, by name. Later publishing does not change them."""
    entries = read_parquet_if_present(spark, f"{root.rstrip('/')}/published-tenants")
    if entries is None:
        return {}
    latest = entries.groupBy("tenant", "table_name").agg(F.max(F.struct("published_at", "path", "columns")).alias("last"))
    folders: dict[str, dict[tuple[str, str], list[str]]] = {}
    for r in latest.collect():  # one row per tenant and table
        folders.setdefault(r.table_name, {}).setdefault((r["last"].path, r["last"].columns), []).append(r.tenant)
    found = {}
    for name, parts in folders.items():
        tables = []
        for (path, columns), tenants in parts.items():
            schema = StructType.fromJson(json.loads(columns))
            tables.append(spark.read.schema(schema).parquet(path).select(*schema.names).where(F.col("tenant").isin(tenants)))
        found[name] = TenantTable(sorted(t for part in parts.values() for t in part), reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables))
    return found


def open_tenant_tables(spark: SparkSession, root: str) -> list[str]:
    """Register the tables last published for each tenant under their stable names; returns the names."""
    found = published_tables(spark, root)
    for name, table in found.items():
        table.rows.createOrReplaceTempView(name)
    return sorted(found)


def tenant_gold_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every tenant's gold tables from the tables in ``folder``."""
    return publish_tenants(Gold.at(spark, folder), f"{warehouse_dir(spark)}/gold")
