"""Refreshes that continue from one another: after an outage every landed pull is
loaded in the order of its start, each on the registry, stored rows and cursors
that the one before left.
"""

from __future__ import annotations

import datetime as _dt
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.branches import active_branch_keys
from tillwise.operators.pulls import PULL_KEY
from tillwise.plans import ingest
from tillwise.plans.gold import Gold
from tillwise.plans.publish import refresh_gold
from tillwise.plans.registry import branch_registry_upsert
from tillwise.session import new_run_id, run_folder, use_utc
from tillwise.sources.run_log import RunLog
from tillwise.sources.store import write_table
from tillwise.sources.tables import RAW_COLUMNS, RAW_SCHEMA, Tables

OUTCOME_SCHEMA = (
    T.StructType()
    .add("tenant", "string")
    .add("branch_id", "string")
    .add("entity", "string")
    .add("extracted_at", "timestamp")
    .add("outcome", "string")
    .add("rows_before", "long")
    .add("rows_after", "long")
    .add("cursor_before", "timestamp")
    .add("cursor_after", "timestamp")
)
SLICE = list(ingest.SLICE_KEY)


def _by_slice(pulls: DataFrame) -> DataFrame:
    """Pulls with the entity as the store spells it; ``api_entity`` keeps the source's name."""
    return pulls.withColumnRenamed("entity", "api_entity").withColumn("entity", F.regexp_replace("api_entity", "-", "_"))


def refresh_once(log: RunLog, pages: DataFrame, config: DataFrame, settings: DataFrame, now: _dt.datetime) -> None:
    """One refresh: apply the branch lists, load the pulls in ``pages`` and move the cursors, then commit.

    The pulls share one start, so a slice has at most one of them.
    """
    spark, run, cursors = log.spark, new_run_id(), log.cursors()
    log.write(run, "branch_registry", branch_registry_upsert(log.registry(), config, now))
    registry = log.written(run, "branch_registry", log.registry().schema)
    active = active_branch_keys(registry).withColumn("is_active", F.lit(True))
    outcome = F.when(F.col("is_active"), F.col("outcome")).otherwise("skipped")
    audit = ingest.load_audit(pages).join(active, ["tenant", "branch_id"], "left").withColumn("outcome", outcome).drop("is_active")
    log.write(run, "load_audit", audit)
    audit = log.written(run, "load_audit", audit.schema)

    # The pages are parsed once; every later step reads the documents that can load.
    modes = settings.select(F.col("entity").alias("api_entity"), "load_mode").dropDuplicates(["api_entity"])
    loading = _by_slice(audit.where(F.col("outcome").isin("loaded", "empty"))).join(modes, "api_entity").select(*SLICE, "api_entity", "load_mode")
    landed = ingest.landed_versions(pages.join(audit.where(F.col("outcome") == "loaded"), list(PULL_KEY), "left_semi"))
    write_table(landed, f"{log.root}/landed/run={run}")
    landed = log.written(run, "landed", landed.schema).join(loading, [*SLICE, "api_entity"])

    replaced = loading.where(F.col("load_mode") == "full").select(*SLICE)
    snapshots = ingest.dedupe_batch(landed.where(F.col("load_mode") == "full"))
    wanted = ingest.cursor_filter(landed.where(F.col("load_mode") == "incremental").drop("load_mode"), cursors, settings)
    appending = loading.where(F.col("load_mode") == "incremental").select(*SLICE)
    unseen = ingest.append_versions(wanted, log.version_keys(), appending, digests_comparable=True)
    log.write(run, "added", snapshots.select(*RAW_COLUMNS).unionByName(unseen))
    log.write(run, "replaced", replaced)
    log.write(run, "extraction_cursors", ingest.cursors_from_audit(audit, cursors, registry))

    added = log.written(run, "added", RAW_SCHEMA).groupBy(*SLICE).agg(F.count("*").alias("added"))
    emptied = log.written(run, "replaced", replaced.schema).withColumn("emptied", F.lit(True))
    before = log.slice_rows()
    after = before.join(added, SLICE, "full").join(emptied, SLICE, "left")
    kept = F.when(F.col("emptied"), 0).otherwise(F.coalesce("rows", F.lit(0)))
    log.write(run, "slice_rows", after.select(*SLICE, (kept + F.coalesce("added", F.lit(0))).cast("long").alias("rows")))

    def cursor(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("tenant", "branch_id", F.col("entity").alias("api_entity")).agg(F.max("last_extracted_at").alias(name))

    pair = ["tenant", "branch_id", "api_entity"]
    report = (
        _by_slice(audit)
        .join(before.withColumnRenamed("rows", "rows_before"), SLICE, "left")
        .join(log.written(run, "slice_rows", before.schema).withColumnRenamed("rows", "rows_after"), SLICE, "left")
        .join(cursor(cursors, "cursor_before"), pair, "left")
        .join(cursor(log.written(run, "extraction_cursors", cursors.schema), "cursor_after"), pair, "left")
        .fillna(0, ["rows_before", "rows_after"])
        .drop("entity")
        .withColumnRenamed("api_entity", "entity")
    )
    log.write(run, "outcomes", report.select(*OUTCOME_SCHEMA.names))
    log.commit(run)


def refresh_catch_up(spark: SparkSession, tables: Tables, state: str) -> DataFrame:
    """Run every landed refresh that ``state`` does not hold yet, then publish gold under ``state``.

    ``state`` is a folder kept from session to session. Pulls that were reported
    before are not loaded again, so a scheduled job calls this after each landing.
    Returns one row per pull of all runs so far: its outcome, and its slice's
    stored rows and cursor before and after the run.
    """
    use_utc(spark)
    log = RunLog(tables.raw_records(), f"{state.rstrip('/')}/store")
    log.start(tables.branch_registry(), tables.extraction_cursors())
    pages, config, settings = tables.api_pages(), tables.branch_config(), tables.entity_settings()
    waiting = pages.join(log.changes("outcomes", OUTCOME_SCHEMA), list(PULL_KEY), "left_anti")
    starts = [r.extracted_at for r in waiting.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    appending = ingest.landed_slices(waiting, ingest.entities_in_mode(settings, "incremental"))
    with log.comparing_in(appending) if len(starts) > 1 else nullcontext():
        for start in starts:
            refresh_once(log, waiting.where(F.col("extracted_at") == start), config, settings, start)
    if starts:
        refresh_gold(spark, Gold(log.read(), log.registry()), f"{state.rstrip('/')}/gold")
    return log.changes("outcomes", OUTCOME_SCHEMA).drop("place")


def refresh_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on all pulls landed in ``folder``, from its stored history on."""
    return refresh_catch_up(spark, Tables(spark, folder), run_folder(spark, "refresh_catch_up"))
