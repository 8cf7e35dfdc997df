"""Load jobs that write: append, full refresh, cursors, the whole ingest run,
rehashing history and the branch registry.

Each job computes its result lazily from the input tables, writes it to a new
run folder under the warehouse (see :mod:`tillwise.session`) and returns what
it wrote, read back. Writing to a new folder means a failed run never leaves
a half-written table where readers look.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import ingest
from tillwise.plans.registry import branch_registry_upsert
from tillwise.session import run_folder, use_utc, warehouse_dir
from tillwise.sources.digests import stored_digests
from tillwise.sources.store import OverlaidStore, RawStore, write_table
from tillwise.sources.tables import Tables


def _changed_store(spark: SparkSession, raw: DataFrame, job: str) -> OverlaidStore:
    """The stored history, with the job's changes in a new run folder."""
    return OverlaidStore(raw, f"{run_folder(spark, job)}/raw_records")


def unseen_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Record versions in the landed pages that the raw store does not hold yet."""
    use_utc(spark)
    t = Tables(spark, folder)
    stored = stored_digests(t.raw_records(), warehouse_dir(spark))
    return ingest.unseen_versions(t.api_pages(), stored, digests_comparable=True)


def append_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen versions of complete pulls to the raw store."""
    use_utc(spark)
    t = Tables(spark, folder)
    raw = t.raw_records()
    pages = t.api_pages()
    loadable = ingest.landed_versions(ingest.loadable_pages(pages, t.branch_registry()))
    stored = stored_digests(raw, warehouse_dir(spark))
    new = ingest.append_versions(loadable, stored, ingest.landed_slices(pages), digests_comparable=True)
    store = _changed_store(spark, raw, "append_load")
    store.append(new)
    return store.read()


def full_refresh_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each full-refresh slice with its latest complete snapshot."""
    use_utc(spark)
    t = Tables(spark, folder)
    raw = t.raw_records()
    _, rows, slices = ingest.full_refresh_load(t.api_pages(), raw, t.entity_settings(), t.branch_registry())
    store = _changed_store(spark, raw, "full_refresh_load")
    store.replace_slices(rows, slices)
    return store.read()


def cursor_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Advance cursors after complete, non-empty pulls and write the table."""
    t = Tables(spark, folder)
    cursors = ingest.cursor_upsert(t.api_pages(), t.extraction_cursors(), t.branch_registry())
    path = f"{run_folder(spark, 'cursor_upsert')}/extraction_cursors"
    write_table(cursors, path)
    return spark.read.parquet(path)


def raw_ingest_run(
    spark: SparkSession,
    store: RawStore | OverlaidStore,
    pages: DataFrame,
    cursors: DataFrame,
    settings: DataFrame,
    registry: DataFrame,
    out: str,
    digests_comparable: bool = False,
    stored: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """One ingest run against a live raw store, whose versions' digests ``stored`` may give.

    Reads the landed pages (fixed schema), loads only complete pulls of active
    branches, replaces full-refresh slices, appends unseen versions of
    incremental entities, and writes the load audit and the cursors it moves
    under ``out``. The new rows are computed before the store changes: the
    replacement and the appended rows are written to ``out`` first and read
    back from there, so neither write reads the files it replaces.
    """
    plan = ingest.raw_ingest_plan(pages, store.read(), cursors, settings, registry, digests_comparable, stored)
    write_table(plan["replacement"], f"{out}/replacement")
    write_table(plan["appended"], f"{out}/appended")
    write_table(plan["replaced_slices"], f"{out}/replaced_slices")
    write_table(plan["audit"], f"{out}/load_audit")
    audit = spark.read.parquet(f"{out}/load_audit")
    write_table(ingest.cursors_from_audit(audit, cursors, registry), f"{out}/extraction_cursors")
    replacement = spark.read.parquet(f"{out}/replacement")
    slices = spark.read.parquet(f"{out}/replaced_slices")
    store.replace_slices(replacement, slices)
    store.append(spark.read.parquet(f"{out}/appended"))
    return {
        "raw": store.read(),
        "cursors": spark.read.parquet(f"{out}/extraction_cursors"),
        "audit": spark.read.parquet(f"{out}/load_audit"),
    }


def raw_ingest_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed pages of ``folder`` over its stored
    history; returns the store after the run."""
    use_utc(spark)
    t = Tables(spark, folder)
    store = _changed_store(spark, t.raw_records(), "raw_ingest_run")
    out = store.path.rsplit("/", 1)[0]
    result = raw_ingest_run(
        spark,
        store,
        t.api_pages(),
        t.extraction_cursors(),
        t.entity_settings(),
        t.branch_registry(),
        out,
        stored=stored_digests(t.raw_records(), warehouse_dir(spark)),
    )
    return result["raw"]


def rehash_raw_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored history with content digests as checksums."""
    use_utc(spark)
    raw = Tables(spark, folder).raw_records()
    store = RawStore(spark, f"{run_folder(spark, 'rehash_raw_history')}/raw_records")
    store.write_all(ingest.rehash_raw_history(raw))
    return store.read()


# Registration time used when a run does not pass one, so reruns agree.
DEFAULT_NOW = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def branch_registry_upsert_job(
    spark: SparkSession, folder: str, now: _dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Apply the tenants' branch lists and write the new registry."""
    use_utc(spark)
    t = Tables(spark, folder)
    registry = branch_registry_upsert(t.branch_registry(), t.branch_config(), now)
    path = f"{run_folder(spark, 'branch_registry_upsert')}/branch_registry"
    write_table(registry, path)
    return spark.read.parquet(path)
