"""Loading landed API pages into the raw store of record versions.

The raw store keeps one row per distinct content of a record, per branch.
Content is compared as a JSON value through a digest of the canonical text,
so key order and white space never create a new version. Loads are
idempotent: rerunning a load adds nothing.

Incremental entities append unseen versions (an anti-join on the record key
and digest); full-refresh entities replace a (tenant, entity, branch) slice
with the latest complete pull. Only complete pulls of active branches load,
and a failed or cut-off pull leaves its branch untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.json import content_digest, parse
from tillwise.operators.branches import (
    active_branch_keys,
)
from tillwise.operators.pulls import (
    PAGE_SIZE,
    PULL_KEY,
    complete_pull_keys,
    complete_pulls,
    envelope,
    page_documents,
    page_records,
    pull_status,
)
from tillwise.operators.versions import first_arrivals, top_per_key
from tillwise.session import use_utc
from tillwise.sources.tables import RAW_COLUMNS, Tables

VERSION_KEY = ("tenant", "entity", "branch_id", "record_id", "payload_checksum")
SLICE_KEY = ("tenant", "entity", "branch_id")


def landed_versions(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Envelope rows of every document of every pull, repeats kept."""
    return envelope(page_documents(pages), page_size)


def dedupe_batch(versions: DataFrame) -> DataFrame:
    """One row per record and content within each pull; the smallest
    ``ingest_seq`` (the first arrival in the pull) wins."""
    return top_per_key(
        versions,
        (*VERSION_KEY, "extracted_at"),
        (F.col("ingest_seq").asc(),),
    )


def stored_versions(raw: DataFrame, digests_comparable: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """(tenant, entity, branch_id, record_id, payload_checksum) of stored rows, and their ``extra`` columns.

    Stored checksums written by another tool are not comparable with this
    library's digests, so by default the digest is recomputed from the stored
    payload. A raw store written by this library (or rewritten once by
    :func:`rehash_raw_history`) can pass ``digests_comparable=True`` and skip
    reading payloads altogether.
    """
    if digests_comparable:
        return raw.select(*VERSION_KEY, *extra)
    return raw.select(
        "tenant",
        "entity",
        "branch_id",
        "record_id",
        content_digest(parse(F.col("payload"))).alias("payload_checksum"),
        *extra,
    )


def landed_slices(pages: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    """(tenant, entity, branch_id) with stored entity names of the slices that
    landed pages touch, optionally only for the API ``entities`` given (a
    one-column frame ``api_entity``). Holds
    at most one row per branch and entity."""
    keys = pages.select("tenant", F.col("entity").alias("api_entity"), "branch_id").distinct()
    if entities is not None:
        keys = keys.join(entities, "api_entity", "left_semi")
    return keys.select("tenant", F.regexp_replace("api_entity", "-", "_").alias("entity"), "branch_id")


def stored_in_slices(raw: DataFrame, slices: DataFrame, digests_comparable: bool = False) -> DataFrame:
    """Stored version keys of only the given (tenant, entity, branch) slices.

    On a raw store partitioned by those columns the broadcast semi-join lets
    Spark prune whole partitions, and digests are computed only for slices
    that can match. ``slices`` has few rows, but Spark may judge it by the pages it comes
    from and shuffle the stored rows, so the broadcast is asked for.
    """
    return stored_versions(raw.join(F.broadcast(slices), list(SLICE_KEY), "left_semi"), digests_comparable)


def stored_records(raw: DataFrame, landed: DataFrame, digests_comparable: bool = False) -> DataFrame:
    """Stored version keys of only the records that landed; the others' payloads are not parsed."""
    records = ["tenant", "entity", "branch_id", "record_id"]
    return stored_versions(raw.join(landed.select(*records).distinct(), records, "left_semi"), digests_comparable)


def unseen_versions(pages: DataFrame, raw: DataFrame, digests_comparable: bool = False) -> DataFrame:
    """Versions in landed pages that the raw store does not hold yet.

    Every pull counts, complete or not; within a pull the first copy wins.
    The stored row wins whatever its extraction time.
    """
    batch = dedupe_batch(landed_versions(pages)).select(*RAW_COLUMNS)
    stored = stored_records(raw, batch, digests_comparable)
    return batch.join(stored, list(VERSION_KEY), "left_anti").select(*RAW_COLUMNS)


def complete_pull_list(pages: DataFrame) -> DataFrame:
    """Complete pulls; the list comes from the markers alone (no bodies)."""
    return complete_pull_keys(pages)


def loadable_pages(
    pages: DataFrame, registry: DataFrame, complete: DataFrame | None = None
) -> DataFrame:
    """Landed rows of complete pulls from active registered branches; the
    pages never shuffle here, both filters are broadcast semi-joins."""
    pulls = complete if complete is not None else complete_pull_list(pages)
    return pages.join(pulls, list(PULL_KEY), "left_semi").join(
        active_branch_keys(registry), ["tenant", "branch_id"], "left_semi"
    )


def _loadable(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Envelope rows of complete pulls from active registered branches."""
    return landed_versions(loadable_pages(pages, registry))


def append_versions(
    candidates: DataFrame, raw: DataFrame, slices: DataFrame, digests_comparable: bool = False
) -> DataFrame:
    """New rows to append: the first copy of each version (smallest
    ``extracted_at``, then ``ingest_seq``) that the store does not hold.
    ``slices`` covers every (tenant, entity, branch) of the candidates."""
    first = first_arrivals(candidates, VERSION_KEY).select(*RAW_COLUMNS)
    stored = stored_in_slices(raw, slices, digests_comparable)
    return first.join(stored, list(VERSION_KEY), "left_anti").select(*RAW_COLUMNS)


def append_load(
    pages: DataFrame, raw: DataFrame, registry: DataFrame, digests_comparable: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(raw after the load, appended rows): unseen versions of all complete
    pulls of active branches. Applying it to its own output adds nothing."""
    new = append_versions(_loadable(pages, registry), raw, landed_slices(pages), digests_comparable)
    return raw.select(*RAW_COLUMNS).unionByName(new), new


def _mode_by_entity(settings: DataFrame) -> DataFrame:
    modes = settings.select(F.col("entity").alias("api_entity"), "load_mode").dropDuplicates(["api_entity"])
    return modes


def entities_in_mode(settings: DataFrame, mode: str) -> DataFrame:
    """API entity names (``api_entity``) whose load mode is ``mode``."""
    names = settings.where(F.col("load_mode") == mode).select(F.col("entity").alias("api_entity")).distinct()
    return names


def latest_snapshots(
    pages: DataFrame,
    registry: DataFrame,
    settings: DataFrame,
    complete: DataFrame | None = None,
) -> DataFrame:
    """(tenant, entity, branch_id, extracted_at) of the latest complete pull
    per slice of a full-refresh entity, from an active branch."""
    full = entities_in_mode(settings, "full").withColumnRenamed("api_entity", "api")
    pulls = (
        (complete if complete is not None else complete_pull_keys(pages))
        .join(active_branch_keys(registry), ["tenant", "branch_id"], "left_semi")
        .join(full, F.col("entity") == F.col("api"), "left_semi")
    )
    latest = pulls.groupBy("tenant", "branch_id", "entity").agg(F.max("extracted_at").alias("extracted_at"))
    return latest.select(
        "tenant",
        F.regexp_replace("entity", "-", "_").alias("stored_entity"),
        "branch_id",
        F.col("entity").alias("api_entity"),
        "extracted_at",
    )


def full_refresh_rows(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Documents of the given snapshot pulls, one per (record_id, content)."""
    keys = snapshots.select("tenant", "branch_id", F.col("api_entity").alias("entity"), "extracted_at")
    snap_pages = pages.join(keys, list(PULL_KEY), "left_semi")
    return dedupe_batch(landed_versions(snap_pages)).select(*RAW_COLUMNS)


def full_refresh_load(
    pages: DataFrame, raw: DataFrame, settings: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(raw after the load, replacement rows, replaced slices).

    Each slice of a full-refresh entity with a complete pull from an active
    branch is replaced by its latest complete pull; an empty pull empties the
    slice. Every other row is kept as stored.
    """
    snapshots = latest_snapshots(pages, registry, settings)
    slices = snapshots.select("tenant", F.col("stored_entity").alias("entity"), "branch_id")
    rows = full_refresh_rows(pages, snapshots)
    kept = raw.select(*RAW_COLUMNS).join(slices, list(SLICE_KEY), "left_anti")
    return kept.unionByName(rows), rows, slices


def _cursor_by_pair(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy("tenant", "branch_id", F.col("entity").alias("api_entity")).agg(
        F.max("last_extracted_at").alias("cursor")
    )


def cursor_filter(
    versions: DataFrame, cursors: DataFrame, settings: DataFrame
) -> DataFrame:
    """Keep what the source's creation-time filter would send.

    Documents of incremental entities need ``source_created_at`` at or after
    the pair's cursor floored to whole seconds (a NULL creation time drops);
    without a cursor everything is kept, as it is for full-refresh entities.
    """
    modes = _mode_by_entity(settings)
    with_cursor = versions.join(modes, "api_entity", "left").join(
        _cursor_by_pair(cursors), ["tenant", "branch_id", "api_entity"], "left"
    )
    keep = (
        (F.coalesce(F.col("load_mode"), F.lit("full")) != "incremental")
        | F.col("cursor").isNull()
        | (F.col("source_created_at") >= F.date_trunc("second", F.col("cursor")))
    )
    return with_cursor.where(keep)


def incremental_scan(pages: DataFrame, cursors: DataFrame, settings: DataFrame) -> DataFrame:
    """Documents of every pull after the per-branch cursor filter."""
    return cursor_filter(landed_versions(pages), cursors, settings).select(*RAW_COLUMNS)


def advance_cursors(
    loading: DataFrame, cursors: DataFrame, registry: DataFrame
) -> DataFrame:
    """Cursors after a run, given the pulls that loaded (tenant, branch_id,
    entity, extracted_at): each pair of an active branch moves to its latest
    loading pull's start time, even if older than the stored cursor; every
    other cursor stays, NULL ones included."""
    moved = (
        loading.join(active_branch_keys(registry), ["tenant", "branch_id"], "left_semi")
        .groupBy("tenant", "branch_id", "entity")
        .agg(F.max("extracted_at").alias("moved_to"))
    )
    stored = cursors.dropDuplicates(["tenant", "branch_id", "entity"])
    return stored.join(moved, ["tenant", "branch_id", "entity"], "full").select(
        "tenant",
        "branch_id",
        "entity",
        F.when(F.col("moved_to").isNotNull(), F.col("moved_to"))
        .otherwise(F.col("last_extracted_at"))
        .alias("last_extracted_at"),
    )


def cursor_upsert(
    pages: DataFrame,
    cursors: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Cursors after the run: each pair with a complete, non-empty pull of an
    active branch moves to that pull's start time (the latest such pull, even
    if older than the stored cursor); every other cursor stays."""
    loading = complete_pulls(pages).where(F.col("records") > 0).select(*PULL_KEY)
    return advance_cursors(loading, cursors, registry)


def cursors_from_audit(audit: DataFrame, cursors: DataFrame, registry: DataFrame) -> DataFrame:
    """The same cursors from a run's load audit: a ``loaded`` pull is exactly
    a complete, non-empty one, so the pages need not be read again."""
    return advance_cursors(audit.where(F.col("outcome") == "loaded").select(*PULL_KEY), cursors, registry)


def load_audit(pages: DataFrame) -> DataFrame:
    """Per pull: distinct pages, documents and outcome (loaded, empty, failed).

    A pull that failed or never reported ``done`` is ``failed``.
    """
    status = pull_status(pages)
    outcome = (
        F.when(F.col("has_failed") | ~F.col("has_done"), F.lit("failed"))
        .when(F.col("records") == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return status.select(*PULL_KEY, "pages", "records", outcome.alias("outcome"))


def page_range(pages: DataFrame, start_page: int = 1, max_pages: int = -1) -> DataFrame:
    """``page`` rows from ``start_page`` on, at most ``max_pages`` pages per pull
    (``-1`` for no limit); a filter Spark pushes into the scan."""
    cond = (F.col("status") == "page") & (F.col("page") >= start_page)
    if max_pages != -1:
        cond = cond & (F.col("page") < start_page + max_pages)
    return pages.where(cond).select(
        "tenant", "branch_id", "entity", "extracted_at", "page", "status", "body"
    )


def sparse_fields(pages: DataFrame, settings: DataFrame) -> DataFrame:
    """Documents reduced to their entity's requested field list.

    For an entity with a field list, a document keeps ``type`` and ``id`` and,
    within ``attributes`` and ``relationships``, only the listed keys; other
    entities pass unchanged. Runs on variant maps inside the JVM.
    """
    fields = (
        settings.where(F.col("fields").isNotNull()).select(
            F.col("entity").alias("entity"), F.col("fields").alias("wanted")
        )
    )
    docs = page_documents(pages).join(fields, "entity", "left")
    doc = F.col("doc")

    def reduced(section: str) -> Column:
        as_map = F.variant_get(doc, f"$.{section}", "map<string,variant>")
        whole = F.variant_get(doc, f"$.{section}", "variant")
        kept = F.map_filter(as_map, lambda k, _: F.array_contains(F.col("wanted"), k))
        return F.when(as_map.isNotNull(), F.to_variant_object(kept)).otherwise(whole)

    slim = F.to_json(
        F.struct(
            F.variant_get(doc, "$.type", "variant").alias("type"),
            F.variant_get(doc, "$.id", "variant").alias("id"),
            reduced("attributes").alias("attributes"),
            reduced("relationships").alias("relationships"),
        )
    )
    return docs.select(
        "tenant",
        "branch_id",
        "entity",
        "extracted_at",
        "page",
        "position",
        F.when(F.col("wanted").isNotNull(), slim).otherwise(F.to_json(doc)).alias("document"),
    )


def rehash_raw_history(raw: DataFrame) -> DataFrame:
    """Stored versions with checksums recomputed as content digests.

    Rows of one record that now share a digest collapse to the earliest
    (extraction time, then ``ingest_seq``).
    """
    rehashed = raw.select(
        "tenant",
        "entity",
        "record_id",
        "branch_id",
        "extracted_at",
        "payload",
        "source_created_at",
        content_digest(parse(F.col("payload"))).alias("payload_checksum"),
        "ingest_seq",
    )
    return first_arrivals(rehashed, VERSION_KEY).select(*RAW_COLUMNS)


def raw_ingest_plan(
    pages: DataFrame,
    raw: DataFrame,
    cursors: DataFrame,
    settings: DataFrame,
    registry: DataFrame,
    digests_comparable: bool = False,
    stored: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Everything one ingest run derives, as lazy DataFrames.

    ``stored`` may give the keys and digests of ``raw``'s versions, so that its
    payloads need not be read to compare them.

    ``raw``: the store after the run; ``appended``: new versions of
    incremental entities; ``replacement`` and ``replaced_slices``: the new
    contents of full-refresh slices; ``audit``: the load audit per pull
    (cursors follow from it with :func:`cursors_from_audit`).
    """
    complete = complete_pull_list(pages)
    incremental_entities = entities_in_mode(settings, "incremental")
    incremental_pages = loadable_pages(pages, registry, complete).join(
        incremental_entities.withColumnRenamed("api_entity", "entity"), "entity", "left_semi"
    )
    versions = landed_versions(incremental_pages)
    filtered = cursor_filter(versions, cursors, settings).select(*RAW_COLUMNS)
    appended = append_versions(
        filtered,
        raw if stored is None else stored,
        landed_slices(pages, incremental_entities),
        digests_comparable or stored is not None,
    )

    snapshots = latest_snapshots(pages, registry, settings, complete)
    replacement = full_refresh_rows(pages, snapshots)
    slices = snapshots.select("tenant", F.col("stored_entity").alias("entity"), "branch_id")
    kept = raw.select(*RAW_COLUMNS).join(slices, list(SLICE_KEY), "left_anti")
    after = kept.unionByName(replacement).unionByName(appended)
    return {
        "raw": after,
        "appended": appended,
        "replacement": replacement,
        "replaced_slices": slices,
        "audit": load_audit(pages),
    }


# --- entry points over a table folder -------------------------------------------


def page_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_records(Tables(spark, folder).api_pages())


def envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return landed_versions(Tables(spark, folder).api_pages()).select(*RAW_COLUMNS)


def dedupe_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return dedupe_batch(landed_versions(Tables(spark, folder).api_pages())).select(*RAW_COLUMNS)


def incremental_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, folder)
    return incremental_scan(t.api_pages(), t.extraction_cursors(), t.entity_settings())


def load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_audit(Tables(spark, folder).api_pages())


def page_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_range(Tables(spark, folder).api_pages())


def sparse_fields_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sparse_fields(t.api_pages(), t.entity_settings())



# --- DuckDB statements ---------------------------------------------------------------
# An independent statement of the load audit; tests compare with it.

LOAD_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT * FROM api_pages),
d AS (
  SELECT tenant, branch_id, entity, extracted_at, page, status,
         CASE WHEN status = 'page'
              THEN COALESCE(json_array_length(CAST(body AS JSON)->'$.data'), 0) ELSE 0 END AS n
  FROM p
)
SELECT tenant, branch_id, entity, extracted_at,
       COUNT(DISTINCT page) FILTER (WHERE status = 'page') AS pages,
       CAST(SUM(n) AS BIGINT) AS records,
       CASE WHEN bool_or(status = 'failed') OR NOT bool_or(status = 'done') THEN 'failed'
            WHEN SUM(n) = 0 THEN 'empty' ELSE 'loaded' END AS outcome
FROM d GROUP BY ALL
"""
