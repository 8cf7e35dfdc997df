"""Landed API pages: pulls, their outcome, and the record documents they hold.

A pull is every landed row of one (tenant, branch_id, entity, extracted_at):
its ``page`` rows carry ``{"data": [documents...]}`` bodies, and a ``done`` or
``failed`` marker closes it. A pull without a marker was cut off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.casts import lenient_timestamp
from tillwise.functions.json import attr, canonical_json, content_digest, data_array, doc_id

PULL_KEY = ("tenant", "branch_id", "entity", "extracted_at")

# Documents per full page; positions in a pull count from page 1, position 0.
PAGE_SIZE = 500


def pull_status(pages: DataFrame) -> DataFrame:
    """Per pull: whether it has a ``done`` / ``failed`` marker, distinct pages
    and the number of documents, counting an exactly repeated row once.

    Repeated rows are recognised by a digest of the body, so the shuffle that
    removes them carries a few small columns per page, never the bodies.
    """
    is_page = F.col("status") == "page"
    n_docs = F.coalesce(F.json_array_length(F.get_json_object(F.col("body"), "$.data")), F.lit(0))
    rows = pages.select(
        *PULL_KEY,
        "page",
        "status",
        F.md5(F.coalesce(F.col("body"), F.lit(""))).alias("body_digest"),
        F.col("body").isNull().alias("no_body"),
        F.when(is_page, n_docs).otherwise(F.lit(0)).alias("n_docs"),
    ).dropDuplicates([*PULL_KEY, "page", "status", "body_digest", "no_body"])
    return rows.groupBy(*PULL_KEY).agg(
        F.max(F.col("status") == "done").alias("has_done"),
        F.max(F.col("status") == "failed").alias("has_failed"),
        F.count_distinct(F.when(is_page, F.col("page"))).alias("pages"),
        F.sum("n_docs").cast("bigint").alias("records"),
    )


def pull_markers(pages: DataFrame) -> DataFrame:
    """Per pull: whether it has a ``done`` and a ``failed`` marker. Reads only
    the key and status columns, never the bodies."""
    return pages.groupBy(*PULL_KEY).agg(
        F.max(F.col("status") == "done").alias("has_done"),
        F.max(F.col("status") == "failed").alias("has_failed"),
    )


def complete_pull_keys(pages: DataFrame) -> DataFrame:
    """(tenant, branch_id, entity, extracted_at) of complete pulls, from the
    markers alone."""
    markers = pull_markers(pages)
    return markers.where(is_complete(markers)).select(*PULL_KEY)


def is_complete(status: DataFrame) -> Column:
    """A pull loads only when it ended with ``done`` and never ``failed``."""
    return F.col("has_done") & ~F.coalesce(F.col("has_failed"), F.lit(False))


def complete_pulls(pages: DataFrame) -> DataFrame:
    """(tenant, branch_id, entity, extracted_at) of complete pulls."""
    status = pull_status(pages)
    return status.where(is_complete(status)).select(*PULL_KEY, "records")


def page_documents(pages: DataFrame) -> DataFrame:
    """One row per element of the ``data`` array of every ``page`` row, with its
    page and 0-based position and the element as a variant ``doc``.

    A body without ``data``, or with null or empty data, gives no rows; a page
    landed twice gives its documents twice.
    """
    return (
        pages.where(F.col("status") == "page")
        .select(*PULL_KEY, "page", F.posexplode(data_array(F.col("body"))).alias("position", "doc"))
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Landed pages exploded into one row per document, as canonical JSON text."""
    return page_documents(pages).select(
        "tenant",
        "branch_id",
        "entity",
        "extracted_at",
        "page",
        "position",
        canonical_json(F.col("doc")).alias("document"),
    )


def envelope(docs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Wrap page documents in the raw envelope.

    ``record_id`` is the document id, or ``noid-`` plus the content digest when
    it has none, so a retried task derives the same id. ``entity`` is stored
    with ``_`` for ``-``. ``api_entity`` keeps the API spelling for joins with
    settings and cursors.
    """
    digest = content_digest(F.col("doc"))
    return docs.select(
        "tenant",
        F.regexp_replace("entity", "-", "_").alias("entity"),
        F.coalesce(doc_id(F.col("doc")), F.concat(F.lit("noid-"), digest)).alias("record_id"),
        "branch_id",
        "extracted_at",
        canonical_json(F.col("doc")).alias("payload"),
        lenient_timestamp(attr(F.col("doc"), "createdAt")).alias("source_created_at"),
        digest.alias("payload_checksum"),
        ((F.col("page").cast("long") - 1) * page_size + F.col("position")).alias("ingest_seq"),
        F.col("entity").alias("api_entity"),
    )
