"""Small hand-built inputs: raw versions, registry rows and landed pages.

All tenants, branches, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from tillwise.sources.tables import (
    API_PAGES_SCHEMA,
    BRANCH_CONFIG_SCHEMA,
    BRANCH_REGISTRY_SCHEMA,
    CURSOR_SCHEMA,
    ENTITY_SETTINGS_SCHEMA,
    RAW_SCHEMA,
)

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def doc(id_=None, attributes=None, relationships=None, type_="Thing", **extra):
    d = {"type": type_}
    if id_ is not ...:
        d["id"] = id_
    if attributes is not None:
        d["attributes"] = attributes
    if relationships is not None:
        d["relationships"] = {k: {"data": v} for k, v in relationships.items()}
    d.update(extra)
    return d


def link(id_, type_="Ref"):
    return {"type": type_, "id": id_}


def raw_row(entity, document, record_id=None, tenant="t1", branch="t1-a", hours=0.0, seq=0):
    payload = json.dumps(document, sort_keys=True, separators=(", ", ": "))
    if record_id is None:
        record_id = document.get("id") if document.get("id") is not None else "f" * 32
    return (
        tenant,
        entity,
        str(record_id),
        branch,
        at(hours),
        payload,
        None,
        hashlib.md5(payload.encode()).hexdigest(),
        seq,
    )


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def registry_df(spark, rows=None):
    rows = rows or [
        ("t1", 1, "t1-a", "ref-a", "Branch A", True, T0, T0),
        ("t1", 2, "t1-b", "ref-b", "Branch B", False, T0, T0),
        ("t2", 1, "t2-a", "ref-c", "Other A", True, T0, T0),
    ]
    return spark.createDataFrame(rows, BRANCH_REGISTRY_SCHEMA)


def config_df(spark, rows):
    return spark.createDataFrame(rows, BRANCH_CONFIG_SCHEMA)


def cursors_df(spark, rows):
    return spark.createDataFrame(rows, CURSOR_SCHEMA)


SETTINGS = [
    ("sales", "full", None, 500, None, None),
    ("items", "full", None, 500, None, None),
    ("expenses", "incremental", "createdAt", 500, "expense", ["amount", "createdAt", "provider"]),
    ("providers", "full", None, 500, "provider", ["name", "email"]),
]


def settings_df(spark, rows=None):
    return spark.createDataFrame(rows or SETTINGS, ENTITY_SETTINGS_SCHEMA)


def page_row(entity, documents, page=1, tenant="t1", branch="t1-a", hours=0.0, status="page", body=...):
    if body is ...:
        body = json.dumps({"data": documents}) if status == "page" else None
    return (tenant, branch, entity, at(hours), page, status, body)


def pull(entity, documents, tenant="t1", branch="t1-a", hours=0.0, end="done", page_size=500):
    """Rows of one pull: full pages, a last short (possibly empty) page, a marker."""
    rows = []
    chunks = [documents[i : i + page_size] for i in range(0, len(documents), page_size)]
    if not chunks or len(chunks[-1]) == page_size:
        chunks.append([])
    for n, chunk in enumerate(chunks, start=1):
        rows.append(page_row(entity, chunk, n, tenant, branch, hours))
    if end:
        rows.append(page_row(entity, None, len(chunks), tenant, branch, hours, status=end,
                             body="upstream error" if end == "failed" else None))
    return rows


def pages_df(spark, rows):
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)
