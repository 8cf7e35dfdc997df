"""Access to JSON:API documents stored as text.

A document is ``{"type", "id", "attributes": {...}, "relationships": {name:
{"data": {"type", "id"}}}}``. It is parsed once into a variant and then read by
path, which Spark evaluates in the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant (fails on text that is not JSON)."""
    return F.parse_json(text)


def doc_id(doc: Column) -> Column:
    """The document's ``id`` as text; JSON null or absent gives NULL."""
    return F.variant_get(doc, "$.id", "string")


def attr(doc: Column, name: str) -> Column:
    """``attributes.<name>`` as text: numbers and booleans as written, objects
    as JSON; JSON null, an absent key or null attributes give NULL."""
    return F.variant_get(doc, f"$.attributes.{name}", "string")


def rel(doc: Column, name: str) -> Column:
    """Id of the to-one relationship ``<name>``: ``relationships.<name>.data.id``.

    ``data`` that is null, absent or an array (a to-many link) gives NULL.
    """
    return F.variant_get(doc, f"$.relationships.{name}.data.id", "string")


def canonical_json(doc: Column) -> Column:
    """Compact JSON text of a document with the keys of every object sorted.

    Two documents that are equal as JSON values (key order, white space) give
    the same text.
    """
    return F.to_json(doc)


def content_digest(doc: Column) -> Column:
    """32-hex digest of a document's content, independent of key order and
    white space. Used to tell record versions apart."""
    return F.md5(canonical_json(doc))


def data_array(body: Column | str) -> Column:
    """The ``data`` array of a page body as ``array<variant>``; NULL when the
    body has no ``data`` key or it is null."""
    return F.variant_get(F.parse_json(body), "$.data", "array<variant>")
