"""Choosing one version per record.

Both operators keep the top row per key with ``row_number() == 1``. Spark plans
that filter as a window group limit that also runs before the shuffle, so each
map task already reduces a key to one row; a record with very many versions
does not land whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ("tenant", "entity", "branch_id", "record_id")


def latest_first() -> tuple[Column, ...]:
    """Latest first: extraction time, then position in the load, then checksum."""
    return (
        F.col("extracted_at").desc(),
        F.col("ingest_seq").desc(),
        F.col("payload_checksum").desc(),
    )


def earliest_first() -> tuple[Column, ...]:
    """Earliest first: the first copy of a version to arrive."""
    return (F.col("extracted_at").asc(), F.col("ingest_seq").asc())


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``; columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_versions(df: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The current stored version of every record: latest ``extracted_at``,
    then larger ``ingest_seq``, then larger ``payload_checksum``."""
    return top_per_key(df, keys, latest_first())


def first_arrivals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first copy per ``keys``: smallest ``extracted_at``, then ``ingest_seq``."""
    return top_per_key(df, keys, earliest_first())
