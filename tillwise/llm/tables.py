"""Shared pieces of the corpus operators: saved intermediates and column handling."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir, ship_package


_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor costs no recomputation, and Spark knows the table's true size when
    it chooses join plans.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make this package importable in Python workers, and bound what they get at once.

    Texts can be long, so batches are smaller than Spark's default unless the
    session sets a size of its own.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH) == "10000":
        spark.conf.set(_BATCH, "1000")


def text_of(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def replaced(df: DataFrame, **columns: Column) -> DataFrame:
    """Set columns; a column of the same name in any letter case is replaced."""
    names = {c.lower() for c in columns}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in names), *(v.alias(k) for k, v in columns.items()))
