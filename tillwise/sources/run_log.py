"""The raw store as a fixed history plus the changes of every refresh since.

Each refresh adds its rows, the slices it replaced, and the registry, cursors and
row counts it left, all under its run id; a last small file commits them together.
Nothing that was written before is touched, so a refresh that fails halfway leaves
no trace for readers, and a later session continues from the last committed one.

Record versions are told apart by content digests. Those of the history are
computed once, when the log is started; added rows carry their own. Loads compare
with these keys and never read a stored payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.plans.ingest import SLICE_KEY, VERSION_KEY, stored_in_slices, stored_versions
from tillwise.session import new_run_id, read_parquet_if_present
from tillwise.sources.store import write_table
from tillwise.sources.tables import BRANCH_REGISTRY_SCHEMA, CURSOR_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

KEYS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in VERSION_KEY])
SLICE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SLICE_KEY])
COUNTS_SCHEMA = T.StructType([*SLICE_SCHEMA.fields, T.StructField("rows", T.LongType())])


class RunLog:
    """Changes to ``history`` (stored record versions), kept under ``root``."""

    def __init__(self, history: DataFrame, root: str):
        self.spark: SparkSession = history.sparkSession
        self.history = history.select(*RAW_COLUMNS)
        self.root = root.rstrip("/")
        self.runs = self._committed()
        self._picked_keys: DataFrame | None = None

    def _committed(self) -> list[str]:
        """Run ids in the order of their commits."""
        commits = read_parquet_if_present(self.spark, f"{self.root}/commits")
        return [] if commits is None else [r.run for r in commits.orderBy("place").collect()]

    def start(self, registry: DataFrame, cursors: DataFrame) -> None:
        """Take over the first registry and cursors and digest the history, unless that was done before."""
        if self.runs:
            return
        run = new_run_id()
        write_table(stored_versions(self.history), f"{self.root}/history_keys/run={run}")
        self.write(run, "branch_registry", registry)
        self.write(run, "extraction_cursors", cursors)
        self.write(run, "slice_rows", self.history.groupBy(*SLICE_KEY).agg(F.count("*").alias("rows")))
        self.commit(run)

    def write(self, run: str, name: str, rows: DataFrame) -> None:
        write_table(rows, f"{self.root}/{name}/run={run}")

    def commit(self, run: str) -> None:
        """Make everything written for ``run`` current, at once."""
        place = len(self.runs)
        self.spark.createDataFrame([(place, run)], "place long, run string").coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self.runs.append(run)

    def written(self, run: str, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/run={run}")

    def changes(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of all committed runs, with their place in the order of commits."""
        if read_parquet_if_present(self.spark, f"{self.root}/{name}") is None:
            # The limit tells Spark that there are no rows, so that joins with them shuffle nothing.
            return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("place", T.LongType())])).limit(0)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(f"{self.root}/{name}")
        place = F.array_position(F.lit(self.runs), F.col("run")).cast("long")
        return rows.where(F.col("run").isin(self.runs)).select(*schema.names, place.alias("place"))

    def registry(self) -> DataFrame:
        return self.written(self.runs[-1], "branch_registry", BRANCH_REGISTRY_SCHEMA)

    def cursors(self) -> DataFrame:
        return self.written(self.runs[-1], "extraction_cursors", CURSOR_SCHEMA)

    def slice_rows(self) -> DataFrame:
        """Number of stored rows per (tenant, entity, branch_id); a slice without rows may be missing or 0."""
        return self.written(self.runs[-1], "slice_rows", COUNTS_SCHEMA)

    def _laid_over(self, history: DataFrame, schema: T.StructType) -> DataFrame:
        """History and added rows without those of slices that a later run replaced."""
        replaced = self.changes("replaced", SLICE_SCHEMA).groupBy(*SLICE_KEY).agg(F.max("place").alias("since"))
        kept = history.join(replaced, list(SLICE_KEY), "left_anti")
        added = self.changes("added", schema).join(replaced, list(SLICE_KEY), "left")
        added = added.where(F.col("since").isNull() | (F.col("place") >= F.col("since")))
        return kept.select(*schema.names).unionByName(added.select(*schema.names))

    def read(self) -> DataFrame:
        """The store after the last committed run."""
        return self._laid_over(self.history, RAW_SCHEMA)

    def _history_keys(self) -> DataFrame:
        return self.written(self.runs[0], "history_keys", KEYS_SCHEMA)

    def version_keys(self) -> DataFrame:
        """Record and content digest of every stored version, without reading payloads."""
        return self._laid_over(self._history_keys() if self._picked_keys is None else self._picked_keys, KEYS_SCHEMA)

    @contextmanager
    def comparing_in(self, slices: DataFrame) -> Iterator[None]:
        """For several runs that compare versions only in ``slices``: the history's keys there are picked out once.

        Meanwhile :meth:`version_keys` leaves out the history of all other slices. ``slices``
        has a row per branch and entity at most, and is sent to the keys instead of shuffling them.
        """
        picked = stored_in_slices(self._history_keys(), slices, digests_comparable=True).persist(StorageLevel.DISK_ONLY)
        self._picked_keys = picked
        try:
            yield
        finally:
            self._picked_keys = None
            picked.unpersist()
