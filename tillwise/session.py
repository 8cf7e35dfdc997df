"""Session settings the library relies on, and where it may write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tillwise.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Source timestamps without an offset are UTC instants, and every date, month
    and hour in the reports is a UTC one, so results must not depend on the
    machine the job runs on.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, since a machine-local folder is not
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tillwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (raw store, gold runs, cursors).

    ``spark.tillwise.warehouse.dir`` when set, else a folder beside the
    checkpoints, so that it is shared storage whenever checkpoints are.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder Spark returns carries a per-application suffix;
    # keep the warehouse next to it so runs of one application share it.
    path = root + "-warehouse"
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def new_run_id() -> str:
    """Identifier for one run's output folders; sortable by start time."""
    import datetime as _dt

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the warehouse."""
    return f"{warehouse_dir(spark).rstrip('/')}/{job}/run-{new_run_id()}"


_SHIPPED_CONF = "spark.tillwise.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run Python on executors (the stateful streaming operator,
    the API source) pickle functions by reference to this package. When the
    package is not installed on the workers, a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tillwise-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "tillwise"), "zip", os.path.dirname(package_dir), "tillwise"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")


def read_parquet_if_present(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None when nothing was committed there.

    Goes through Spark's file system layer, so it works for any storage the
    cluster uses; a folder holding only an uncommitted attempt reads as absent.
    """
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None
