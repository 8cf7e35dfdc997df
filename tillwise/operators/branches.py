"""The branch registry: registered and active branches, and branch numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registered(registry: DataFrame) -> DataFrame:
    """One row per (tenant, branch_id); repeated rows of one branch are copies."""
    return registry.dropDuplicates(["tenant", "branch_id"])


def active(registry: DataFrame) -> DataFrame:
    """Branches flagged active; false and NULL both drop out."""
    return registered(registry).where(F.col("is_active"))


def branch_numbers(registry: DataFrame) -> DataFrame:
    """(tenant, branch_id, id_branch_nro) of every registered branch, active or not."""
    return registered(registry).select("tenant", "branch_id", "id_branch_nro")


def attach_branch(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``id_branch_nro`` by an inner join on (tenant, branch_id).

    Unregistered branches drop out; inactive ones stay, since only the branch
    dimension tests the active flag.
    """
    return df.join(branch_numbers(registry), ["tenant", "branch_id"], "inner")


def active_branch_keys(registry: DataFrame) -> DataFrame:
    """(tenant, branch_id) of active branches."""
    return active(registry).select("tenant", "branch_id")
