"""Category trees: root, depth and name path of every category.

Parent links are followed by pointer jumping: every open category keeps a
pointer to an ancestor and the names between; each round replaces the pointer
by the ancestor's own pointer, doubling the distance covered. A tree of depth
``d`` resolves in about ``log2(d) + 1`` rounds, each one equi-join on the
category key (no pairs are enumerated). A category whose chain never reaches a
root (it is in or under a cycle) is detected once its distance exceeds the
number of categories, and gets NULL results.

Each round's state is checkpointed to the session's checkpoint folder, so the
plan does not grow with the number of rounds and a lost executor recomputes
one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.casts import key
from tillwise.plans.gold import Gold
from tillwise.session import checkpoint_dir

PATH_SEPARATOR = " > "

_OPEN, _DONE, _CYCLE = "open", "done", "cycle"


def resolve_paths(nodes: DataFrame) -> DataFrame:
    """Resolve ``nodes`` (tenant, key, name, parent_key) to
    (tenant, key, name, root_key, depth, path).

    A node whose parent is NULL or names no node of its tenant is a root.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    nodes = nodes.dropDuplicates(["tenant", "key"]).checkpoint()
    # Names are collected only along paths that end at a root; in a cycle they would pile up.
    rooted = _climb(nodes.withColumn("name", F.lit(None).cast("string")), named=False)
    climbable = rooted.where(F.col("status") == _DONE).select("tenant", "key")
    resolved = _climb(nodes.join(climbable, ["tenant", "key"], "left_semi"), named=True).select(
        "tenant", "key", "root_key", F.col("depth").cast("int").alias("depth"), F.array_join("path", PATH_SEPARATOR).alias("path")
    )
    return nodes.select("tenant", "key", "name").join(resolved, ["tenant", "key"], "left")


def _climb(nodes: DataFrame, named: bool) -> DataFrame:
    """Jump from ancestor to ancestor, twice as far each round, until every node
    has reached its root or has gone farther than there are nodes."""
    nodes = nodes.checkpoint()
    bound = nodes.count()

    parents = nodes.select("tenant", F.col("key").alias("parent_key"), F.lit(True).alias("_has_parent"))
    linked = nodes.join(parents, ["tenant", "parent_key"], "left")
    is_root = F.col("_has_parent").isNull()
    names = F.array(F.col("name")) if named else F.lit(None).cast(T.ArrayType(T.StringType()))
    empty = F.lit(None).cast(T.ArrayType(T.StringType()))
    state = linked.select(
        "tenant",
        "key",
        F.when(is_root, F.lit(_DONE)).otherwise(F.lit(_OPEN)).alias("status"),
        F.when(is_root, F.lit(None).cast("string")).otherwise(F.col("parent_key")).alias("anc"),
        F.lit(1).cast("long").alias("dist"),
        F.when(is_root, empty).otherwise(names).alias("seg"),
        F.when(is_root, F.col("key")).alias("root_key"),
        F.when(is_root, F.lit(0).cast("long")).alias("depth"),
        F.when(is_root, names).otherwise(empty).alias("path"),
    ).checkpoint()

    while state.where(F.col("status") == _OPEN).limit(1).count() > 0:
        look = state.select(
            "tenant",
            F.col("key").alias("anc"),
            F.col("status").alias("p_status"),
            F.col("anc").alias("p_anc"),
            F.col("dist").alias("p_dist"),
            F.col("seg").alias("p_seg"),
            F.col("root_key").alias("p_root"),
            F.col("depth").alias("p_depth"),
            F.col("path").alias("p_path"),
        )
        open_rows = state.where(F.col("status") == _OPEN).join(look, ["tenant", "anc"], "left")
        done = F.col("p_status") == _DONE
        reached = F.col("dist") + F.col("p_dist")
        status = (
            F.when(done, F.lit(_DONE))
            .when((F.col("p_status") == _CYCLE) | (reached > bound), F.lit(_CYCLE))
            .otherwise(F.lit(_OPEN))
        )
        stepped = open_rows.select(
            "tenant",
            "key",
            status.alias("status"),
            F.when(~done, F.col("p_anc")).alias("anc"),
            reached.alias("dist"),
            F.when(~done, F.concat(F.col("p_seg"), F.col("seg"))).alias("seg"),
            F.when(done, F.col("p_root")).alias("root_key"),
            F.when(done, F.col("p_depth") + F.col("dist")).alias("depth"),
            F.when(done, F.concat(F.col("p_path"), F.col("seg"))).alias("path"),
        )
        state = state.where(F.col("status") != _OPEN).unionByName(stepped).checkpoint()

    return state


def product_category_paths(categories: DataFrame) -> DataFrame:
    """Root, depth and path of every product category (gold rows)."""
    nodes = categories.select(
        "tenant",
        F.col("product_category_key").alias("key"),
        F.col("product_category_name").alias("name"),
        F.col("parent_category_key").alias("parent_key"),
    )
    return resolve_paths(nodes).select(
        "tenant",
        F.col("key").alias("product_category_key"),
        "name",
        "root_key",
        "depth",
        "path",
    )


def expense_category_paths(categories: DataFrame) -> DataFrame:
    """Root, depth and path of every expense category (gold rows); the parent
    is a bare id within the same branch."""
    nodes = categories.select(
        "tenant",
        F.col("expense_category_key").alias("key"),
        F.col("expense_category_name").alias("name"),
        key(F.col("parent_category_id"), F.col("id_branch_nro")).alias("parent_key"),
    )
    return resolve_paths(nodes).select(
        "tenant",
        F.col("key").alias("expense_category_key"),
        "name",
        "root_key",
        "depth",
        "path",
    )


def product_category_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_category_paths(Gold.at(spark, folder).product_categories)


def expense_category_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return expense_category_paths(Gold.at(spark, folder).expense_categories)
