"""Product analytics: margins at historical costs, dishes across branches,
products ordered together, and the cost history these margins rest on."""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import casts as C
from tillwise.operators.branches import attach_branch
from tillwise.plans.gold import Gold, a, current_fields, order_lines
from tillwise.session import run_folder, ship_package, use_utc
from tillwise.sources.store import write_table
from tillwise.sources.tables import Tables

COST_KEY = ["tenant", "branch_id", "product_id", "valid_from"]


def cost_intervals(costs: DataFrame, registry: DataFrame) -> DataFrame:
    """Each cost with the product's key and the instants between which it applied."""
    history = Window.partitionBy("tenant", "branch_id", "product_id").orderBy("valid_from")
    held = costs.dropDuplicates(COST_KEY).withColumn("valid_to", F.lead("valid_from").over(history))
    return attach_branch(held, registry).select(
        "tenant",
        C.key(F.col("product_id"), F.col("id_branch_nro")).alias("product_key"),
        "valid_from",
        "valid_to",
        "cost",
    )


def gross_margin_by_product(g: Gold, costs: DataFrame) -> DataFrame:
    """Revenue against cost per product and month of sale.

    A line's unit cost is the one that applied at its order's date. Margins cover
    only lines whose amount and cost are known; ``revenue`` covers all of them.
    """
    lines = order_lines(g.raw, g.registry).select(
        "tenant",
        F.col("order_key_fk").alias("order_key"),
        F.col("product_key_fk").alias("product_key"),
        F.col("amount_total_line").alias("amount"),
        "quantity",
    )
    dated = lines.join(g.sales_orders.select("tenant", "order_key", "date_order"), ["tenant", "order_key"], "left")
    applied = cost_intervals(costs, g.registry).alias("c")
    date = F.col("l.date_order")
    priced = dated.alias("l").join(
        applied,
        (F.col("l.tenant") == F.col("c.tenant"))
        & (F.col("l.product_key") == F.col("c.product_key"))
        & (date >= F.col("c.valid_from"))
        & (F.col("c.valid_to").isNull() | (date < F.col("c.valid_to"))),
        "left",
    )
    known = F.col("amount").isNotNull() & F.col("cost").isNotNull()
    sums = priced.groupBy("l.tenant", "l.product_key", F.trunc("date_order", "month").alias("month")).agg(
        F.sum("amount").alias("revenue"),
        F.sum(F.when(known, F.col("amount"))).alias("costed_revenue"),
        F.sum(F.when(known, F.col("cost") * F.col("quantity"))).alias("cost"),
    )
    margin = F.col("costed_revenue") - F.col("cost")
    names = g.products.select("tenant", "product_key", "product_name")
    return sums.join(names, ["tenant", "product_key"], "left").select(
        "tenant",
        "product_key",
        "month",
        "product_name",
        "revenue",
        "costed_revenue",
        "cost",
        margin.alias("margin"),
        F.when(F.col("costed_revenue") != 0, margin / F.col("costed_revenue")).alias("margin_rate"),
    )


def plain_name(name: Column) -> Column:
    """A name in lower case with single blanks, so that branches' spellings of it agree."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def chain_menu_comparison(g: Gold) -> DataFrame:
    """Each dish across a tenant's branches, matched by its name without regard to case and spacing."""
    products = g.products.select(
        "tenant", "product_key", "id_branch_nro", "price", plain_name(F.col("product_name")).alias("dish")
    ).where("dish <> ''")
    sold = g.sales_order_lines.groupBy("tenant", F.col("product_key_fk").alias("product_key")).agg(
        F.sum(F.col("qty").cast("bigint")).alias("qty"), F.sum("amount_total_line").alias("revenue")
    )
    return (
        products.join(sold, ["tenant", "product_key"], "left")
        .groupBy("tenant", "dish")
        .agg(
            F.count_distinct("id_branch_nro").alias("branches"),
            F.count(F.lit(1)).alias("products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("qty").alias("qty"),
            F.sum("revenue").alias("revenue"),
        )
    )


MIN_SIMILARITY = 0.5


def letter_groups(names: pd.Series) -> pd.Series:
    """Distinct runs of three characters of each name, without accents and with a blank at each end."""

    def groups(name: str) -> list[str]:
        plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
        padded = f" {plain} "
        return sorted({padded[i : i + 3] for i in range(len(padded) - 2)})

    return names.map(groups)


def similar_dishes(g: Gold, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of a tenant's dishes whose names share at least ``min_similarity`` of their letter groups.

    Two names that similar share one of their rarest groups, so only names that do
    are compared. How many of its rarest groups a name has to offer follows from
    the number of its groups and the least similarity.
    """
    ship_package(g.raw.sparkSession)
    menu = g.products.select("tenant", "id_branch_nro", plain_name(F.col("product_name")).alias("dish")).where("dish <> ''")
    dishes = menu.groupBy("tenant", "dish").agg(F.collect_set("id_branch_nro").alias("branches"))
    each = dishes.select("tenant", "dish", "branches", F.explode(F.pandas_udf(letter_groups, "array<string>")("dish")).alias("group"))
    common = each.groupBy("tenant", "group").agg(F.count(F.lit(1)).alias("dishes"))
    ranked = each.join(common, ["tenant", "group"]).groupBy("tenant", "dish").agg(F.first("branches").alias("branches"), F.sort_array(F.collect_list(F.struct("dishes", "group"))).alias("groups"))
    size = F.size("groups")
    offered = size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1
    keyed = ranked.select("tenant", "dish", "branches", F.col("groups.group").alias("groups"), F.explode(F.slice("groups.group", F.lit(1), F.least(size, offered))).alias("group"))

    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a.tenant") == F.col("b.tenant")) & (F.col("a.group") == F.col("b.group")) & (F.col("a.dish") < F.col("b.dish")))
    shared = F.size(F.array_intersect("a.groups", "b.groups"))
    similarity = shared / (F.size("a.groups") + F.size("b.groups") - shared)
    pairs = met.select(
        "a.tenant",
        F.col("a.dish").alias("dish_a"),
        F.col("b.dish").alias("dish_b"),
        similarity.alias("similarity"),
        F.size("a.branches").cast("bigint").alias("branches_a"),
        F.size("b.branches").cast("bigint").alias("branches_b"),
        F.size(F.array_intersect("a.branches", "b.branches")).cast("bigint").alias("branches_both"),
    )
    return pairs.where(F.col("similarity") >= min_similarity).dropDuplicates(["tenant", "dish_a", "dish_b"])


def products_bought_together(g: Gold) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (lift)."""
    branch = ["tenant", "id_branch_nro"]
    baskets = (
        g.sales_order_lines.select(*branch, F.col("order_key_fk").alias("order"), F.col("product_key_fk").alias("product"))
        .where("order is not null and product is not null")
        .distinct()
    )
    orders = baskets.select(*branch, "order").distinct().groupBy(*branch).agg(F.count(F.lit(1)).alias("n"))
    single = baskets.groupBy(*branch, "product").agg(F.count(F.lit(1)).alias("orders"))
    other = baskets.withColumnRenamed("product", "product_b")
    pairs = (
        baskets.withColumnRenamed("product", "product_a")
        .join(other, [*branch, "order"])
        .where("product_a < product_b")
        .groupBy(*branch, "product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(single.withColumnsRenamed({"product": "product_a", "orders": "orders_a"}), [*branch, "product_a"])
        .join(single.withColumnsRenamed({"product": "product_b", "orders": "orders_b"}), [*branch, "product_b"])
        .join(orders, branch)
        .select(
            *branch,
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def product_cost_update(costs: DataFrame, raw: DataFrame, registry: DataFrame, now: _dt.datetime) -> DataFrame:
    """The cost history with a new entry, valid from ``now``, for every product whose cost has changed.

    An entry that starts exactly at ``now`` is replaced, so repeating an update
    changes nothing. Other entries stay, also later ones and those of products
    that are gone.
    """
    product = ["tenant", "branch_id", "product_id"]
    history = costs.dropDuplicates(COST_KEY).select(*COST_KEY, "cost")
    current = attach_branch(current_fields(raw, "products", {"cost": a("cost")}), registry).select(
        "tenant", "branch_id", F.col("record_id").alias("product_id"), C.to_double(F.col("cost"), "cost").alias("cost")
    )
    in_force = (
        history.where(F.col("valid_from") <= F.lit(now))
        .groupBy(*product)
        .agg(F.max(F.struct("valid_from", "cost")).alias("held"))
    )
    changed = (
        current.join(in_force, product, "left")
        .where(F.col("held").isNull() | ~F.col("cost").eqNullSafe(F.col("held.cost")))
        .select(*product, F.lit(now).alias("valid_from"), "cost")
    )
    return history.join(changed, COST_KEY, "left_anti").unionByName(changed)


# --- entry points over a table folder -------------------------------------------

# Start of new cost entries when a run does not pass one, so reruns agree.
DEFAULT_NOW = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def gross_margin_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return gross_margin_by_product(Gold.at(spark, folder), Tables(spark, folder).read("product_costs"))


def chain_menu_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return chain_menu_comparison(Gold.at(spark, folder))


def similar_dishes_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_dishes(Gold.at(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(Gold.at(spark, folder))


def product_cost_update_job(spark: SparkSession, folder: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Write the updated cost history to a new run folder and read it back."""
    use_utc(spark)
    t = Tables(spark, folder)
    updated = product_cost_update(t.read("product_costs"), t.raw_records(), t.branch_registry(), now)
    path = f"{run_folder(spark, 'product_cost_update')}/product_costs"
    write_table(updated, path)
    return spark.read.schema(updated.schema).parquet(path)
