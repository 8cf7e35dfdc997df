"""Chain-wide revenue with every subtotal, and profit and loss per branch and month."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.gold import Gold
from tillwise.plans.menu import plain_name

AXES = ["id_branch_nro", "category", "month"]


def sales_cube(g: Gold) -> DataFrame:
    """Lines and revenue by branch, category and month with all subtotals; by_* tell which of them a row is split by."""
    lines = g.sales_order_lines.groupBy("tenant", "id_branch_nro", "order_key_fk", "product_key_fk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount_total_line").alias("revenue")
    )
    orders = g.sales_orders.select("tenant", F.col("order_key").alias("order_key_fk"), F.to_date(F.date_trunc("month", "date_order")).alias("month"))
    products = g.products.select("tenant", F.col("product_key").alias("product_key_fk"), F.col("product_category_key_fk").alias("category_key"))
    name = plain_name(F.col("product_category_name"))
    categories = g.product_categories.select("tenant", F.col("product_category_key").alias("category_key"), F.when(name != "", name).alias("category"))
    named = products.join(categories, ["tenant", "category_key"], "left").drop("category_key")
    finest = (
        lines.join(orders, ["tenant", "order_key_fk"], "left")
        .join(named, ["tenant", "product_key_fk"], "left")
        .groupBy("tenant", *AXES)
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    sets = [[F.col(c) for c in ("tenant", *some)] for n in range(len(AXES), -1, -1) for some in combinations(AXES, n)]
    split = [(F.grouping(c) == 0).alias(name) for c, name in zip(AXES, ("by_branch", "by_category", "by_month"), strict=True)]
    cube = finest.groupingSets(sets, F.col("tenant"), *map(F.col, AXES)).agg(*split, F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return cube.select("tenant", "by_branch", "by_category", "by_month", *AXES, "lines", "revenue")


def monthly_profit_and_loss(g: Gold) -> DataFrame:
    """Revenue, expenses by financial category, and what remains, per branch and month; undated rows form a month of their own."""
    place = ["tenant", "id_branch_nro", "month"]

    def month(column: str):
        return F.to_date(F.date_trunc("month", column)).alias("month")

    revenue = g.sales_orders.groupBy("tenant", "id_branch_nro", month("date_order")).agg(F.sum("amount_total").alias("amount"))
    spent = g.expenses.groupBy("tenant", "id_branch_nro", month("expense_date"), "expense_category_key").agg(F.sum("amount").alias("amount"))
    categories = g.expense_categories.select("tenant", "expense_category_key", "financial_category")
    expenses = spent.join(categories, ["tenant", "expense_category_key"], "left").groupBy(*place, "financial_category").agg(F.sum("amount").alias("amount"))
    none = F.lit(None).cast("string")
    parts = revenue.select(*place, F.lit("revenue").alias("section"), none.alias("financial_category"), "amount").unionByName(
        expenses.select(*place, F.lit("expenses").alias("section"), "financial_category", "amount")
    )
    # One pass over the small table of parts gives each month's result and the revenue that shares refer to.
    earned = F.sum(F.when(F.col("section") == "revenue", F.col("amount")))
    signed = F.when(F.col("section") == "revenue", F.col("amount")).otherwise(-F.col("amount"))
    months = parts.groupBy(*place).agg(earned.alias("earned"), F.coalesce(F.sum(signed), F.lit(0.0)).alias("result"), F.collect_list(F.struct("section", "financial_category", "amount")).alias("parts"))
    result = F.array(F.struct(F.lit("result").alias("section"), none.alias("financial_category"), F.col("result").alias("amount")))
    rows = months.select(*place, "earned", F.inline(F.concat("parts", result)))
    return rows.select(*place, "section", "financial_category", "amount", F.when(F.col("earned") != 0, F.col("amount") / F.col("earned")).alias("share"))


def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_cube(Gold.at(spark, folder))


def monthly_profit_and_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_profit_and_loss(Gold.at(spark, folder))
