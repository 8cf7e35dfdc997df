"""Sales and cash-flow reports over the gold tables.

Reports aggregate facts first and join dimensions afterwards, so joins see one
row per group instead of one per fact; aggregations are partial before their
shuffle, which keeps a hot branch or product from overloading one task.
Dates, months and hours are UTC (the session zone is pinned to UTC).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import casts as C
from tillwise.operators.branches import attach_branch
from tillwise.plans.gold import (
    GOLD_PAYMENT_METHODS_SQL,
    GOLD_PAYMENTS_SQL,
    GOLD_SALES_ORDERS_SQL,
    Gold,
    a,
    current_fields,
    r,
)
from tillwise.plans.hierarchy import product_category_paths


def _month(ts: Column) -> Column:
    return F.trunc(ts, "month")


def _money_sum(c: str | Column) -> Column:
    """Sum that skips NULLs and is NULL when every value is NULL."""
    return F.sum(c)


def sales_by_branch_month(g: Gold) -> DataFrame:
    """Orders, revenue and guests per branch and calendar month, every sale state."""
    agg = (
        g.sales_orders.groupBy("tenant", "id_branch_nro", _month(F.col("date_order")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _money_sum("amount_total").alias("revenue"),
            F.sum(F.col("people").cast("bigint")).alias("guests"),
        )
    )
    names = g.branches.select("tenant", "id_branch_nro", "branch")
    return agg.join(names, ["tenant", "id_branch_nro"], "left").select(
        "tenant", "id_branch_nro", "branch", "month", "orders", "revenue", "guests"
    )


def sales_by_product(g: Gold) -> DataFrame:
    """Quantity and revenue per product and its category."""
    agg = g.sales_order_lines.groupBy("tenant", F.col("product_key_fk").alias("product_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("qty").cast("bigint")).alias("qty"),
        _money_sum("amount_total_line").alias("revenue"),
    )
    products = g.products.select(
        "tenant",
        "product_key",
        "product_name",
        F.col("product_category_key_fk").alias("product_category_key"),
    )
    categories = g.product_categories.select(
        "tenant", "product_category_key", "product_category_name"
    )
    return (
        agg.join(products, ["tenant", "product_key"], "left")
        .join(categories, ["tenant", "product_category_key"], "left")
        .select(
            "tenant",
            "product_key",
            "product_name",
            "product_category_key",
            "product_category_name",
            "lines",
            "qty",
            "revenue",
        )
    )


def net_cash_flow(g: Gold) -> DataFrame:
    """Net signed cash per branch, day, payment method and transaction type."""
    agg = g.payments.groupBy(
        "tenant",
        "id_branch_nro",
        F.to_date("payment_date").alias("day"),
        "payment_method_key",
        "transaction_type",
    ).agg(F.count(F.lit(1)).alias("payments"), _money_sum("signed_amount").alias("net_amount"))
    methods = g.payment_methods.select("tenant", "payment_method_key", "payment_method")
    return agg.join(methods, ["tenant", "payment_method_key"], "left").select(
        "tenant",
        "id_branch_nro",
        "day",
        "payment_method_key",
        "payment_method",
        "transaction_type",
        "payments",
        "net_amount",
    )


def spend_by_provider(g: Gold) -> DataFrame:
    """Expense totals per provider and expense category, missing links included
    as their ``0-<branch>`` keys."""
    agg = g.expenses.groupBy("tenant", "provider_key", "expense_category_key").agg(
        F.count(F.lit(1)).alias("expenses"), _money_sum("amount").alias("amount")
    )
    providers = g.providers.select("tenant", "provider_key", F.col("name").alias("provider_name"))
    categories = g.expense_categories.select(
        "tenant", "expense_category_key", "expense_category_name"
    )
    return (
        agg.join(providers, ["tenant", "provider_key"], "left")
        .join(categories, ["tenant", "expense_category_key"], "left")
        .select(
            "tenant",
            "provider_key",
            "provider_name",
            "expense_category_key",
            "expense_category_name",
            "expenses",
            "amount",
        )
    )


TOP_PRODUCTS = 5


def top_products_by_branch(g: Gold, top: int = TOP_PRODUCTS) -> DataFrame:
    """The ``top`` best-selling products by revenue per branch and month."""
    orders = g.sales_orders.where(F.col("date_order").isNotNull()).select(
        "tenant",
        F.col("order_key").alias("order_key_fk"),
        "id_branch_nro",
        _month(F.col("date_order")).alias("month"),
    )
    lines = g.sales_order_lines.where(F.col("product_key_fk").isNotNull()).select(
        "tenant", "order_key_fk", F.col("product_key_fk").alias("product_key"), "qty", "amount_total_line"
    )
    sold = (
        lines.join(orders, ["tenant", "order_key_fk"], "inner")
        .groupBy("tenant", "id_branch_nro", "month", "product_key")
        .agg(
            F.coalesce(F.sum("amount_total_line"), F.lit(0.0)).alias("revenue"),
            F.sum(F.col("qty").cast("bigint")).alias("qty"),
        )
    )
    w = Window.partitionBy("tenant", "id_branch_nro", "month").orderBy(
        F.col("revenue").desc(), F.col("product_key").asc()
    )
    ranked = sold.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = g.products.select("tenant", "product_key", "product_name")
    return ranked.join(names, ["tenant", "product_key"], "left").select(
        "tenant", "id_branch_nro", "month", "rank", "product_key", "product_name", "revenue", "qty"
    )


def sales_by_weekday_hour(g: Gold) -> DataFrame:
    """Orders, revenue and average guests by branch, weekday (1 = Monday) and hour."""
    return (
        g.sales_orders.where(F.col("date_order").isNotNull())
        .groupBy(
            "tenant",
            "id_branch_nro",
            (F.weekday("date_order") + 1).alias("weekday"),
            F.hour("date_order").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _money_sum("amount_total").alias("revenue"),
            F.avg("people").alias("avg_guests"),
        )
    )


def daily_cash_position(g: Gold) -> DataFrame:
    """Daily net cash per branch with its running total.

    The running total is a window over one branch's days, which are few per
    branch, after the payments are already reduced to one row per day.
    """
    daily = (
        g.payments.where(F.col("payment_date").isNotNull() & F.col("signed_amount").isNotNull())
        .groupBy("tenant", "id_branch_nro", F.to_date("payment_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("signed_amount").alias("net_amount"))
    )
    w = (
        Window.partitionBy("tenant", "id_branch_nro")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "tenant",
        "id_branch_nro",
        "day",
        "payments",
        "net_amount",
        F.sum("net_amount").over(w).alias("cumulative_amount"),
    )


DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def expense_aging(g: Gold, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid expenses per branch by how long past due they are at ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    days = F.floor(
        (F.unix_micros(as_of_col) - F.unix_micros(F.col("due_date"))) / F.lit(86_400_000_000)
    )
    bucket = (
        F.when(F.col("due_date").isNull(), F.lit("no_due_date"))
        .when(F.col("due_date") > as_of_col, F.lit("not_due"))
        .when(days <= 30, F.lit("0-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )
    return (
        g.expenses.where(F.col("payment_date").isNull())
        .groupBy("tenant", "id_branch_nro", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("expenses"), _money_sum("amount").alias("amount"))
    )


# Relative rank error of the quantile sketch is 1 / accuracy of the group
# size: 0.1%, inside the report's 1% tolerance, with a small sketch per group.
QUANTILE_ACCURACY = 1_000


def approx_ticket_quantiles(g: Gold, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of order totals per branch and month.

    A mergeable quantile sketch per group: memory per group is bounded by the
    accuracy, not by the number of orders.
    """
    q = F.percentile_approx("amount_total", [0.5, 0.9], accuracy)
    return (
        g.sales_orders.where(F.col("amount_total").isNotNull() & F.col("date_order").isNotNull())
        .groupBy("tenant", "id_branch_nro", _month(F.col("date_order")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "tenant",
            "id_branch_nro",
            "month",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )


def sales_by_root_category(g: Gold) -> DataFrame:
    """Quantity and revenue per top-level product category through the whole tree.

    Lines are first reduced per product, then mapped to their root category;
    a line whose product, category or root cannot be resolved (or sits under
    a cycle) falls in the NULL root group.
    """
    per_product = g.sales_order_lines.groupBy("tenant", F.col("product_key_fk").alias("product_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("qty").cast("bigint")).alias("qty"),
        F.sum("amount_total_line").alias("revenue"),
    )
    products = g.products.select(
        "tenant", "product_key", F.col("product_category_key_fk").alias("product_category_key")
    )
    paths = product_category_paths(g.product_categories).select(
        "tenant", "product_category_key", "root_key"
    )
    roots = g.product_categories.select(
        "tenant",
        F.col("product_category_key").alias("root_key"),
        F.col("product_category_name").alias("root_name"),
    )
    mapped = (
        per_product.join(products, ["tenant", "product_key"], "left")
        .join(paths, ["tenant", "product_category_key"], "left")
        .groupBy("tenant", "root_key")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("qty").alias("qty"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return mapped.join(roots, ["tenant", "root_key"], "left").select(
        "tenant",
        "root_key",
        "root_name",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("qty").cast("bigint").alias("qty"),
        "revenue",
    )


def payment_method_mix(g: Gold) -> DataFrame:
    """Sale payments per payment method, branch and month, with each method's
    share of the branch's sale payments that month.

    Payments are reduced per method before the share is taken, so the window
    only sees one row per method of a branch and month.
    """
    per_method = (
        g.payments.where((F.col("transaction_type") == "SALE") & F.col("payment_date").isNotNull())
        .groupBy("tenant", "id_branch_nro", _month(F.col("payment_date")).alias("month"), "payment_method_key")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    month_total = F.sum("amount").over(Window.partitionBy("tenant", "id_branch_nro", "month"))
    methods = g.payment_methods.select("tenant", "payment_method_key", "payment_method")
    return per_method.withColumn(
        "share", F.when(month_total != 0, F.col("amount") / month_total)
    ).join(methods, ["tenant", "payment_method_key"], "left").select(
        "tenant", "id_branch_nro", "month", "payment_method_key", "payment_method", "payments", "amount", "share"
    )


def discounts_by_branch_month(g: Gold) -> DataFrame:
    """Discounts granted per branch and month of the discounted sale.

    Uses the current version of every discount (the same recipe as the gold
    tables), linked to its sale by key; a discount whose sale is unknown or
    undated falls in the NULL month.
    """
    current = attach_branch(
        current_fields(g.raw, "discounts", {"amount": a("amount"), "sale": r("sale")}), g.registry
    ).select(
        "tenant",
        "id_branch_nro",
        C.key(F.col("sale"), F.col("id_branch_nro")).alias("order_key"),
        C.to_double(F.col("amount"), "amount").alias("amount"),
    )
    orders = g.sales_orders.select("tenant", "order_key", _month(F.col("date_order")).alias("month"))
    return (
        current.join(orders, ["tenant", "order_key"], "left")
        .groupBy("tenant", "id_branch_nro", "month")
        .agg(
            F.count(F.lit(1)).alias("discounts"),
            F.count_distinct("order_key").alias("discounted_orders"),
            F.sum("amount").alias("amount"),
        )
    )


def customer_activity(g: Gold) -> DataFrame:
    """First and last sale, orders and revenue per customer and branch.

    Customers are per branch (source ids restart in every branch), so the
    customer key is ``<customer id>-<branch number>``. Sales use their
    current version, as in the order fact; the customer's name comes from its
    current version. Sales whose current version has no customer are left
    out.
    """
    sales = attach_branch(
        current_fields(
            g.raw,
            "sales",
            {"total": a("total"), "created": a("createdAt"), "customer": r("customer")},
        ),
        g.registry,
    ).select(
        "tenant",
        "id_branch_nro",
        C.key(F.col("customer"), F.col("id_branch_nro")).alias("customer_key"),
        C.to_double(F.col("total"), "total").alias("amount_total"),
        C.to_timestamp(F.col("created"), "createdAt").alias("date_order"),
    ).where(F.col("customer_key").isNotNull())
    per_customer = sales.groupBy("tenant", "id_branch_nro", "customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount_total").alias("revenue"),
        F.min("date_order").alias("first_order_at"),
        F.max("date_order").alias("last_order_at"),
    )
    names = attach_branch(current_fields(g.raw, "customers", {"name": a("name")}), g.registry).select(
        "tenant",
        C.key(F.col("id"), F.col("id_branch_nro")).alias("customer_key"),
        F.col("name").alias("customer_name"),
    )
    return per_customer.join(names, ["tenant", "customer_key"], "left").select(
        "tenant",
        "id_branch_nro",
        "customer_key",
        "customer_name",
        "orders",
        "revenue",
        "first_order_at",
        "last_order_at",
    )


def inactive_branch_sales(g: Gold) -> DataFrame:
    """Sales still present for branches registered as inactive, per branch and
    month: the order fact keeps them, the branch dimension does not."""
    inactive = (
        g.registry.dropDuplicates(["tenant", "branch_id"])
        .where(~F.coalesce(F.col("is_active"), F.lit(False)))
        .select("tenant", "id_branch_nro", "branch_id", F.col("is_active"))
    )
    return (
        g.sales_orders.join(inactive, ["tenant", "id_branch_nro"], "inner")
        .groupBy("tenant", "id_branch_nro", "branch_id", "is_active", _month(F.col("date_order")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_total").alias("revenue"))
    )


# --- entry points over a table folder -------------------------------------------


def sales_by_branch_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_branch_month(Gold.at(spark, folder))


def sales_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_product(Gold.at(spark, folder))


def net_cash_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return net_cash_flow(Gold.at(spark, folder))


def spend_by_provider_job(spark: SparkSession, folder: str) -> DataFrame:
    return spend_by_provider(Gold.at(spark, folder))


def top_products_by_branch_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_branch(Gold.at(spark, folder))


def sales_by_weekday_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_weekday_hour(Gold.at(spark, folder))


def daily_cash_position_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_cash_position(Gold.at(spark, folder))


def expense_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    return expense_aging(Gold.at(spark, folder))


def approx_ticket_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ticket_quantiles(Gold.at(spark, folder))


def sales_by_root_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_root_category(Gold.at(spark, folder))


def payment_method_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_method_mix(Gold.at(spark, folder))


def discounts_by_branch_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return discounts_by_branch_month(Gold.at(spark, folder))


def customer_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_activity(Gold.at(spark, folder))


def inactive_branch_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_branch_sales(Gold.at(spark, folder))


# --- DuckDB statements ---------------------------------------------------------------
# Independent statements of some reports over the gold statements above, with the
# session zone at UTC. Tests compare the Spark plans with them.

SALES_BY_BRANCH_MONTH_SQL = f"""
WITH so AS ({GOLD_SALES_ORDERS_SQL}),
     b AS (SELECT DISTINCT tenant, id_branch_nro, branch_name AS branch
           FROM branch_registry WHERE is_active)
SELECT so.tenant, so.id_branch_nro, b.branch,
       CAST(date_trunc('month', so.date_order) AS DATE) AS month,
       COUNT(*) AS orders,
       SUM(so.amount_total) AS revenue,
       CAST(SUM(so.people) AS BIGINT) AS guests
FROM so LEFT JOIN b USING (tenant, id_branch_nro)
GROUP BY ALL
"""

NET_CASH_FLOW_SQL = f"""
WITH p AS ({GOLD_PAYMENTS_SQL}),
     m AS ({GOLD_PAYMENT_METHODS_SQL})
SELECT p.tenant, p.id_branch_nro, CAST(p.payment_date AS DATE) AS day,
       p.payment_method_key, m.payment_method, p.transaction_type,
       COUNT(*) AS payments, SUM(p.signed_amount) AS net_amount
FROM p LEFT JOIN m ON m.tenant = p.tenant AND m.payment_method_key = p.payment_method_key
GROUP BY ALL
"""
