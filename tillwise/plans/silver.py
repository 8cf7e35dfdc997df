"""Silver: typed views of every stored version, for SQL users.

Each view returns one row per raw row of its entity, with no filter, join or
dedupe: the envelope columns, the payload's id, typed fields and the payload
itself. Casts are strict, so a value that does not cast in any version fails
the view. The views are lazy; publishing registers them under stable names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import casts as C
from tillwise.functions.json import attr, doc_id, parse, rel
from tillwise.session import use_utc
from tillwise.sources.tables import Tables

_ENVELOPE = ["tenant", "record_id", "branch_id", "extracted_at", "payload_checksum"]

# (output column, path kind, source name, type); kind "a" = attribute, "r" =
# relationship id; type None keeps the text.
Spec = list[tuple[str, str, str, str | None]]

SILVER_VIEWS: dict[str, tuple[str, str, Spec]] = {
    "silver_customers": (
        "customers",
        "customer_id",
        [
            ("active", "a", "active", "boolean"),
            ("address", "a", "address", None),
            ("created_at", "a", "createdAt", "timestamp"),
            ("customer_name", "a", "name", None),
        ],
    ),
    "silver_discounts": (
        "discounts",
        "discount_id",
        [("amount", "a", "amount", "double"), ("sale_id", "r", "sale", None)],
    ),
    "silver_expenses": (
        "expenses",
        "expense_id",
        [
            ("amount", "a", "amount", "double"),
            ("description", "a", "description", None),
            ("expense_date", "a", "date", "timestamp"),
        ],
    ),
    "silver_expense_categories": (
        "expense_categories",
        "category_id",
        [("category_name", "a", "name", None)],
    ),
    "silver_ingredients": (
        "ingredients",
        "ingredient_id",
        [("ingredient_name", "a", "name", None), ("cost", "a", "cost", "double")],
    ),
    "silver_items": (
        "items",
        "item_id",
        [
            ("price", "a", "price", "double"),
            ("quantity", "a", "quantity", "double"),
            ("product_id", "r", "product", None),
        ],
    ),
    "silver_kitchens": ("kitchens", "kitchen_id", [("kitchen_name", "a", "name", None)]),
    "silver_payments": (
        "payments",
        "payment_id",
        [("amount", "a", "amount", "double"), ("sale_id", "r", "sale", None)],
    ),
    "silver_payment_methods": (
        "payment_methods",
        "method_id",
        [("method_name", "a", "name", None)],
    ),
    "silver_product_categories": (
        "product_categories",
        "category_id",
        [("category_name", "a", "name", None)],
    ),
    "silver_product_modifiers": (
        "product_modifiers",
        "modifier_id",
        [("price", "a", "price", "double")],
    ),
    "silver_products": (
        "products",
        "product_id",
        [
            ("product_name", "a", "name", None),
            ("price", "a", "price", "double"),
            ("position", "a", "position", "int"),
            ("preparation_time", "a", "preparationTime", "int"),
        ],
    ),
    "silver_roles": ("roles", "role_id", [("role_name", "a", "name", None)]),
    "silver_rooms": ("rooms", "room_id", [("room_name", "a", "name", None)]),
    "silver_tables": (
        "tables",
        "table_id",
        [
            ("table_number", "a", "number", "int"),
            ("column", "a", "column", "int"),
            ("row", "a", "row", "int"),
        ],
    ),
    "silver_users": ("users", "user_id", [("user_name", "a", "name", None)]),
    "silver_sales": (
        "sales",
        "sale_id",
        [
            ("total", "a", "total", "double"),
            ("created_at", "a", "createdAt", "timestamp"),
            ("people", "a", "people", "int"),
        ],
    ),
    "silver_providers": (
        "providers",
        "provider_id",
        [("name", "a", "name", None), ("email", "a", "email", None)],
    ),
}


def _field(doc: Column, kind: str, source: str, target: str | None, label: str) -> Column:
    text = attr(doc, source) if kind == "a" else rel(doc, source)
    if target is None:
        return text
    return C.STRICT_CASTS[target](text, label)


def silver_view(raw: DataFrame, name: str) -> DataFrame:
    """The typed view ``name`` over ``raw``."""
    entity, id_column, spec = SILVER_VIEWS[name]
    docs = raw.where(F.col("entity") == entity).select(
        *_ENVELOPE, F.col("payload"), parse(F.col("payload")).alias("doc")
    )
    return docs.select(
        *_ENVELOPE,
        doc_id(F.col("doc")).alias(id_column),
        *[
            _field(F.col("doc"), kind, source, target, out).alias(out)
            for out, kind, source, target in spec
        ],
        F.col("payload").alias("original_payload"),
    )


def publish_silver(spark: SparkSession, raw: DataFrame) -> list[str]:
    """Register every silver view under its stable name for SQL."""
    for name in SILVER_VIEWS:
        silver_view(raw, name).createOrReplaceTempView(name)
    return list(SILVER_VIEWS)


def silver_publish(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Register the views and report each one's row count.

    A view has one row per raw row of its entity, so all counts come from one
    aggregation over the raw store instead of eighteen scans.
    """
    names = publish_silver(spark, raw)
    entity_to_view = F.create_map(
        *[x for name in names for x in (F.lit(SILVER_VIEWS[name][0]), F.lit(name))]
    )
    counts = (
        raw.groupBy("entity")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(entity_to_view[F.col("entity")].alias("view_name"), "rows")
        .where(F.col("view_name").isNotNull())
    )
    every_view = spark.createDataFrame([(n,) for n in names], "view_name string")
    return every_view.join(counts, "view_name", "left").select(
        "view_name", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows")
    )


def _view_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return silver_view(Tables(spark, folder).raw_records(), name)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The {name} view over the raw store in ``folder``."
    return job


silver_customers_job = _view_job("silver_customers")
silver_discounts_job = _view_job("silver_discounts")
silver_expenses_job = _view_job("silver_expenses")
silver_expense_categories_job = _view_job("silver_expense_categories")
silver_ingredients_job = _view_job("silver_ingredients")
silver_items_job = _view_job("silver_items")
silver_kitchens_job = _view_job("silver_kitchens")
silver_payments_job = _view_job("silver_payments")
silver_payment_methods_job = _view_job("silver_payment_methods")
silver_product_categories_job = _view_job("silver_product_categories")
silver_product_modifiers_job = _view_job("silver_product_modifiers")
silver_products_job = _view_job("silver_products")
silver_roles_job = _view_job("silver_roles")
silver_rooms_job = _view_job("silver_rooms")
silver_tables_job = _view_job("silver_tables")
silver_users_job = _view_job("silver_users")
silver_sales_job = _view_job("silver_sales")
silver_providers_job = _view_job("silver_providers")


def silver_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return silver_publish(spark, Tables(spark, folder).raw_records())
