"""Gold: the star schema of current records per branch.

Every raw-backed table follows one recipe:

1. read one entity's stored versions (a partition-pruned scan of the raw store),
2. keep documents with an id, plus any table-specific filter, *before*
   choosing the version, so an older version that passes can show,
3. take the current version per (tenant, branch_id, record_id),
4. join the branch number (broadcast, inactive branches kept),
5. project and cast. Casts run after step 3, so a bad value in a superseded
   version cannot fail the table; a bad value in a current one does.

Only the text fields a table needs travel through the shuffle of step 3.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import casts as C
from tillwise.functions.json import attr, doc_id, parse, rel
from tillwise.operators.branches import active, attach_branch
from tillwise.operators.versions import current_versions
from tillwise.session import use_utc
from tillwise.sources.tables import Tables

Field = Callable[[Column], Column]

_VERSION_COLUMNS = ["tenant", "branch_id", "record_id", "extracted_at", "ingest_seq", "payload_checksum"]


def raw_text(path: str) -> Column:
    """Text at a JSON path of the stored payload, read without building a
    variant (a streaming scan of the text), for filters that run before the
    payload is parsed."""
    return F.get_json_object(F.col("payload"), path)


def current_fields(
    raw: DataFrame,
    entity: str,
    fields: dict[str, Field],
    keep: Callable[[Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """Current version per record of ``entity`` with ``fields`` extracted as text.

    ``id`` (the payload id) is always extracted and must be non-NULL. ``keep``
    is an extra filter, applied before the version is chosen; it receives a
    function from a JSON path to the text there. Both filters read the stored
    text directly, so each kept row is parsed into a variant once, in the
    projection that extracts the fields.
    """
    versions = raw.where(F.col("entity") == entity).where(raw_text("$.id").isNotNull())
    if keep is not None:
        with C.failing_unless_collected():
            passes = keep(raw_text)
        versions = C.applied_to(versions).where(passes)
    docs = versions.select(*_VERSION_COLUMNS, parse(F.col("payload")).alias("doc"))
    extracted = docs.select(
        *_VERSION_COLUMNS,
        doc_id(F.col("doc")).alias("id"),
        *[fn(F.col("doc")).alias(name) for name, fn in fields.items()],
    )
    return current_versions(extracted, ("tenant", "branch_id", "record_id"))


def a(name: str) -> Field:
    return lambda doc: attr(doc, name)


def r(name: str) -> Field:
    return lambda doc: rel(doc, name)


def _key(c: str) -> Column:
    return C.key(F.col(c), F.col("id_branch_nro"))


def _key0(c: str) -> Column:
    return C.key_or_zero(F.col(c), F.col("id_branch_nro"))


def _dbl(c: str) -> Column:
    return C.to_double(F.col(c), c)


def _int(c: str) -> Column:
    return C.to_int(F.col(c), c)


def _bool(c: str) -> Column:
    return C.to_boolean(F.col(c), c)


def _ts(c: str) -> Column:
    return C.to_timestamp(F.col(c), c)


def _select(rows: DataFrame, *columns: Column | str) -> DataFrame:
    rows = C.applied_to(rows)
    return rows.select(*columns, *(c for c in rows.columns if c == C.REFUSED))


def _category_name(c: str = "name") -> Column:
    return F.coalesce(F.col(c), F.concat(F.lit("Category "), F.col("id")))


# --- dimensions ---------------------------------------------------------------


def gold_branches(registry: DataFrame) -> DataFrame:
    """Active branches of each tenant: the branch dimension."""
    return active(registry).select(
        "tenant",
        "id_branch_nro",
        F.col("branch_id").alias("id_branch_text"),
        F.col("branch_name").alias("branch"),
        "is_active",
    )


def gold_product_categories(raw: DataFrame, registry: DataFrame) -> DataFrame:
    cur = current_fields(
        raw,
        "product_categories",
        {
            "name": a("name"),
            "parent": r("parentCategory"),
            "online": a("enableOnlineMenu"),
            "active": a("active"),
        },
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _int("id").alias("id_product_category"),
        _key("id").alias("product_category_key"),
        C.truncate(_category_name(), 255).alias("product_category_name"),
        _key("parent").alias("parent_category_key"),
        F.coalesce(_bool("online"), F.lit(False)).alias("enable_online_menu"),
        "id_branch_nro",
        F.coalesce(_bool("active"), F.lit(True)).alias("active"),
    )


def gold_product_category_details(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Declared detail table of product categories (position, kitchen, parent)."""
    cur = current_fields(
        raw,
        "product_categories",
        {
            "name": a("name"),
            "position": a("position"),
            "prep": a("preparationTime"),
            "online": a("enableOnlineMenu"),
            "kitchen": r("kitchen"),
            "parent": r("parentCategory"),
        },
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        F.col("id").alias("id_product_category"),
        C.truncate(_category_name(), 255).alias("product_category_name"),
        _int("position").alias("position"),
        _int("prep").alias("preparation_time"),
        F.coalesce(_bool("online"), F.lit(False)).alias("enable_online_menu"),
        F.col("kitchen").alias("kitchen_id"),
        F.col("parent").alias("parent_category_id"),
        "id_branch_nro",
        _key("id").alias("product_category_key"),
    )


def gold_payment_methods(raw: DataFrame, registry: DataFrame) -> DataFrame:
    cur = current_fields(
        raw,
        "payment_methods",
        {"name": a("name")},
        keep=lambda text: text("$.attributes.name").isNotNull(),
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _int("id").alias("id_payment_method"),
        _key("id").alias("payment_method_key"),
        C.truncate(F.col("name"), 255).alias("payment_method"),
        "id_branch_nro",
    )


_PRODUCT_FIELDS = {
    "name": a("name"),
    "code": a("code"),
    "active": a("active"),
    "cost": a("cost"),
    "description": a("description"),
    "price": a("price"),
    "stock": a("stock"),
    "category": r("productCategory"),
}


def gold_products(raw: DataFrame, registry: DataFrame) -> DataFrame:
    cur = current_fields(raw, "products", _PRODUCT_FIELDS)
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _key("id").alias("product_key"),
        C.truncate(F.col("name"), 255).alias("product_name"),
        C.truncate(F.col("code"), 50).alias("code"),
        _bool("active").alias("active"),
        _dbl("cost").alias("cost"),
        F.col("description"),
        _dbl("price").alias("price"),
        _dbl("stock").alias("stock"),
        _key("category").alias("product_category_key_fk"),
        "id_branch_nro",
    )


def gold_product_prices_by_branch(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Declared table of each product's price, stock and active flag per branch."""
    cur = current_fields(
        raw,
        "products",
        {"name": a("name"), "price": a("price"), "stock": a("stock"), "active": a("active")},
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        F.col("id").alias("id_product"),
        "id_branch_nro",
        C.truncate(F.col("name"), 255).alias("product_name"),
        _dbl("price").alias("price"),
        _dbl("stock").alias("stock"),
        _bool("active").alias("is_active_in_branch"),
        _key("id").alias("product_branch_key"),
    )


def gold_providers(raw: DataFrame, registry: DataFrame) -> DataFrame:
    cur = current_fields(raw, "providers", {"name": a("name"), "email": a("email")})
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _key("id").alias("provider_key"),
        C.truncate(F.col("name"), 255).alias("name"),
        F.col("email"),
        "id_branch_nro",
    )


def gold_expense_categories(raw: DataFrame, registry: DataFrame) -> DataFrame:
    cur = current_fields(
        raw,
        "expense_categories",
        {
            "name": a("name"),
            "financial": a("financialCategory"),
            "active": a("active"),
            "parent": r("parentCategory"),
        },
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _int("id").alias("id_expense_category"),
        _category_name().alias("expense_category_name"),
        F.col("financial").alias("financial_category"),
        F.coalesce(_bool("active"), F.lit(True)).alias("active"),
        F.col("parent").alias("parent_category_id"),
        "id_branch_nro",
        _key("id").alias("expense_category_key"),
    )


# --- facts --------------------------------------------------------------------


def gold_sales_orders(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Current state of every sale per branch, any sale state."""
    cur = current_fields(
        raw,
        "sales",
        {
            "sale_type": a("saleType"),
            "sale_state": a("saleState"),
            "total": a("total"),
            "created": a("createdAt"),
            "closed": a("closedAt"),
            "people": a("people"),
        },
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _key("id").alias("order_key"),
        "sale_type",
        "sale_state",
        _dbl("total").alias("amount_total"),
        _ts("created").alias("date_order"),
        _ts("closed").alias("closed_at"),
        _int("people").alias("people"),
        "id_branch_nro",
    )


def gold_payments(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Current payments, classified SALE / EXPENSE / OTHER with signed amounts."""
    cur = current_fields(
        raw,
        "payments",
        {
            "amount": a("amount"),
            "created": a("createdAt"),
            "method": r("paymentMethod"),
            "sale": r("sale"),
            "expense": r("expense"),
        },
    )
    amount = _dbl("amount")
    linked_expense = F.col("expense").isNotNull()
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _key("id").alias("payment_key"),
        _key("method").alias("payment_method_key"),
        _key("sale").alias("order_key_fk"),
        _key("expense").alias("expense_key_fk"),
        amount.alias("amount"),
        F.when(linked_expense, F.lit("EXPENSE"))
        .when(F.col("sale").isNotNull(), F.lit("SALE"))
        .otherwise(F.lit("OTHER"))
        .alias("transaction_type"),
        F.when(linked_expense, -amount).otherwise(amount).alias("signed_amount"),
        _ts("created").alias("payment_date"),
        "id_branch_nro",
    )


def gold_expenses(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Current expenses whose ``canceled`` is absent or JSON null.

    ``false`` drops as well as ``true``, so ``canceled`` is always NULL here;
    missing links become ``0-<branch>`` keys.
    """
    names = {
        "canceled": a("canceled"),
        "amount": a("amount"),
        "description": a("description"),
        "date": a("date"),
        "status": a("status"),
        "due": a("dueDate"),
        "created": a("createdAt"),
        "paid": a("paymentDate"),
        "receipt": a("receiptNumber"),
        "cash_count": a("useInCashCount"),
        "user": r("user"),
        "provider": r("provider"),
        "receipt_type": r("receiptType"),
        "cash_register": r("cashRegister"),
        "method": r("paymentMethod"),
        "category": r("expenseCategory"),
    }
    cur = current_fields(
        raw, "expenses", names, keep=lambda text: text("$.attributes.canceled").isNull()
    )
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _key0("id").alias("expense_key"),
        _key0("method").alias("expense_payment_method_key"),
        _key0("provider").alias("provider_key"),
        _key0("category").alias("expense_category_key"),
        F.col("id").alias("id_expense"),
        "id_branch_nro",
        _dbl("amount").alias("amount"),
        F.col("description"),
        _ts("date").alias("expense_date"),
        F.col("status"),
        _ts("due").alias("due_date"),
        _bool("canceled").alias("canceled"),
        _ts("created").alias("created_at"),
        _ts("paid").alias("payment_date"),
        F.col("receipt").alias("receipt_number"),
        _bool("cash_count").alias("use_in_cash_count"),
        F.col("user").alias("user_id"),
        F.col("provider").alias("provider_id"),
        F.col("receipt_type").alias("receipt_type_id"),
        F.col("cash_register").alias("cash_register_id"),
        F.col("method").alias("payment_method_id"),
        F.col("category").alias("expense_category_id"),
    )


def order_lines(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Current order lines with a positive quantity, both rounded (``qty``) and as sold (``quantity``).

    The quantity test runs on every version (a bad quantity anywhere fails the
    table); ``qty`` is rounded half to even while the line amount uses the
    unrounded quantity, so 0.5 units show ``qty`` 0 and still have an amount.
    """
    cur = current_fields(
        raw,
        "items",
        {"price": a("price"), "quantity": a("quantity"), "sale": r("sale"), "product": r("product")},
        keep=lambda text: F.coalesce(
            C.to_double(text("$.attributes.quantity"), "quantity"), F.lit(0.0)
        )
        > 0,
    )
    price = _dbl("price")
    return _select(
        attach_branch(cur, registry),
        "tenant",
        _key("id").alias("order_line_key"),
        _key("sale").alias("order_key_fk"),
        _key("product").alias("product_key_fk"),
        price.alias("price_unit"),
        F.coalesce(_int("quantity"), F.lit(0)).alias("qty"),
        (price * _dbl("quantity")).alias("amount_total_line"),
        "id_branch_nro",
        _dbl("quantity").alias("quantity"),
    )


def gold_sales_order_lines(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Current order lines with a positive quantity."""
    return order_lines(raw, registry).drop("quantity")


# (name, builder, unique key) of every gold table, in build order.
GOLD_TABLES: list[tuple[str, Callable[..., DataFrame], str]] = [
    ("gold_branches", lambda raw, reg: gold_branches(reg), "id_branch_nro"),
    ("gold_product_categories", gold_product_categories, "product_category_key"),
    ("gold_payment_methods", gold_payment_methods, "payment_method_key"),
    ("gold_products", gold_products, "product_key"),
    ("gold_sales_orders", gold_sales_orders, "order_key"),
    ("gold_payments", gold_payments, "payment_key"),
    ("gold_expenses", gold_expenses, "expense_key"),
    ("gold_providers", gold_providers, "provider_key"),
    ("gold_sales_order_lines", gold_sales_order_lines, "order_line_key"),
    ("gold_expense_categories", gold_expense_categories, "expense_category_key"),
    ("gold_product_category_details", gold_product_category_details, "product_category_key"),
    ("gold_product_prices_by_branch", gold_product_prices_by_branch, "product_branch_key"),
]


# Entities with few records next to sales, payments and order lines, and the gold tables that read them.
MINOR_ENTITIES = ["product_categories", "payment_methods", "products", "expenses", "providers", "expense_categories"]
MINOR_TABLES = {
    "gold_product_categories",
    "gold_payment_methods",
    "gold_products",
    "gold_expenses",
    "gold_providers",
    "gold_expense_categories",
    "gold_product_category_details",
    "gold_product_prices_by_branch",
}


class Gold:
    """The gold tables of one (raw, registry) pair, each built once on demand.

    With ``published`` (a session where a refresh has published the gold
    tables), a table that is published is read from its materialised files
    instead of being rebuilt from the raw store, which is how reports should
    run between refreshes.
    """

    def __init__(self, raw: DataFrame, registry: DataFrame, published: SparkSession | None = None):
        self.raw = raw
        self.registry = registry
        self.published = published
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Gold:
        use_utc(spark)
        t = Tables(spark, folder)
        return cls(t.raw_records(), t.branch_registry())

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.published is not None and self.published.catalog.tableExists(name):
                self._tables[name] = self.published.table(name)
            elif name == "gold_branches":
                self._tables[name] = gold_branches(self.registry)
            else:
                self._tables[name] = _BUILDERS[name](self.raw, self.registry)
        return self._tables[name]

    @property
    def branches(self) -> DataFrame:
        return self.table("gold_branches")

    @property
    def product_categories(self) -> DataFrame:
        return self.table("gold_product_categories")

    @property
    def payment_methods(self) -> DataFrame:
        return self.table("gold_payment_methods")

    @property
    def products(self) -> DataFrame:
        return self.table("gold_products")

    @property
    def sales_orders(self) -> DataFrame:
        return self.table("gold_sales_orders")

    @property
    def payments(self) -> DataFrame:
        return self.table("gold_payments")

    @property
    def expenses(self) -> DataFrame:
        return self.table("gold_expenses")

    @property
    def providers(self) -> DataFrame:
        return self.table("gold_providers")

    @property
    def sales_order_lines(self) -> DataFrame:
        return self.table("gold_sales_order_lines")

    @property
    def expense_categories(self) -> DataFrame:
        return self.table("gold_expense_categories")

    @property
    def product_category_details(self) -> DataFrame:
        return self.table("gold_product_category_details")

    @property
    def product_prices_by_branch(self) -> DataFrame:
        return self.table("gold_product_prices_by_branch")


_BUILDERS: dict[str, Callable[..., DataFrame]] = {name: builder for name, builder, _ in GOLD_TABLES}


def marked_table(name: str, raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Gold table ``name`` with NULL for values that its casts refuse.

    If it has casts, the column ``REFUSED`` names a refused value of the row, or is NULL.
    Only a value refused before the current version is chosen still fails the build.
    """
    with C.marking_refusals():
        return _BUILDERS[name](raw, registry)


def refused_values(name: str, raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Tenant and reason of every row for which the build of gold table ``name`` fails, found in one pass."""
    with C.collecting_refusals() as found:
        _BUILDERS[name](raw, registry)
    return reduce(DataFrame.union, found.tables, raw.sparkSession.createDataFrame([], "tenant string, reason string"))


# --- entry points over a table folder -------------------------------------------


def gold_branches_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).branches


def gold_product_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).product_categories


def gold_payment_methods_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).payment_methods


def gold_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).products


def gold_sales_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).sales_orders


def gold_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).payments


def gold_expenses_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).expenses


def gold_providers_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).providers


def gold_sales_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).sales_order_lines


def gold_expense_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).expense_categories


def gold_product_category_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).product_category_details


def gold_product_prices_by_branch_job(spark: SparkSession, folder: str) -> DataFrame:
    return Gold.at(spark, folder).product_prices_by_branch


# --- DuckDB statements ---------------------------------------------------------------
# Independent statements of what some gold tables hold, over tables registered
# as views under their names, with the session zone at UTC. Tests compare the
# Spark plans with them.

GOLD_SALES_ORDERS_SQL = r"""
WITH t AS (
  SELECT tenant, branch_id, record_id, extracted_at, ingest_seq, payload_checksum,
         j->>'$.id' AS id,
         j->>'$.attributes.saleType' AS sale_type,
         j->>'$.attributes.saleState' AS sale_state,
         j->>'$.attributes.total' AS total,
         j->>'$.attributes.createdAt' AS created,
         j->>'$.attributes.closedAt' AS closed,
         j->>'$.attributes.people' AS people
  FROM (SELECT *, CAST(payload AS JSON) AS j FROM raw_records WHERE entity = 'sales')
), cur AS (
  SELECT * FROM t WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant, branch_id, record_id
                             ORDER BY extracted_at DESC, ingest_seq DESC, payload_checksum DESC) = 1
), reg AS (SELECT DISTINCT tenant, branch_id, id_branch_nro FROM branch_registry)
SELECT c.tenant,
       c.id || '-' || CAST(r.id_branch_nro AS VARCHAR) AS order_key,
       c.sale_type,
       c.sale_state,
       TRY_CAST(c.total AS DOUBLE) AS amount_total,
       CASE WHEN regexp_matches(c.created, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(c.created AS TIMESTAMPTZ) END AS date_order,
       CASE WHEN regexp_matches(c.closed, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(c.closed AS TIMESTAMPTZ) END AS closed_at,
       CAST(round_even(TRY_CAST(c.people AS DOUBLE), 0) AS INTEGER) AS people,
       r.id_branch_nro
FROM cur c JOIN reg r USING (tenant, branch_id)
"""

GOLD_PAYMENTS_SQL = r"""
WITH t AS (
  SELECT tenant, branch_id, record_id, extracted_at, ingest_seq, payload_checksum,
         j->>'$.id' AS id,
         TRY_CAST(j->>'$.attributes.amount' AS DOUBLE) AS amount,
         j->>'$.attributes.createdAt' AS created,
         j->>'$.relationships.paymentMethod.data.id' AS method,
         j->>'$.relationships.sale.data.id' AS sale,
         j->>'$.relationships.expense.data.id' AS expense
  FROM (SELECT *, CAST(payload AS JSON) AS j FROM raw_records WHERE entity = 'payments')
), cur AS (
  SELECT * FROM t WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant, branch_id, record_id
                             ORDER BY extracted_at DESC, ingest_seq DESC, payload_checksum DESC) = 1
), reg AS (SELECT DISTINCT tenant, branch_id, id_branch_nro FROM branch_registry)
SELECT c.tenant,
       c.id || '-' || CAST(r.id_branch_nro AS VARCHAR) AS payment_key,
       c.method || '-' || CAST(r.id_branch_nro AS VARCHAR) AS payment_method_key,
       c.sale || '-' || CAST(r.id_branch_nro AS VARCHAR) AS order_key_fk,
       c.expense || '-' || CAST(r.id_branch_nro AS VARCHAR) AS expense_key_fk,
       c.amount,
       CASE WHEN c.expense IS NOT NULL THEN 'EXPENSE'
            WHEN c.sale IS NOT NULL THEN 'SALE' ELSE 'OTHER' END AS transaction_type,
       CASE WHEN c.expense IS NOT NULL THEN -c.amount ELSE c.amount END AS signed_amount,
       CASE WHEN regexp_matches(c.created, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(c.created AS TIMESTAMPTZ) END AS payment_date,
       r.id_branch_nro
FROM cur c JOIN reg r USING (tenant, branch_id)
"""

GOLD_PAYMENT_METHODS_SQL = r"""
WITH t AS (
  SELECT tenant, branch_id, record_id, extracted_at, ingest_seq, payload_checksum,
         j->>'$.id' AS id, j->>'$.attributes.name' AS name
  FROM (SELECT *, CAST(payload AS JSON) AS j FROM raw_records WHERE entity = 'payment_methods')
), cur AS (
  SELECT * FROM t WHERE id IS NOT NULL AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant, branch_id, record_id
                             ORDER BY extracted_at DESC, ingest_seq DESC, payload_checksum DESC) = 1
), reg AS (SELECT DISTINCT tenant, branch_id, id_branch_nro FROM branch_registry)
SELECT c.tenant,
       CAST(round_even(TRY_CAST(c.id AS DOUBLE), 0) AS INTEGER) AS id_payment_method,
       c.id || '-' || CAST(r.id_branch_nro AS VARCHAR) AS payment_method_key,
       substring(c.name, 1, 255) AS payment_method,
       r.id_branch_nro
FROM cur c JOIN reg r USING (tenant, branch_id)
"""
