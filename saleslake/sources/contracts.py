"""The six landed sales feeds, each described once as a contract.

A contract fixes a feed's column list and types (bound by position, every
field nullable), the rule that accepts a row into bronze, the separate rule
that sends a row to quarantine with its reason, and the business key used by
the duplicate checks.  Accept and reject rules are deliberately *not*
complements of each other: a row can meet neither (for example an order with
both ids but no purchase time), and such rows are counted as "lost" by the
reconciliation checks instead of being silently re-routed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lineage columns every landed feed row carries, and the names bronze stores
# them under.
FEED_LINEAGE = ("source_file", "batch_id", "landed_at")
BRONZE_LINEAGE = ("_ingest_ts", "_source_file", "_batch_id")


# Types that feed columns may declare, by their Spark SQL names.
SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class FeedContract:
    source: str                      # short source name, e.g. "orders"
    feed_table: str                  # landed feed table name
    file_stem: str                   # stem of the landed CSV files
    columns: tuple[tuple[str, str], ...]  # (name, Spark DDL type), in file order
    required: tuple[str, ...]        # id columns that must not be null
    accept: Callable[[], Column]     # bronze accept rule
    reject: Callable[[], Column]     # quarantine rule
    reason: str                      # failure_reason of quarantined rows
    key: tuple[str, ...]             # business key for duplicate checks

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def bronze_table(self) -> str:
        return f"{self.source}_raw"

    @property
    def quarantine_table(self) -> str:
        return f"{self.source}_quarantine"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(name, SPARK_TYPES[ddl], True)
            for name, ddl in self.columns
        ])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {ddl}" for name, ddl in self.columns)


def _all_present(*names: str) -> Column:
    cond = F.col(names[0]).isNotNull()
    for name in names[1:]:
        cond = cond & F.col(name).isNotNull()
    return cond


def _any_missing(*names: str) -> Column:
    cond = F.col(names[0]).isNull()
    for name in names[1:]:
        cond = cond | F.col(name).isNull()
    return cond


CUSTOMERS = FeedContract(
    source="customers",
    feed_table="customer_feed",
    file_stem="customers_raw",
    columns=(
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    required=("customer_id",),
    accept=lambda: F.col("customer_id").isNotNull(),
    reject=lambda: F.col("customer_id").isNull(),
    reason="customer_id_null",
    key=("customer_id",),
)

ORDERS = FeedContract(
    source="orders",
    feed_table="order_feed",
    file_stem="orders_raw",
    columns=(
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "timestamp"),
    ),
    required=("order_id", "customer_id"),
    accept=lambda: _all_present("order_id", "customer_id", "order_purchase_timestamp"),
    reject=lambda: _any_missing("order_id", "customer_id"),
    reason="invalid_order_record",
    key=("order_id",),
)

# A price compares as a double: NaN is greater than every number, so it passes
# "> 0" and fails "<= 0"; a null price fails both and is neither accepted nor
# quarantined.
ORDER_ITEMS = FeedContract(
    source="order_items",
    feed_table="order_item_feed",
    file_stem="order_items_raw",
    columns=(
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    required=("order_id", "product_id", "seller_id"),
    accept=lambda: _all_present("order_id", "product_id", "seller_id") & (F.col("price") > 0),
    reject=lambda: _any_missing("order_id", "product_id", "seller_id") | (F.col("price") <= 0),
    reason="invalid_order_item",
    key=("order_id", "order_item_id"),
)

PAYMENTS = FeedContract(
    source="payments",
    feed_table="payment_feed",
    file_stem="order_payments_raw",
    columns=(
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "double"),
    ),
    required=("order_id",),
    accept=lambda: F.col("order_id").isNotNull() & (F.col("payment_value") > 0),
    reject=lambda: F.col("order_id").isNull() | (F.col("payment_value") <= 0),
    reason="invalid_payment",
    key=("order_id", "payment_sequential"),
)

PRODUCTS = FeedContract(
    source="products",
    feed_table="product_feed",
    file_stem="products_raw",
    columns=(
        ("product_id", "string"),
        ("product_category_name", "string"),
    ),
    required=("product_id",),
    accept=lambda: F.col("product_id").isNotNull(),
    reject=lambda: F.col("product_id").isNull(),
    reason="product_id_null",
    key=("product_id",),
)

SELLERS = FeedContract(
    source="sellers",
    feed_table="seller_feed",
    file_stem="sellers_raw",
    columns=(
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    required=("seller_id",),
    accept=lambda: F.col("seller_id").isNotNull(),
    reject=lambda: F.col("seller_id").isNull(),
    reason="seller_id_null",
    key=("seller_id",),
)

# All feeds, in the order the jobs process and report them.
CONTRACTS: dict[str, FeedContract] = {
    c.source: c for c in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS)
}
SOURCES: tuple[str, ...] = tuple(CONTRACTS)


def contract(source: str) -> FeedContract:
    try:
        return CONTRACTS[source]
    except KeyError:
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}") from None


def contract_for_stem(stem: str) -> FeedContract:
    for c in CONTRACTS.values():
        if c.file_stem == stem:
            return c
    raise ValueError(f"no feed has file stem {stem!r}")
