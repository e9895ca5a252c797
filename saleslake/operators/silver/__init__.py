"""Silver: standardised masters, order lines, the sales fact and its quarantine.

Masters keep one row per business key.  When a key has several standardised
attribute sets, the smallest one wins (code-point order, nulls last), so the
result never depends on how rows are spread over partitions.

The sales fact has one row per (invoice, SKU).  Its survivor among the joined
order lines is the smallest by (order_item_id, seller_id, price,
freight_value, order_purchase_timestamp, customer_id, order_status), ascending
with nulls last.  Because every item of an order pairs with every row of that
order, this pair is the best item of the (order, SKU) combined with the best
order row of the order, so both sides are reduced *before* the join: the join
never materialises the order-rows x item-rows product and skewed orders are
collapsed on the map side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.money import to_money
from saleslake.functions.periods import utc_date
from saleslake.functions.rules import nulls_last_key
from saleslake.functions.text import standard_lower, standard_upper
from saleslake.operators.bronze import drop_lineage, run_time_literal

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
ITEM_COLUMNS = (
    "order_item_id", "product_id", "seller_id", "shipping_limit_date",
    "price", "freight_value",
)
ORDER_LINE_COLUMNS = ORDER_COLUMNS + ITEM_COLUMNS

FACT_COLUMNS = (
    "invoice_id", "distributor_id", "retailer_id", "sku_id", "invoice_date",
    "quantity", "gross_amount", "net_amount", "sales_value", "channel",
    "processing_ts",
)


def _place_master(df: DataFrame, id_col: str, id_name: str,
                  city_col: str, region_col: str) -> DataFrame:
    std = df.select(
        F.col(id_col).alias(id_name),
        standard_lower(F.col(city_col)).alias("city"),
        standard_upper(F.col(region_col)).alias("region"),
    )
    best = F.min(F.struct(*nulls_last_key(["city", "region"])))
    return (
        std.groupBy(id_name).agg(best.alias("_b"))
        .select(id_name, F.col("_b.city").alias("city"), F.col("_b.region").alias("region"))
    )


def retailer_master(customers: DataFrame) -> DataFrame:
    """``silver_retailer_master``: (retailer_id, city, region) per customer_id."""
    return _place_master(customers, "customer_id", "retailer_id", "customer_city", "customer_state")


def distributor_master(sellers: DataFrame) -> DataFrame:
    """``silver_distributor_master``: (distributor_id, city, region) per seller_id."""
    return _place_master(sellers, "seller_id", "distributor_id", "seller_city", "seller_state")


def sku_master(products: DataFrame) -> DataFrame:
    """``silver_sku_master``: (sku_id, category) per product_id."""
    std = products.select(
        F.col("product_id").alias("sku_id"),
        standard_lower(F.col("product_category_name")).alias("category"),
    )
    best = F.min(F.struct(*nulls_last_key(["category"])))
    return std.groupBy("sku_id").agg(best.alias("_b")).select("sku_id", F.col("_b.category").alias("category"))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every accepted order row paired with every accepted item row of the
    same order_id (exact match); unmatched rows on either side drop out."""
    o = drop_lineage(orders).select(*ORDER_COLUMNS)
    i = drop_lineage(items).select("order_id", *ITEM_COLUMNS)
    return o.join(i, "order_id", "inner").select(*ORDER_LINE_COLUMNS)


def _sales_rule_items(items: DataFrame) -> DataFrame:
    return items.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("seller_id").isNotNull() & (F.col("price") > 0))


def _sales_rule_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())


def sales_fact(orders: DataFrame, items: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """``silver_sales_transactions``: one priced row per (invoice, SKU).

    quantity is 1, gross is price plus freight (null when freight is null),
    net and sales value are the price; money is rounded half up to cents and
    NaN gives null.  Rows whose retailer, distributor or SKU has no master row
    stay in the fact.

    Items are dealt by order once, which serves both the grouping by SKU and
    the join.
    """
    item_key = nulls_last_key(["order_item_id", "seller_id", "price", "freight_value"])
    best_item = (
        _sales_rule_items(items)
        .repartition("order_id")
        .groupBy("order_id", "product_id")
        .agg(F.min(F.struct(*[k.alias(f"k{n}") for n, k in enumerate(item_key)])).alias("_i"))
        .select("order_id", "product_id",
                F.col("_i.k1").alias("order_item_id"), F.col("_i.k3").alias("seller_id"),
                F.col("_i.k5").alias("price"), F.col("_i.k7").alias("freight_value"))
    )
    order_key = nulls_last_key(["order_purchase_timestamp", "customer_id", "order_status"])
    best_order = (
        _sales_rule_orders(orders)
        .groupBy("order_id")
        .agg(F.min(F.struct(*[k.alias(f"k{n}") for n, k in enumerate(order_key)])).alias("_o"))
        .select("order_id",
                F.col("_o.k1").alias("order_purchase_timestamp"),
                F.col("_o.k3").alias("customer_id"), F.col("_o.k5").alias("order_status"))
    )
    joined = best_item.join(best_order, "order_id", "inner")
    return joined.select(
        F.col("order_id").alias("invoice_id"),
        F.col("seller_id").alias("distributor_id"),
        F.col("customer_id").alias("retailer_id"),
        F.col("product_id").alias("sku_id"),
        utc_date(F.col("order_purchase_timestamp")).alias("invoice_date"),
        F.lit(1).cast("int").alias("quantity"),
        to_money(F.col("price") + F.col("freight_value")).alias("gross_amount"),
        to_money(F.col("price")).alias("net_amount"),
        to_money(F.col("price")).alias("sales_value"),
        F.col("order_status").alias("channel"),
        run_time_literal(run_ts).alias("processing_ts"),
    )


def failing_sales_rules(rows: DataFrame) -> DataFrame:
    """Items or order lines without an id or with a price of 0 or less."""
    return rows.where((F.col("price") <= 0) | F.col("order_id").isNull()
                      | F.col("product_id").isNull() | F.col("seller_id").isNull())


def quarantine_sales(lines: DataFrame) -> DataFrame:
    """``silver_quarantine_sales``: order lines that fail the sales rules."""
    return failing_sales_rules(lines).select(*ORDER_LINE_COLUMNS, F.lit("invalid_sales_record").alias("failure_reason"))


def sales_enriched(fact: DataFrame, retailers: DataFrame, distributors: DataFrame,
                   skus: DataFrame) -> DataFrame:
    """Fact rows with the master attributes attached (left joins on exact ids).

    The masters grow with the business, so no side is forced to broadcast;
    adaptive execution broadcasts a master only when its measured size is under
    the session's broadcast threshold.
    """
    r = retailers.select("retailer_id", F.col("city").alias("retailer_city"),
                         F.col("region").alias("retailer_region"))
    d = distributors.select("distributor_id", F.col("city").alias("distributor_city"),
                            F.col("region").alias("distributor_region"))
    s = skus.select("sku_id", "category")
    return (
        fact.select("invoice_id", "sku_id", "distributor_id", "retailer_id",
                    "invoice_date", "sales_value", "channel")
        .join(r, "retailer_id", "left")
        .join(d, "distributor_id", "left")
        .join(s, "sku_id", "left")
        .select("invoice_id", "sku_id", "distributor_id", "retailer_id", "invoice_date",
                "sales_value", "channel", "retailer_city", "retailer_region",
                "distributor_city", "distributor_region", "category")
    )


def sales_units_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """True units and amounts per (invoice, SKU, distributor).

    Counts every accepted unit line of an order that has at least one accepted
    order row; each item line counts once however many rows its order has.
    The invoice date is the UTC date of the order's earliest purchase time.
    """
    per_line = (
        items.groupBy("order_id", "product_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("units"),
             F.sum(to_money(F.col("price"))).alias("sales_value"))
    )
    first_purchase = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"))
    return per_line.join(first_purchase, "order_id", "inner").select(
        F.col("order_id").alias("invoice_id"),
        F.col("product_id").alias("sku_id"),
        F.col("seller_id").alias("distributor_id"),
        utc_date(F.col("first_purchase")).alias("invoice_date"),
        F.col("units").cast("bigint").alias("units"),
        F.col("sales_value").cast("decimal(28,2)").alias("sales_value"),
    )
