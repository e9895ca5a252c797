"""Keyed merges that keep a table current as landed files arrive.

A merge picks, per key, the winning row among the stored row and the newly
landed rows.  The winner is the newest landing; ties within one landing are
broken by a fixed order on the row's values.  Because the rule is a maximum
over (landing time, tie-break), merging is associative and idempotent:
merging files one at a time, several at once, or replaying a file already
merged all give the same table.  That is what lets a stream that restarts
after a failure simply replay its last micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.text import standard_lower, standard_upper
from saleslake.sources.contracts import CONTRACTS

ORDER_COLUMNS = CONTRACTS["orders"].names


def _newest_first(ts: str) -> list[Column]:
    # Latest first inside a struct minimum: a null time ranks last.
    return [F.col(ts).isNull(), -F.unix_micros(F.col(ts))]


def _asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def _desc_nulls_lowest(cols: Sequence[str]) -> list[Column]:
    """Latest timestamp first; a null counts as the lowest value."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), -F.unix_micros(F.col(c))]
    return out


def pick_winner(rows: DataFrame, key: Sequence[str], order: Sequence[Column],
                payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    A struct minimum, so it is computed partially on the map side and a hot
    key is reduced before the shuffle.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload if p not in key]
    best = F.min(F.struct(*fields)).alias("_w")
    return rows.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_w.{p}").alias(p) for p in payload if p not in key])


# ------------------------------------------------------------------ masters

def place_updates(feed: DataFrame, source: str) -> DataFrame:
    """Standardised (id, city, region, updated_at) rows of accepted customer
    or seller feed rows."""
    c = CONTRACTS[source]
    id_col, id_name, city, state = {
        "customers": ("customer_id", "retailer_id", "customer_city", "customer_state"),
        "sellers": ("seller_id", "distributor_id", "seller_city", "seller_state"),
    }[source]
    return feed.where(c.accept()).select(
        F.col(id_col).alias(id_name),
        standard_lower(F.col(city)).alias("city"),
        standard_upper(F.col(state)).alias("region"),
        F.col("landed_at").alias("updated_at"),
    )


def sku_updates(feed: DataFrame) -> DataFrame:
    """Standardised (sku_id, category, updated_at) rows of accepted product rows."""
    c = CONTRACTS["products"]
    return feed.where(c.accept()).select(
        F.col("product_id").alias("sku_id"),
        standard_lower(F.col("product_category_name")).alias("category"),
        F.col("landed_at").alias("updated_at"),
    )


def merge_place_master(current: DataFrame | None, updates: DataFrame, id_name: str) -> DataFrame:
    """Retailer or distributor master after merging ``updates``: per id, the
    newest landing wins; within it the smallest (city, region), nulls last."""
    rows = updates if current is None else current.unionByName(updates)
    order = _newest_first("updated_at") + _asc_nulls_last(["city", "region"])
    return pick_winner(rows, [id_name], order, [id_name, "city", "region", "updated_at"])


def merge_sku_master(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """SKU master after merging ``updates``: per SKU the newest landing wins;
    within it the smallest category, so a null category only wins when the
    landing has no other."""
    rows = updates if current is None else current.unionByName(updates)
    order = _newest_first("updated_at") + _asc_nulls_last(["category"])
    return pick_winner(rows, ["sku_id"], order, ["sku_id", "category", "updated_at"])


def master_history(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every (city, region) a retailer or distributor has had, and from when to when.

    Each landing of an id sets one state, its smallest (city, region), nulls
    last.  A state that a later landing repeats goes on; ``valid_to`` is null
    for the current one.
    """
    parties = [("retailer", place_updates(customers, "customers").withColumnRenamed("retailer_id", "party_id")),
               ("distributor", place_updates(sellers, "sellers").withColumnRenamed("distributor_id", "party_id"))]
    rows = parties[0][1].withColumn("party", F.lit(parties[0][0])).unionByName(
        parties[1][1].withColumn("party", F.lit(parties[1][0])))
    states = pick_winner(rows, ["party", "party_id", "updated_at"], _asc_nulls_last(["city", "region"]), ["city", "region"])
    landings = Window.partitionBy("party", "party_id").orderBy("updated_at")
    place = F.struct("city", "region")
    changed = states.withColumn("changed", ~F.lag(place).over(landings).eqNullSafe(place)).where("changed")
    return changed.select("party", "party_id", "city", "region", F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(landings).alias("valid_to"))


# ------------------------------------------------------------ order status

def order_updates(feed: DataFrame) -> DataFrame:
    """Accepted order feed rows with their own landing time."""
    c = CONTRACTS["orders"]
    return feed.where(c.accept()).select(*ORDER_COLUMNS, F.col("landed_at").alias("last_landed_at"))


def _latest_state() -> list[Column]:
    return (_newest_first("last_landed_at")
            + _desc_nulls_lowest(["order_delivered_customer_date", "order_delivered_carrier_date",
                                  "order_approved_at"])
            + _asc_nulls_last(["order_status", "customer_id", "order_purchase_timestamp",
                               "order_estimated_delivery_date"]))


def merge_order_status(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Current state per order_id.

    The newest landing wins (landing order, not event time, so a late file
    re-sending an older state wins).  Within one landing: the latest customer
    delivery, carrier hand-over and approval (a missing milestone counts
    lowest), then the smallest status, then the smallest remaining columns.
    """
    rows = updates if current is None else current.unionByName(updates)
    return pick_winner(rows, ["order_id"], _latest_state(), [*ORDER_COLUMNS, "last_landed_at"])


def order_status_flow(feed: DataFrame) -> DataFrame:
    """Orders in each status after each landed batch, and how many entered and left it with the batch.

    The state after a batch is what :func:`merge_order_status` makes of all rows
    up to it.  Each order is reduced to its best row per batch, then only its
    changes of status count; case and outer spaces don't.
    """
    rows = feed.where(CONTRACTS["orders"].accept()).select(*ORDER_COLUMNS, "batch_id", F.col("landed_at").alias("last_landed_at"))
    rank = [o.alias(f"o{i}") for i, o in enumerate(_latest_state())]
    best = rows.groupBy("order_id", "batch_id").agg(F.min(F.struct(*rank, standard_lower(F.col("order_status")).alias("status"))).alias("best"))
    batches = Window.partitionBy("order_id").orderBy("batch_id")
    states = best.select("order_id", "batch_id", F.struct(F.min("best").over(batches)["status"].alias("status")).alias("now"))
    moves = states.withColumn("before", F.lag("now").over(batches)).where(~F.col("now").eqNullSafe(F.col("before")))
    # An order leaves its status before, if it had one, and enters the new one.
    sides = F.array(F.struct(F.col("now"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
                    F.struct(F.col("before").alias("now"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))
    flow = moves.select("batch_id", F.inline(sides)).where("now is not null").groupBy("batch_id", "now").agg(
        F.sum("entered").alias("entered"), F.sum("departed").alias("departed"))
    # Statuses without a change still hold orders: each meets every batch, a few rows each.
    calendar = feed.agg(F.collect_set("batch_id")).scalar()
    grid = flow.select("now").distinct().select("now", F.explode(calendar).alias("batch_id"))
    so_far = Window.partitionBy("now").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(flow, ["now", "batch_id"], "left").fillna(0, ["entered", "departed"])
    return counted.withColumn("orders", F.sum(F.col("entered") - F.col("departed")).over(so_far)).where(
        "orders > 0 or entered > 0 or departed > 0").select("batch_id", "now.status", "orders", "entered", "departed")
