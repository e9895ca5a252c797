"""Prices that pass the price rule and still can't be right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_outliers(items: DataFrame, factor: float = 10.0, min_prices: int = 5) -> DataFrame:
    """Bronze item lines priced ``factor`` times above or below the SKU's median, or not a number.

    SKUs with fewer than ``min_prices`` prices have no usual price and give no
    rows.  The exact median is found from the counts of equal prices, which are
    combined before the shuffle, however often a SKU sells.
    """
    usual = (
        items.where(~F.isnan("price")).groupBy("product_id")
        .agg(F.median("price").alias("usual_price"), F.count(F.lit(1)).alias("prices"))
        .where(F.col("prices") >= min_prices).drop("prices")
    )
    price, median = F.col("price"), F.col("usual_price")
    odd = F.isnan(price) | (price > factor * median) | (price < median / factor)
    return items.join(usual, "product_id").where(odd).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "usual_price", F.col("_source_file").alias("source_file"))
