"""The buyers behind the retailer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.names import WHITESPACE_CLASS
from saleslake.functions.periods import period_start
from saleslake.session import checkpoint_dir

SUM_TYPE = "decimal(28,2)"


def _names_someone(column: str) -> Column:
    return F.col(column).rlike(f"[^{WHITESPACE_CLASS[1:]}")


def buyer_accounts(customers: DataFrame) -> DataFrame:
    """retailer_id and buyer_id for each account that shares a buyer with another.

    Accounts with a common ``customer_unique_id`` belong to one buyer, also
    through a chain of accounts and ids; ids that are null or blank link
    nothing.  buyer_id is the buyer's smallest account.

    In each round an account takes the smallest buyer among the accounts it
    shares an id with, and then that account's own buyer, so that the rounds
    grow with the logarithm of the longest chain.  Minima are combined before
    the shuffle, however many accounts share an id.
    """
    checkpoint_dir(customers.sparkSession)  # rounds are written to the shared folder, to cut their lineage
    links = customers.where(_names_someone("customer_id") & _names_someone("customer_unique_id")).select(
        F.col("customer_id").alias("retailer_id"), F.col("customer_unique_id").alias("person")).distinct()
    shared = links.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = links.join(shared, "person").checkpoint()
    buyers = links.select("retailer_id", F.col("retailer_id").alias("buyer_id")).distinct()
    while True:
        nearest = links.join(buyers, "retailer_id").groupBy("person").agg(F.min("buyer_id").alias("near"))
        reached = links.join(nearest, "person").groupBy("retailer_id").agg(F.min("near").alias("near"))
        beyond = buyers.select(F.col("retailer_id").alias("near"), F.col("buyer_id").alias("next"))
        step = reached.join(beyond, "near").join(buyers, "retailer_id").select(
            "retailer_id", F.least("near", "next").alias("buyer_id"), F.col("buyer_id").alias("was")).checkpoint()
        buyers = step.drop("was")
        if step.where("buyer_id <> was").isEmpty():
            return buyers


def buyer_sales(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Invoices, repeat months and sales of each buyer with sales.

    An account without links is a buyer of its own, known to ``customers`` or
    not.  An invoice has one account and date, so invoices are counted once per
    account and month, and the counts add up over a buyer's accounts.
    """
    linked = buyer_accounts(customers)
    sizes = linked.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("accounts"))
    invoices = fact.groupBy("invoice_id", "retailer_id", "invoice_date").agg(F.sum("sales_value").alias("sales"))
    monthly = invoices.groupBy("retailer_id", period_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"), F.sum("sales").alias("sales"))
    by_buyer = monthly.join(linked, "retailer_id", "left").groupBy(F.coalesce("buyer_id", "retailer_id").alias("buyer_id"), "month").agg(
        F.sum("invoices").alias("invoices"), F.min("first_invoice").alias("first_invoice"),
        F.max("last_invoice").alias("last_invoice"), F.sum("sales").alias("sales"))
    totals = by_buyer.groupBy("buyer_id").agg(
        F.sum("invoices").alias("invoices"), F.min("first_invoice").alias("first_invoice"), F.max("last_invoice").alias("last_invoice"),
        F.count_if(F.col("invoices") > 1).alias("repeat_months"), F.sum("sales").cast(SUM_TYPE).alias("sales"))
    return totals.join(sizes, "buyer_id", "left").select(
        "buyer_id", F.coalesce("accounts", F.lit(1)).alias("accounts"), "invoices", "first_invoice", "last_invoice", "repeat_months", "sales")
