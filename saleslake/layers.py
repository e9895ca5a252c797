"""Lazy bronze and silver DataFrames of one run over a landing folder.

``Layers`` wires the operators together without writing anything: each
property is a DataFrame definition that Spark plans and optimises as a whole
when it is used.  The refresh jobs in :mod:`saleslake.plans.refresh` persist
the same definitions to the table store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import bronze as B
from saleslake.operators import silver as S
from saleslake.plans.context import RunContext
from saleslake.sources.contracts import CONTRACTS, SOURCES
from saleslake.sources.feeds import Feeds


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, run: RunContext | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self.run = run or RunContext.from_session(spark)

    # ------------------------------------------------------------ bronze
    def feed(self, source: str) -> DataFrame:
        return self.feeds[source]

    def all_feeds(self) -> dict[str, DataFrame]:
        return {s: self.feeds[s] for s in SOURCES}

    def bronze(self, source: str) -> DataFrame:
        return B.bronze_table(self.feeds[source], CONTRACTS[source], self.run.run_ts)

    def quarantine(self, source: str) -> DataFrame:
        return B.quarantine_table(self.feeds[source], CONTRACTS[source], self.run.run_ts)

    def accepted(self, source: str) -> DataFrame:
        """Accepted rows with copies still present.

        Used where a result cannot change with copies (a minimum, a distinct
        id, an existence test), which spares the copy-collapsing shuffle.
        """
        return B.accepted_rows(self.feeds[source], CONTRACTS[source])

    # ------------------------------------------------------------ silver
    @cached_property
    def retailers(self) -> DataFrame:
        return S.retailer_master(self.accepted("customers"))

    @cached_property
    def distributors(self) -> DataFrame:
        return S.distributor_master(self.accepted("sellers"))

    @cached_property
    def skus(self) -> DataFrame:
        return S.sku_master(self.accepted("products"))

    @cached_property
    def order_lines(self) -> DataFrame:
        return S.order_lines(self.bronze("orders"), self.bronze("order_items"))

    @cached_property
    def fact(self) -> DataFrame:
        # The survivor of each (invoice, SKU) is a minimum over order lines,
        # which copies of a row cannot change.
        return S.sales_fact(self.accepted("orders"), self.accepted("order_items"), self.run.run_ts)

    @cached_property
    def sales_quarantine(self) -> DataFrame:
        # Failing items are few: picked before the join, cleared of copies after it.
        items = S.failing_sales_rules(self.accepted("order_items"))
        return S.quarantine_sales(S.order_lines(self.accepted("orders"), items).distinct())

    @cached_property
    def enriched(self) -> DataFrame:
        return S.sales_enriched(self.fact, self.retailers, self.distributors, self.skus)
