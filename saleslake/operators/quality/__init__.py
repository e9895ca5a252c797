"""Data-quality metrics, reconciliations and alerts.

All checks are aggregates over the feeds, the bronze/silver tables or the
register of landed files; none collects rows to the driver.  Per-source
results are unions of one small aggregate per feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import to_money
from saleslake.functions.names import WHITESPACE_CLASS, clean_name
from saleslake.functions.periods import batch_date, utc_date
from saleslake.functions.rules import holds
from saleslake.operators.bronze import run_time_literal
from saleslake.sources.contracts import CONTRACTS, FeedContract

MONEY_TOTAL = "decimal(38,2)"


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- row counts

def _row_flags(c: FeedContract) -> tuple[Column, Column]:
    return holds(c.accept()), holds(c.reject())


def feed_counts(feed: DataFrame, c: FeedContract, by: Sequence[str] = ()) -> DataFrame:
    """Rows read, accepted (copies counted), quarantined and lost per group."""
    acc, rej = _row_flags(c)
    return feed.groupBy(F.lit(c.source).alias("source"), *by).agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(acc).alias("accepted_rows"),
        F.count_if(rej).alias("quarantined"),
        F.count_if(~acc & ~rej).alias("lost"),
    )


def feed_profile(feed: DataFrame, c: FeedContract, with_keys: bool = True) -> DataFrame:
    """One row of row counts for a feed, in a single chain of aggregations.

    read, accepted_rows (copies counted), accepted (distinct source tuples,
    i.e. bronze rows), keys (distinct business keys among them, a null key
    part counting as a value; null unless ``with_keys``), quarantined, lost,
    and ``missing``: per required id column, the rows where it is null.  Accepted rows are
    grouped by their source columns (copies collapse on the map side), those
    groups by the business key, and the key groups into the totals; rejected
    and lost rows only carry their class through the chain.
    """
    acc, rej = _row_flags(c)
    miss = [f"_miss_{k}" for k in c.required]
    flagged = feed.select(*[F.when(acc, F.col(n)).alias(n) for n in c.names],
                          *[F.col(k).isNull().cast("long").alias(m) for k, m in zip(c.required, miss)],
                          acc.alias("_acc"), rej.alias("_rej"))
    tuples = flagged.groupBy("_acc", "_rej", *c.names).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(m) for m in miss])
    if with_keys:
        keys = tuples.groupBy("_acc", "_rej", *c.key).agg(
            F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_tuples"), *[F.sum(m).alias(m) for m in miss])
        n_keys = F.count_if(F.col("_acc"))
    else:
        keys = tuples.withColumn("_tuples", F.lit(1))
        n_keys = F.lit(None)
    missing = F.create_map(*[x for k, m in zip(c.required, miss)
                             for x in (F.lit(k), F.coalesce(F.sum(m), F.lit(0)).cast("bigint"))])
    return keys.agg(
        missing.alias("missing"),
        F.sum("_n").alias("read"),
        F.sum(F.when(F.col("_acc"), F.col("_n"))).alias("accepted_rows"),
        F.sum(F.when(F.col("_acc"), F.col("_tuples"))).alias("accepted"),
        n_keys.alias("keys"),
        F.sum(F.when(F.col("_rej"), F.col("_n"))).alias("quarantined"),
        F.sum(F.when(~F.col("_acc") & ~F.col("_rej"), F.col("_n"))).alias("lost"),
    ).select(F.lit(c.source).alias("source"),
             *[(F.col(k) if k == "keys" and not with_keys else F.coalesce(F.col(k), F.lit(0))).cast("bigint").alias(k)
               for k in ("read", "accepted_rows", "accepted", "keys", "quarantined", "lost")],
             "missing")


def feed_profiles(feeds: Mapping[str, DataFrame], with_keys: bool = True) -> DataFrame:
    """:func:`feed_profile` of every feed, one row per source."""
    return union_all([feed_profile(feed, CONTRACTS[s], with_keys) for s, feed in feeds.items()])


def _profiles(feeds_or_profiles: Mapping[str, DataFrame] | DataFrame, with_keys: bool = False) -> DataFrame:
    if isinstance(feeds_or_profiles, DataFrame):
        return feeds_or_profiles
    return feed_profiles(feeds_or_profiles, with_keys)


def reconcile_rows(feeds: Mapping[str, DataFrame] | DataFrame) -> DataFrame:
    """read = accepted + copies removed + quarantined + lost, per source.

    Takes the feeds, or their :func:`feed_profiles` when several checks share
    one pass over the feeds.
    """
    out = _profiles(feeds).select(
        "source", "read", "accepted",
        (F.col("accepted_rows") - F.col("accepted")).alias("copies_removed"),
        "quarantined", "lost")
    return out.withColumn(
        "balanced",
        F.col("read") == F.col("accepted") + F.col("copies_removed") + F.col("quarantined") + F.col("lost"))


def reconcile_stored_rows(audit: DataFrame, stored: Mapping[str, int]) -> DataFrame:
    """:func:`reconcile_rows` from a run's audit rows and the rows that it stored per source.

    No feed is read or cleared of copies again.
    """
    totals = audit.groupBy("source").agg(*[F.sum(f"rows_{c}").alias(c) for c in ("read", "accepted", "quarantined", "lost")])
    accepted = audit.sparkSession.createDataFrame(list(stored.items()), "source string, accepted bigint")
    joined = accepted.join(totals.withColumnRenamed("accepted", "accepted_rows"), "source", "left")
    return reconcile_rows(joined.fillna(0))  # nothing is logged for a source without rows


def quarantine_rates(feeds: Mapping[str, DataFrame] | DataFrame) -> DataFrame:
    """Quarantined / (accepted + quarantined) per source; accepted after
    copies are removed, quarantined with copies kept."""
    out = _profiles(feeds)
    total = (F.col("accepted") + F.col("quarantined")).cast("double")
    return out.select("source", "accepted", "quarantined",
                      F.when(total > 0, F.col("quarantined").cast("double") / total).alias("quarantine_rate"))


def quarantine_counts(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows by source and failure reason (empty ones give no row)."""
    parts = [q.groupBy(F.lit(source).alias("source"), "failure_reason")
             .agg(F.count(F.lit(1)).alias("rows")) for source, q in quarantines.items()]
    return union_all(parts)


def _missing_in_feed(feed: DataFrame, c: FeedContract) -> DataFrame:
    nulls = F.create_map(*[x for k in c.required for x in (F.lit(k), F.count_if(F.col(k).isNull()))])
    counted = feed.agg(nulls.alias("missing"), F.count(F.lit(1)).alias("rows"))
    return counted.select(F.lit(c.source).alias("source"), F.explode("missing").alias("column_name", "missing"), "rows")


def missing_keys(feeds: Mapping[str, DataFrame] | DataFrame) -> DataFrame:
    """Nulls in each required id column, counted on the unfiltered feeds.

    Feeds are scanned for their id columns alone, with one row per task
    shuffled; profiles that are at hand already are reused.
    """
    if not isinstance(feeds, DataFrame):
        return union_all([_missing_in_feed(feed, CONTRACTS[s]) for s, feed in feeds.items()])
    return _profiles(feeds).select(
        "source", F.explode("missing").alias("column_name", "missing"), F.col("read").alias("rows"))


def duplicates(feeds: Mapping[str, DataFrame] | DataFrame) -> DataFrame:
    """Exact copies removed at bronze and business-key repeats left after it."""
    out = _profiles(feeds, with_keys=True)
    return out.select("source",
                      (F.col("accepted_rows") - F.col("accepted")).alias("copies_removed"),
                      (F.col("accepted") - F.col("keys")).alias("key_repeats"))


# --------------------------------------------------------- per-batch checks

def run_audit(feeds: Mapping[str, DataFrame], run_ts: datetime | None = None) -> DataFrame:
    """Run log rows: per source and landed batch, rows read, accepted (copies
    counted), quarantined and lost in this run."""
    parts = [feed_counts(feed, CONTRACTS[s], by=["batch_id"]) for s, feed in feeds.items()]
    return union_all(parts).select(
        "source", "batch_id",
        F.col("read").alias("rows_read"),
        F.col("accepted_rows").alias("rows_accepted"),
        F.col("quarantined").alias("rows_quarantined"),
        F.col("lost").alias("rows_lost"),
        run_time_literal(run_ts).alias("run_ts"),
    )


def quarantine_growth(feeds: Mapping[str, DataFrame], tolerance: float = 0.2) -> DataFrame:
    """Flag a source whose quarantine rate in a batch rose by more than
    ``tolerance`` (relative) over its previous batch with rows."""
    parts = [feed_counts(feed, CONTRACTS[s], by=["batch_id"]) for s, feed in feeds.items()]
    per_batch = union_all(parts).select(
        "source", "batch_id", "read", "quarantined",
        (F.col("quarantined").cast("double") / F.col("read").cast("double")).alias("rate"))
    w = Window.partitionBy("source").orderBy("batch_id")
    with_prior = per_batch.withColumn("prior_rate", F.lag("rate").over(w))
    rise = (F.col("rate") - F.col("prior_rate")) / F.col("prior_rate")
    flagged = F.when(F.col("prior_rate") > 0, rise > F.lit(tolerance)) \
        .when(F.col("prior_rate") == 0, F.col("rate") > 0).otherwise(F.lit(False))
    return with_prior.select("source", "batch_id", "read", "quarantined", "rate", "prior_rate",
                             F.coalesce(flagged, F.lit(False)).alias("flagged"))


def late_arrivals(orders_feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landed order batch: rows, rows landing more than ``late_after_days``
    after their latest event, and the largest delay in days."""
    event = utc_date(F.greatest(
        "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date"))
    delay = F.datediff(batch_date(F.col("batch_id")), event)
    return orders_feed.select("batch_id", delay.alias("_delay")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def manifest_reconcile(landed_files: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Each landed file's declared row count against the rows that arrived."""
    counted = union_all([
        f.groupBy("source_file").agg(F.count(F.lit(1)).alias("counted_rows")) for f in feeds.values()
    ]).groupBy("source_file").agg(F.sum("counted_rows").alias("counted_rows"))
    j = landed_files.join(counted, landed_files["file_name"] == counted["source_file"], "left")
    counted_rows = F.coalesce(F.col("counted_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "file_name", "source", "batch_id", "declared_rows",
        counted_rows.alias("counted_rows"),
        (counted_rows - F.col("declared_rows")).alias("difference"),
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == counted_rows, "match")
        .otherwise("mismatch").alias("status"),
    )


# ----------------------------------------------------------- header checks

def _header_fields(landed_files: DataFrame) -> DataFrame:
    return landed_files.select(
        "file_name", "source",
        F.posexplode(F.split(F.col("header_line"), ",", -1)).alias("_pos", "raw_name"),
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def normalize_headers(landed_files: DataFrame) -> DataFrame:
    """Cleaned column names per landed file and which of them collide."""
    fields = _header_fields(landed_files).withColumn("clean_name", clean_name(F.col("raw_name")))
    w = Window.partitionBy("file_name", "clean_name")
    return fields.select(
        "file_name", "position", "raw_name", "clean_name",
        (F.count(F.lit(1)).over(w) > 1).alias("collides"),
    )


def expected_columns(spark) -> DataFrame:
    """The fixed column list of every source (a six-source constant)."""
    rows = [(c.source, name, pos) for c in CONTRACTS.values()
            for pos, name in enumerate(c.names, start=1)]
    return spark.createDataFrame(rows, "source string, column_name string, expected_position int")


def schema_drift(landed_files: DataFrame) -> DataFrame:
    """Columns missing, extra or moved in each landed header."""
    spark = landed_files.sparkSession
    header = F.regexp_replace(F.regexp_replace(F.col("header_line"), "^\uFEFF", ""), "\r$", "")
    files = landed_files.select("file_name", "source", header.alias("header_line"))
    found = (
        _header_fields(files)
        .select("file_name", "source",
                F.lower(F.translate(F.regexp_replace(
                    "raw_name", f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""), "- ", "__"))
                .alias("column_name"), "position")
        .groupBy("file_name", "source", "column_name").agg(F.min("position").alias("found_position"))
    )
    expected = files.select("file_name", "source").join(expected_columns(spark), "source")
    both = expected.join(found, ["file_name", "source", "column_name"], "full_outer")
    issue = (F.when(F.col("found_position").isNull(), "missing")
             .when(F.col("expected_position").isNull(), "extra")
             .when(F.col("found_position") != F.col("expected_position"), "moved"))
    return both.select("file_name", "source", "column_name", issue.alias("issue"),
                       "expected_position", "found_position").where(F.col("issue").isNotNull())


# ------------------------------------------------------ rule-level checks

def lossless_rules(source: str) -> list[tuple[str, Column]]:
    """Named failure tests of a source, the union of its accept conditions."""
    price_bad = F.col("price").isNull() | (F.col("price") <= 0)
    value_bad = F.col("payment_value").isNull() | (F.col("payment_value") <= 0)
    table = {
        "customers": [("customer_id_null", F.col("customer_id").isNull())],
        "orders": [("order_id_null", F.col("order_id").isNull()),
                   ("customer_id_null", F.col("customer_id").isNull()),
                   ("purchase_time_null", F.col("order_purchase_timestamp").isNull())],
        "order_items": [("order_id_null", F.col("order_id").isNull()),
                        ("product_id_null", F.col("product_id").isNull()),
                        ("seller_id_null", F.col("seller_id").isNull()),
                        ("price_not_positive", price_bad)],
        "payments": [("order_id_null", F.col("order_id").isNull()),
                     ("payment_value_not_positive", value_bad)],
        "products": [("product_id_null", F.col("product_id").isNull())],
        "sellers": [("seller_id_null", F.col("seller_id").isNull())],
    }
    return table[source]


def lossless_split(feed: DataFrame, source: str) -> DataFrame:
    """Every feed row, accepted or rejected with all failed rules listed."""
    c = CONTRACTS[source]
    failed = F.concat_ws(",", *[F.when(test, F.lit(name)) for name, test in lossless_rules(source)])
    rules = F.when(failed != "", failed)
    return feed.select(*c.names, "source_file", rules.alias("failed_rules")).withColumn(
        "accepted", F.col("failed_rules").isNull())


def expectation_metrics(df: DataFrame, table_name: str, expectations: Mapping[str, str]) -> DataFrame:
    """Rows checked and rows failing each named SQL expectation; a row whose
    predicate is unknown counts as failed."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_checked"),
               F.count_if(~holds(F.expr(sql))).alias("failed_rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(name).alias("expectation"),
                "rows_checked", "failed_rows")
        for name, sql in expectations.items()
    ]
    return union_all(parts)


def contract_violations(feeds_as_text: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each source: values failing the declared type or the
    not-null rule of a required id.

    Input columns are read as text, so a value that does not parse as its
    declared type is visible (it would be null in a typed scan).
    """
    parts = []
    for source, feed in feeds_as_text.items():
        c = CONTRACTS[source]
        aggs = []
        for name, ddl in c.columns:
            text = F.col(name).cast("string")
            bad_type = text.isNotNull() & text.try_cast(ddl).isNull() if ddl != "string" else F.lit(False)
            bad_null = text.isNull() if name in c.required else F.lit(False)
            aggs += [F.count_if(bad_type).alias(f"{name}__type"), F.count_if(bad_null).alias(f"{name}__null")]
        counts = feed.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        stack = ", ".join(
            f"'{name}', '{ddl}', {str(name in c.required).lower()}, `{name}__type`, `{name}__null`"
            for name, ddl in c.columns)
        parts.append(counts.selectExpr(
            f"'{source}' AS source",
            f"stack({len(c.columns)}, {stack}) AS (column_name, declared_type, required, type_violations, null_violations)",
            "rows"))
    out = union_all(parts)
    return out.select("source", "column_name", "declared_type", "required", "rows",
                      F.col("type_violations").cast("bigint"), F.col("null_violations").cast("bigint"),
                      (F.col("type_violations") + F.col("null_violations")).cast("bigint").alias("violations"))


# ----------------------------------------------------- referential checks

def orphan_records(orders: DataFrame, items: DataFrame, fact: DataFrame, retailers: DataFrame,
                   distributors: DataFrame, skus: DataFrame) -> DataFrame:
    """Items without orders, orders without items, and sales whose retailer,
    distributor or SKU has no master row (exact id comparison)."""
    o_ids = orders.select("order_id").distinct()
    i_ids = items.select("order_id").distinct()
    parts = [
        i_ids.join(o_ids, "order_id", "left_anti").select(
            F.lit("item_without_order").alias("kind"), F.col("order_id").alias("entity_id")),
        o_ids.join(i_ids, "order_id", "left_anti").select(
            F.lit("order_without_items").alias("kind"), F.col("order_id").alias("entity_id")),
    ]
    masters = (("sale_unknown_retailer", "retailer_id", retailers),
               ("sale_unknown_distributor", "distributor_id", distributors),
               ("sale_unknown_sku", "sku_id", skus))

    def named(kind: str, col: str) -> list[Column]:
        return [F.lit(kind).alias("kind"), F.col(col).alias("entity_id")]

    sold = fact.select(F.inline(F.array(*[F.struct(*named(kind, col)) for kind, col, _ in masters]))).distinct()
    known = union_all([master.select(*named(kind, col)) for kind, col, master in masters])
    parts.append(sold.join(known, ["kind", "entity_id"], "left_anti"))
    return union_all(parts)


def reconcile_revenue(orders: DataFrame, items: DataFrame, fact: DataFrame) -> DataFrame:
    """Accepted item value = fact sales + collapsed lines + orphan lines.

    A surviving line without a price counts 0, so priced lines that it
    collapsed still count.
    """
    money = to_money(F.col("price"))
    order_ids = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    per_sku = (
        items.groupBy("order_id", "product_id").agg(F.sum(money).alias("_items"))
        .join(order_ids, "order_id", "left")
    )
    fact_sku = fact.select(F.col("invoice_id").alias("order_id"), F.col("sku_id").alias("product_id"),
                           "sales_value")
    j = per_sku.join(fact_sku, ["order_id", "product_id"], "left")
    has_order = F.coalesce(F.col("_has_order"), F.lit(False))
    totals = j.agg(
        F.sum("_items").cast(MONEY_TOTAL).alias("items_value"),
        F.sum("sales_value").cast(MONEY_TOTAL).alias("fact_value"),
        F.sum(F.when(has_order, F.col("_items") - F.coalesce("sales_value", F.lit(0)))).cast(MONEY_TOTAL).alias("collapsed_value"),
        F.sum(F.when(~has_order, F.col("_items"))).cast(MONEY_TOTAL).alias("orphan_value"),
    )
    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast(MONEY_TOTAL))

    gap = (z("items_value") - z("fact_value") - z("collapsed_value") - z("orphan_value")).cast(MONEY_TOTAL)
    return totals.select("items_value", "fact_value", "collapsed_value", "orphan_value",
                         gap.alias("gap"), (gap == 0).alias("balanced"))


# --------------------------------------------------------------- the report

def quality_report(profiles: DataFrame, revenue: DataFrame, max_quarantine_rate: float = 0.05,
                   max_missing_rate: float = 0.02) -> DataFrame:
    """One long table of checks for sign-off: source, check, value, threshold,
    passed.

    All per-source checks come from one :func:`feed_profiles` row per source
    (one pass over each feed); the revenue balance comes from
    :func:`reconcile_revenue`.  Thresholds are parameters; balances must be
    exact.
    """
    def check(name, value, threshold, passed):
        return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"),
                        F.lit(threshold).cast("double").alias("threshold"),
                        F.coalesce(passed, F.lit(True)).alias("passed"))

    copies = F.col("accepted_rows") - F.col("accepted")
    balanced = F.col("read") == F.col("accepted") + copies + F.col("quarantined") + F.col("lost")
    total = (F.col("accepted") + F.col("quarantined")).cast("double")
    rate = F.when(total > 0, F.col("quarantined") / total)
    missing = F.transform(
        F.map_entries("missing"),
        lambda e: check_missing(e, F.col("read"), max_missing_rate))
    fixed = F.array(
        check("rows_balanced", balanced, 1.0, balanced),
        check("rows_lost", F.col("lost"), None, F.lit(True)),
        check("quarantine_rate", rate, max_quarantine_rate, rate <= max_quarantine_rate),
        check("copies_removed", copies, None, F.lit(True)),
        check("key_repeats", F.col("accepted") - F.col("keys"), None, F.lit(True)),
    )
    per_source = profiles.select("source", F.explode(F.concat(fixed, missing)).alias("c")).select(
        "source", "c.check", "c.value", "c.threshold", "c.passed")
    money = revenue.select(F.lit("sales").alias("source"), F.lit("revenue_gap").alias("check"),
                           F.col("gap").cast("double").alias("value"), F.lit(0.0).alias("threshold"),
                           F.col("balanced").alias("passed"))
    return per_source.unionByName(money)


def check_missing(entry: Column, rows: Column, max_rate: float) -> Column:
    """Check struct for one (column, missing count) entry of a profile."""
    share = entry["value"] / rows
    return F.struct(F.concat(F.lit("missing_"), entry["key"]).alias("check"), share.cast("double").alias("value"),
                    F.lit(max_rate).cast("double").alias("threshold"),
                    F.coalesce(share <= max_rate, F.lit(True)).alias("passed"))


# ---------------------------------------------------------------- worklists

def quarantine_remediation(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected orders, items and payments, and when a valid version of each landed.

    One row per (source, order_id, line_no) with a rejected row; ``accepted_at``
    is null while the record is open.  Records without an order id, and lines
    without a number, cannot be matched and stay open.
    """
    lines = {"orders": F.lit(None), "order_items": F.col("order_item_id"), "payments": F.col("payment_sequential")}
    rows = union_all([
        feeds[source].select(F.lit(source).alias("source"), "order_id", line.cast("int").alias("line_no"),
                             "landed_at", holds(CONTRACTS[source].accept()).alias("valid"))
        for source, line in lines.items()])
    known = F.col("order_id").isNotNull() & ((F.col("source") == "orders") | F.col("line_no").isNotNull())
    return rows.groupBy("source", "order_id", "line_no").agg(
        F.count_if(~F.col("valid")).alias("rejected_rows"),
        F.max(F.when(~F.col("valid"), F.col("landed_at"))).alias("last_rejected_at"),
        F.min(F.when(F.col("valid") & known, F.col("landed_at"))).alias("accepted_at"),
    ).where("rejected_rows > 0")


# ---------------------------------------------------------------- payments

def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame,
                           tolerance: float = 0.02) -> DataFrame:
    """Per invoice: accepted payments against the value of its unit lines.

    The invoice value counts every accepted unit line (price plus freight,
    each rounded to cents; a missing freight counts as 0, a NaN price leaves
    its line out), not the one-row-per-SKU fact.  ``status`` is ``matched``
    when payments are within ``tolerance`` (relative) of the value,
    ``underpaid`` / ``overpaid`` otherwise, ``unpaid`` without payments, and
    ``payment_without_sale`` for payments of orders with no accepted order
    row and item line.  Inputs are the bronze tables (copies removed).
    """
    line = to_money(F.col("price")) + F.coalesce(to_money(F.col("freight_value")), F.lit(0).cast("decimal(18,2)"))
    first_purchase = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("_p"))
    value = (items.groupBy("order_id").agg(F.sum(line).alias("items_value"), F.count(F.lit(1)).alias("lines"))
             .join(first_purchase, "order_id", "inner"))
    paid = payments.groupBy("order_id").agg(
        F.sum(to_money(F.col("payment_value"))).alias("paid_value"), F.count(F.lit(1)).alias("payments"))
    j = value.join(paid, "order_id", "full_outer")
    diff = F.col("paid_value") - F.col("items_value")
    status = (F.when(F.col("lines").isNull(), "payment_without_sale")
              .when(F.col("paid_value").isNull(), "unpaid")
              .when(F.abs(diff) <= F.abs(F.col("items_value")) * F.lit(tolerance), "matched")
              .when(diff < 0, "underpaid")
              .otherwise("overpaid"))
    return j.select(
        F.col("order_id").alias("invoice_id"),
        utc_date(F.col("_p")).alias("invoice_date"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("items_value").cast(MONEY_TOTAL).alias("items_value"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.col("paid_value").cast(MONEY_TOTAL).alias("paid_value"),
        diff.cast(MONEY_TOTAL).alias("difference"),
        status.alias("status"),
    )
