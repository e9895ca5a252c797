"""Queries without a fixed row-by-row result: checked against exact values."""

from pyspark.sql import functions as F

from saleslake import queries as Q


def test_approx_distinct_within_five_percent(spark, odd_dir):
    approx = {r["period_start"]: r for r in Q.approx_kpi_distinct(spark, odd_dir).collect()}
    exact = {r["period_start"]: r for r in Q.kpi_monthly_summary(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for month, e in exact.items():
        for col in ("invoices", "retailers", "distributors", "skus"):
            assert abs(approx[month][col] - e[col]) <= 0.05 * e[col], (month, col)


def test_contract_violations_counts_required_nulls(spark, odd_dir):
    cv = Q.contract_violations(spark, odd_dir)
    missing = {(r["source"], r["column_name"]): r["missing"] for r in Q.dq_missing_keys(spark, odd_dir).collect()}
    for r in cv.where("required").collect():
        assert r["null_violations"] == missing[(r["source"], r["column_name"])]
    assert cv.where(F.col("type_violations") != 0).count() == 0


def test_contract_violations_sees_unparsable_text(spark):
    from saleslake.operators.quality import contract_violations

    # Made-up rows: a zip code that is not a number and a missing id.
    df = spark.createDataFrame([("s1", "12000", "x", "y"), (None, "abc", "x", "y")],
                               "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    got = {r["column_name"]: (r["type_violations"], r["null_violations"])
           for r in contract_violations({"sellers": df}).collect()}
    assert got["seller_zip_code_prefix"] == (1, 0) and got["seller_id"] == (0, 1)


def test_quality_report_passes_balances(spark, sf_small):
    rep = Q.quality_report(spark, sf_small)
    assert rep.columns == ["source", "check", "value", "threshold", "passed"]
    balances = rep.where(F.col("check").isin("rows_balanced", "revenue_gap")).collect()
    assert balances and all(r["passed"] for r in balances)


def test_contract_violations_on_landed_csv_text(spark, scratch):
    import os

    from saleslake.operators.quality import contract_violations
    from saleslake.sources.feeds import scan_csv_as_text

    folder = os.path.join(scratch, "csv_text", "order_items")
    os.makedirs(folder, exist_ok=True)
    # Made-up lines: a price that is not a number, a bad date and a missing id.
    with open(os.path.join(folder, "order_items_raw.000.csv"), "w") as fh:
        fh.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
                 "o1,1,p1,s1,2024-01-05 10:00:00,12.50,1.00\n"
                 "o2,one,p1,s1,not-a-date,abc,1.00\n"
                 ",2,p2,,2024-01-06 10:00:00,3.00,\n")
    got = {r["column_name"]: (r["type_violations"], r["null_violations"])
           for r in contract_violations({"order_items": scan_csv_as_text(spark, folder, "order_items")}).collect()}
    assert got["price"] == (1, 0)
    assert got["order_item_id"] == (1, 0)
    assert got["shipping_limit_date"] == (1, 0)
    assert got["order_id"] == (0, 1) and got["seller_id"] == (0, 1)
    assert got["freight_value"] == (0, 0)
