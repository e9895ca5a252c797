"""Header normalisation and schema drift on made-up landed-file headers."""

from datetime import datetime

from saleslake.__main__ import main
from saleslake.operators import quality as Q

HEADER_ROWS = [
    # (file, source, header line as sent)
    ("f_clean", "products", "product_id,product_category_name"),
    ("f_bom_cr", "products", "﻿product_id,product_category_name\r"),
    ("f_swapped", "sellers", "seller_id,seller_city,seller_zip_code_prefix,seller_state"),
    ("f_missing", "products", "product_id"),
    ("f_extra", "products", "product_id,product_category_name,currency_code"),
    ("f_padded", "sellers", " Seller-ID ,seller zip code prefix,seller_city,SELLER_STATE"),
    ("f_collide", "products", "a-b,a b"),
]


def _landed(spark):
    rows = [(f, s, "batch_20240101", datetime(2024, 1, 1, 2), h, 1) for f, s, h in HEADER_ROWS]
    return spark.createDataFrame(
        rows, "file_name string, source string, batch_id string, landed_at timestamp, header_line string, "
              "declared_rows bigint")


def test_normalize_headers(spark):
    got = {(r["file_name"], r["position"]): (r["raw_name"], r["clean_name"], r["collides"])
           for r in Q.normalize_headers(_landed(spark)).collect()}
    assert got[("f_padded", 1)] == (" Seller-ID ", "Seller_ID", False)
    assert got[("f_padded", 2)][1] == "seller_zip_code_prefix"
    assert got[("f_bom_cr", 1)][1] == "﻿product_id"
    assert got[("f_bom_cr", 2)][1] == "product_category_name"
    assert got[("f_collide", 1)] == ("a-b", "a_b", True) and got[("f_collide", 2)][2] is True


def test_schema_drift(spark):
    got = {(r["file_name"], r["column_name"]): (r["issue"], r["expected_position"], r["found_position"])
           for r in Q.schema_drift(_landed(spark)).collect()}
    files = {f for f, _ in got}
    assert "f_clean" not in files and "f_bom_cr" not in files and "f_padded" not in files
    assert got[("f_swapped", "seller_city")] == ("moved", 3, 2)
    assert got[("f_swapped", "seller_zip_code_prefix")] == ("moved", 2, 3)
    assert got[("f_missing", "product_category_name")] == ("missing", 2, None)
    assert got[("f_extra", "currency_code")] == ("extra", None, 3)


def test_command_line_lists_queries(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "kpi_monthly_summary" in names and "refresh_end_to_end" in names
