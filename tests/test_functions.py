from datetime import date

import pytest
from pyspark.sql import functions as F

from saleslake.functions.money import to_money
from saleslake.functions.names import clean_column_name, clean_name, name_collisions, normalize_columns
from saleslake.functions.periods import batch_date, period_start
from saleslake.functions.text import standard_lower, standard_upper


def test_clean_column_name():
    assert clean_column_name(" unit-price ") == "unit_price"
    assert clean_column_name("Ship Date") == "Ship_Date"
    assert name_collisions(["a-b", "a b", "c"]) == {"a_b": [1, 2]}


def test_normalize_columns_keeps_case_and_order(spark):
    df = spark.createDataFrame([(1, 2)], "`Ship Date` int, ` unit-price ` int")
    assert normalize_columns(df).columns == ["Ship_Date", "unit_price"]


def test_clean_name_strips_unicode_space_but_not_bom(spark):
    df = spark.createDataFrame([(" order-id \r",), ("﻿id",)], "s string")
    got = [r[0] for r in df.select(clean_name(F.col("s"))).collect()]
    assert got == ["order_id", "﻿id"]


def test_money_rounding(spark):
    df = spark.createDataFrame([(1.005,), (0.004,), (float("nan"),), (None,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(to_money(F.col("x"))).collect()]
    assert [str(v) if v is not None else None for v in got] == ["1.01", "0.00", None, None, "-1.01"]


@pytest.mark.parametrize("value", [1e16, float("inf")])
def test_money_overflow_fails(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    with pytest.raises(Exception):
        df.select(to_money(F.col("x"))).collect()


def test_standardise_trims_spaces_only(spark):
    df = spark.createDataFrame([(" North Bay\t ",), (" x ",), (" straße ",)], "s string")
    got = [tuple(r) for r in df.select(standard_lower(F.col("s")), standard_upper(F.col("s"))).collect()]
    assert got == [("north bay\t", "NORTH BAY\t"), (" x", " X"), ("straße", "STRASSE")]


def test_periods(spark):
    df = spark.createDataFrame([(date(2024, 2, 29),)], "d date")
    r = df.select(*[period_start(F.col("d"), g).alias(g) for g in ("day", "week", "month", "quarter", "year")],
                  batch_date(F.lit("batch_20240205")).alias("b")).collect()[0]
    assert (r["day"], r["week"], r["month"], r["quarter"], r["year"], r["b"]) == (
        date(2024, 2, 29), date(2024, 2, 26), date(2024, 2, 1), date(2024, 1, 1), date(2024, 1, 1), date(2024, 2, 5))
