"""Money amounts: doubles in the feeds, cents-exact decimals from silver on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def to_money(col: Column) -> Column:
    """Round a double to cents, half up, as DECIMAL(18,2).

    Spark converts a double through its shortest decimal form, so 1.005
    becomes 1.01.  NaN has no amount and gives null.  A value too large for
    DECIMAL(18,2), including an infinity, fails the query instead of wrapping
    or turning silently into null.
    """
    as_money = col.cast(MONEY_TYPE)
    return (
        F.when(col.isNull() | F.isnan(col), F.lit(None).cast(MONEY_TYPE))
        .when(as_money.isNull(), F.raise_error(F.concat(
            F.lit("money value out of range for DECIMAL(18,2): "), col.cast("string"))).cast(MONEY_TYPE))
        .otherwise(as_money)
    )
