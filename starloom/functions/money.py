"""Decimal arithmetic for monetary amounts, so that totals do not depend on summation order."""

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from starloom.functions.names import quoted

MONEY = "decimal(28,2)"

# Multiplier that applies the standard 10% discount to the list price.
DISCOUNT_FACTOR = Decimal("0.9")


def cents(amount: Column) -> Column:
    """Round an amount half up to cents, based on its decimal string representation."""
    return amount.cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of decimal amounts, or 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def discounted_price(price: Column) -> Column:
    """Apply the standard discount and round to cents, with ties rounded away from zero.

    Uses decimal arithmetic because binary floating point rounds half-cent ties inconsistently.
    Prices that overflow the decimal type are left unrounded, as they have no cent precision anyway.
    """
    decimal_price = F.round(price.try_cast("decimal(36,20)") * lit(DISCOUNT_FACTOR), 2)
    return coalesce(decimal_price.cast("double"), price * float(DISCOUNT_FACTOR))


def register_discount_function(
    spark: SparkSession, name: str = "apply_discount"
) -> None:
    """Create or replace a temporary SQL UDF that applies the discount without rounding.

    The optimizer inlines SQL UDFs, so a call costs no more than the multiplication.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(price DOUBLE) "
        f"RETURNS DOUBLE RETURN price * {DISCOUNT_FACTOR}"
    )
