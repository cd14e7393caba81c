"""Column expressions for validating and scaling prices and other amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_or_null_sql(col_name))


def finite_or_null_sql(col_name: str) -> str:
    """Return ``finite_or_null`` as a SQL string, for expressions that are repeated over many columns."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"if(abs(double({col_name})) < double('infinity'), {col_name}, null)"


def positive_or_null(col_name: str) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    return F.expr(
        f"if({col_name} > 0 and {col_name} < double('infinity'), {col_name}, null)"
    )


def scaled_price(price: Column) -> Column:
    """Convert a price per 100 of face value to the fraction used in deliveries: 99.12345678 becomes 0.99123457.

    Uses exact decimal arithmetic, rounding half away from zero to 8 places before and after the division.
    Returns null for NaN and for prices with more than seven integer digits.
    """
    fraction = price.cast("decimal(16,8)") * F.expr("0.01BD")
    return F.when(F.abs(price) < 1e7, fraction.cast("decimal(15,8)"))


def is_bad_price(price: Column) -> Column:
    """Check whether a scaled price is null or zero. Negative prices are valid."""
    return price.isNull() | (price == 0)
