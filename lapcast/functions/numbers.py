"""Helpers for missing values and rounding."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN with null. Both mean missing, but Spark's aggregates only skip null."""
    return df.withColumns({name: F.expr(f"nanvl({name}, NULL)") for name in columns})


def null_to_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded half to even to two decimal places, or null if the denominator is zero.

    ``round`` and ``bround`` operate on the decimal representation of a double and resolve some ties differently.
    """
    return F.rint(F.try_divide(numerator, denominator) * 100) / 100


def round_to_significant_digits(column: str, digits: int) -> Column:
    """Round a non-negative double to ``digits`` significant digits, regardless of its magnitude."""
    unit = f"pow(10, floor(log10({column})) - {digits - 1})"
    return F.expr(
        f"IF({column} BETWEEN 1e-290 AND 1e290, rint({column} / {unit}) * {unit}, {column})"
    )
