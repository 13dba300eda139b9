"""Expressions and aggregates for revenue, units and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)


def rev_per_unit() -> Column:
    """Return the unit price, or null for zero units so that one bad row cannot fail a load."""
    return try_divide("revenue", "units_sold")


def is_priced() -> Column:
    """Check for positive revenue and units, excluding returns, giveaways and incomplete rows."""
    return (col("revenue") > 0) & (col("units_sold") > 0)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value))


def sum_columns(*column_names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def most_frequent(value: str, count_col: str = "count") -> tuple[Column, Column]:
    """Return aggregates for the non-null value with the highest count, and for that count.

    Ties are broken by the smallest value.
    """
    sort_key = struct((-col(count_col)).alias("rarity"), col(value))
    top_entry = F.min(when(isnotnull(value), sort_key))
    return top_entry[value], -top_entry["rarity"]
