"""Lookups between business ids and surrogate keys across the dimensions of a star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt.operators.skew import lookup_join_all
from forecourt.operators.stacking import union_by_name
from forecourt.schema import DIMENSIONS, Dimension, DimensionTables


def with_dimension_keys(
    sales: DataFrame, dimensions: DimensionTables, how: str = "left"
) -> DataFrame:
    """Look up surrogate keys by business id, returning one row per combination of matches."""
    lookups = {
        dimension.id: table.select(dimension.id, dimension.key)
        for dimension, table in dimensions.items()
    }
    return lookup_join_all(sales, lookups, how, fans_out=True)


def with_dimension_attributes(
    facts: DataFrame, dimensions: DimensionTables, *columns: str
) -> DataFrame:
    """Join facts to their dimensions and select `columns`. Null and orphaned keys yield nulls."""
    lookups = {
        dimension.key: table.select(dimension.key, *requested_cols)
        for dimension, table in dimensions.items()
        if (
            requested_cols := [
                name for name in dimension.member_columns if name in columns
            ]
        )
    }
    return lookup_join_all(facts, lookups).select(*columns)


def deduplicate_dimensions(dimensions: DimensionTables) -> DimensionTables:
    """Keep the smallest surrogate key per business id so that lookups cannot fan out."""
    return {
        dimension: table.groupBy(dimension.id).agg(
            F.min(dimension.key).alias(dimension.key)
        )
        for dimension, table in dimensions.items()
    }


def union_across_dimensions(
    build_df: Callable[[Dimension], DataFrame],
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Build a DataFrame per dimension and union them with a leading `dimension` column."""
    dfs = [
        build_df(dimension).select(lit(dimension.name).alias("dimension"), "*")
        for dimension in dimensions
    ]
    return union_by_name(*dfs)


def union_member_keys(dimensions: DimensionTables) -> DataFrame:
    """Union the rows of all dimensions as `dimension`, `member_key` and `member_id`."""
    return union_across_dimensions(
        lambda dimension: dimensions[dimension]
        .select(dimension.key, dimension.id)
        .toDF("member_key", "member_id"),
        dimensions,
    )


def attribute_column(dimension: Dimension) -> Column:
    """Return the dimension's attribute column, or a null string column if it has none."""
    return col(dimension.attribute) if dimension.attribute else lit(None).cast("string")
