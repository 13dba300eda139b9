"""Dry runs that preview a load's effect on the star schema without writing anything."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    when,
)

from forecourt.functions.logic import any_null
from forecourt.functions.measures import or_zero, total
from forecourt.operators.skew import lookup_join, lookup_join_all
from forecourt.operators.star import (
    union_across_dimensions,
    attribute_column,
    with_dimension_keys,
)
from forecourt.plans.dimensions import members
from forecourt.schema import FACT_KEYS, Dimension, DimensionTables


def preview_member_changes(silver: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Join incoming members to stored rows by id and label them 'new', 'changed' or 'unchanged'."""

    def join_stored_members(dimension: Dimension) -> DataFrame:
        member_id = col(dimension.id).alias("member_id")
        stored = dimensions[dimension].select(
            member_id,
            col(dimension.key).alias("stored_key"),
            attribute_column(dimension).alias("stored_name"),
        )
        incoming = members(silver, dimension)
        return lookup_join(
            incoming, stored, ["member_id"], skewed_like=silver.select(member_id)
        )

    status = (
        when(isnull("stored_key"), "new")
        .when(equal_null("member_name", "stored_name"), "unchanged")
        .otherwise("changed")
    )
    return union_across_dimensions(join_stored_members, dimensions).withColumn(
        "status", status
    )


def preview_fact_merge(
    sales: DataFrame, dimensions: DimensionTables, fact: DataFrame
) -> DataFrame:
    """Return the merge action and revenue change for each incoming key combination.

    Both sides are aggregated by key before the join, so a hot key contributes only one row.
    """

    def all_stored_equal(measure: str) -> Column:
        return equal_null(measure, f"stored_{measure}") & col(f"one_{measure}")

    def summarize_measure(measure: str) -> list[Column]:
        non_null_count = count(measure)
        is_constant = (non_null_count == 0) | (
            (non_null_count == count("*")) & (F.min(measure) == F.max(measure))
        )
        return [
            F.max(measure).alias(f"stored_{measure}"),
            is_constant.alias(f"one_{measure}"),
        ]

    incoming = (
        with_dimension_keys(sales, dimensions)
        .groupBy(*FACT_KEYS)
        .agg(
            count("*").alias("offers"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
    )
    stored = fact.groupBy(*FACT_KEYS).agg(
        count("*").alias("stored_rows"),
        total("revenue").alias("stored_total"),
        *summarize_measure("revenue"),
        *summarize_measure("units_sold"),
    )
    action_expr = (
        when(isnull("stored_rows"), "insert")
        .when(col("offers") > 1, "ambiguous")
        .when(all_stored_equal("revenue") & all_stored_equal("units_sold"), "unchanged")
        .otherwise("update")
    )
    revenue = or_zero("revenue")
    merge_action = col("merge_action")
    revenue_change = (
        when(merge_action == "insert", revenue)
        .when(
            merge_action == "update", revenue * col("stored_rows") - col("stored_total")
        )
        .otherwise(0)
    )
    return (
        incoming.join(stored, FACT_KEYS, "left")
        .withColumn("merge_action", action_expr)
        .withColumns(
            {"revenue_change": revenue_change, "stored_rows": or_zero("stored_rows")}
        )
        .select(*FACT_KEYS, "offers", "stored_rows", "merge_action", "revenue_change")
    )


def compute_fanout_by_year(sales: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Compute how much duplicate dimension ids would inflate a load's rows and revenue per year.

    The join fan-out is counted without materializing the extra rows.
    """
    count_cols = [f"{dimension.name}_rows" for dimension in dimensions]
    rows_per_id = {
        dimension.id: dimension_df.groupBy(dimension.id).agg(
            count("*").alias(count_col)
        )
        for (dimension, dimension_df), count_col in zip(dimensions.items(), count_cols)
    }
    with_counts = lookup_join_all(sales, rows_per_id)
    multiplier = math.prod(coalesce(count_col, lit(1)) for count_col in count_cols)
    return with_counts.groupBy("sale_year").agg(
        count("*").alias("sale_rows"),
        F.sum(multiplier).alias("fact_rows"),
        count_if(multiplier > 1).alias("multiplied_sales"),
        count_if(any_null(count_cols)).alias("unmatched_sales"),
        total("revenue").alias("source_revenue"),
        total(col("revenue") * multiplier).alias("fact_revenue"),
    )
