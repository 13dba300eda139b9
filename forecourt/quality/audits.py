"""Referential integrity and source reconciliation audits for a loaded star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from forecourt.functions.logic import any_of
from forecourt.functions.measures import sum_columns
from forecourt.operators.stacking import placeholder_rows, union_by_name
from forecourt.operators.star import (
    union_across_dimensions,
    union_member_keys,
    with_dimension_attributes,
)
from forecourt.schema import DimensionTables

INTEGRITY_COUNTS = [
    "fact_rows",
    "null_key_facts",
    "dangling_facts",
    "member_rows",
    "null_id_members",
    "repeated_ids",
    "unused_members",
]


def check_key_integrity(fact: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Count null or orphaned fact keys, null or duplicate ids, and unused members per dimension."""
    members = union_member_keys(dimensions).toDF("dimension", "key", "id")
    fact_counts = union_across_dimensions(
        lambda dim: fact.groupBy(dim.key).count().toDF("key", "fact_rows"), dimensions
    )
    fact_rows = col("fact_rows")
    is_member = isnotnull("member_rows")
    key_stats = fact_counts.join(
        members.withColumn("member_rows", lit(1)), ["dimension", "key"], "full"
    )
    key_stats = key_stats.select(
        "dimension",
        "fact_rows",
        when(isnull("key"), fact_rows).alias("null_key_facts"),
        when(isnotnull("key") & ~is_member, fact_rows).alias("dangling_facts"),
        "member_rows",
        when(is_member & isnull("id"), 1).alias("null_id_members"),
        when(fact_rows.isNull(), 1).alias("unused_members"),
    )
    duplicate_ids = (
        members.dropna(subset="id")
        .groupBy("dimension", "id")
        .count()
        .filter("count > 1")
        .select("dimension", lit(1).alias("repeated_ids"))
    )
    placeholders = placeholder_rows(
        fact.sparkSession, "dimension", (dim.name for dim in dimensions)
    )
    findings = union_by_name(placeholders, key_stats, duplicate_ids)
    return findings.groupBy("dimension").agg(*sum_columns(*INTEGRITY_COUNTS))


def reconcile(
    sales: DataFrame, fact: DataFrame, dimensions: DimensionTables
) -> DataFrame:
    """Return source-to-gold mismatches in row count, revenue or units by dealer and date id."""
    group_cols = ["dealer_id", "date_id"]
    metrics = ["rows", "revenue", "units"]

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        selected = df.select(*group_cols, lit(1), "revenue", "units_sold")
        return selected.toDF(*group_cols, *(f"{prefix}_{metric}" for metric in metrics))

    gold = with_dimension_attributes(
        fact, dimensions, *group_cols, "revenue", "units_sold"
    )
    status = (
        when(col("gold_rows") == 0, "source_only")
        .when(col("source_rows") == 0, "gold_only")
        .otherwise("different")
    )
    # A union and groupBy needs one shuffle where a join needs two, and also matches null ids.
    return (
        union_by_name(select_metrics(sales, "source"), select_metrics(gold, "gold"))
        .groupBy(*group_cols)
        .agg(
            *sum_columns(
                *(
                    f"{prefix}_{metric}"
                    for metric in metrics
                    for prefix in ("source", "gold")
                )
            )
        )
        .filter(
            any_of(
                col(f"source_{metric}") != col(f"gold_{metric}") for metric in metrics
            )
        )
        .withColumn("status", status)
    )
