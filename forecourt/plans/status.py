"""Warehouse summaries for verifying a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, create_map, explode, isnull, lit

from forecourt.functions.logic import any_null
from forecourt.functions.measures import total
from forecourt.operators.keys import next_key
from forecourt.operators.stacking import union_by_name
from forecourt.operators.star import (
    union_across_dimensions,
    attribute_column,
    with_dimension_attributes,
)
from forecourt.plans.dimensions import with_stored_key
from forecourt.plans.set_aside import AMBIGUOUS, COUNTS
from forecourt.schema import (
    DIMENSIONS,
    FACT_KEYS,
    FACT_TABLE,
    GOLD_TABLES,
    MEASURES,
    SALE_IDS,
    DimensionTables,
)
from forecourt.sources.warehouse import Warehouse


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each gold table's row count, null id or key count, and next key or total revenue."""
    summary = warehouse.read(FACT_TABLE).agg(
        lit(FACT_TABLE).alias("table_name"),
        count("*").alias("row_count"),
        count_if(any_null(FACT_KEYS)).alias("null_rows"),
        total("revenue").alias("revenue"),
    )
    for dimension, dimension_df in warehouse.dimensions().items():
        dimension_stats = dimension_df.agg(
            lit(dimension.table).alias("table_name"),
            count("*").alias("row_count"),
            count_if(isnull(dimension.id)).alias("null_rows"),
            next_key(dimension.key).alias("next_key"),
        )
        summary = summary.unionByName(dimension_stats, allowMissingColumns=True)
    return summary


def get_facts_with_business_ids(warehouse: Warehouse) -> DataFrame:
    """Return facts with business ids instead of surrogate keys, for comparing star schemas."""
    return with_dimension_attributes(
        warehouse.read(FACT_TABLE), warehouse.dimensions(), *SALE_IDS, *MEASURES
    )


def summarize_side_outputs(warehouse: Warehouse) -> DataFrame:
    """Count side output rows by gold table, kind and load id. Not every kind has a load id."""
    schema = "table_name string, kind string, load_id string"
    side_outputs = [
        warehouse.side_output(table, kind).withColumns(
            {"table_name": lit(table), "kind": lit(kind)}
        )
        for table in GOLD_TABLES
        for kind in warehouse.version(table).side_outputs.keys() - {COUNTS}
    ]
    empty_df = warehouse.spark.createDataFrame([], schema).limit(0)
    return (
        union_by_name(empty_df, *side_outputs)
        .groupBy(*empty_df.columns)
        .agg(count("*").alias("row_count"))
    )


def get_ambiguous_facts(warehouse: Warehouse) -> DataFrame:
    """Return the keys and ids of facts that merges skipped because multiple source rows matched.

    The min and max of each measure distinguish exact duplicates from conflicting values.
    """
    ambiguous_rows = warehouse.side_output(FACT_TABLE, AMBIGUOUS)
    enriched = with_dimension_attributes(
        ambiguous_rows, warehouse.dimensions(), *FACT_KEYS, *SALE_IDS, *MEASURES
    )
    return enriched.groupBy(*FACT_KEYS, *SALE_IDS).agg(
        count("*").alias("offers"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.min("units_sold").alias("min_units_sold"),
        F.max("units_sold").alias("max_units_sold"),
    )


def summarize_members(
    warehouse: Warehouse, previous_dimensions: DimensionTables
) -> DataFrame:
    """Return the fact count and revenue of each dimension member, for verifying a load.

    `stored_key` is the member's key in `previous_dimensions`, or null if it was added since.
    """
    keys_by_dimension = create_map(
        *(col for dim in DIMENSIONS for col in (lit(dim.name), F.col(dim.key)))
    )
    fact_totals = (
        warehouse.read(FACT_TABLE)
        .select(explode(keys_by_dimension).alias("dimension", "member_key"), "revenue")
        .groupBy("dimension", "member_key")
        .agg(count("*").alias("fact_rows"), F.sum("revenue").alias("revenue"))
    )
    members = union_across_dimensions(
        lambda dim: with_stored_key(
            warehouse.read(dim.table), previous_dimensions[dim], dim
        ).select(
            F.col(dim.id).alias("member_id"),
            attribute_column(dim).alias("member_name"),
            "stored_key",
            F.col(dim.key).alias("member_key"),
        )
    )
    joined = members.join(fact_totals, ["dimension", "member_key"], "left")
    return joined.drop("member_key").fillna(0, ["fact_rows", "revenue"])
