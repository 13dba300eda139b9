"""Reports built on the gold-layer star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from forecourt.functions.logic import grain_label
from forecourt.functions.measures import sum_columns
from forecourt.operators.star import with_dimension_attributes
from forecourt.schema import DATE, FACT_TABLE, FLAT_COLUMNS, DimensionTables
from forecourt.sources.parquet import overwrite_folder
from forecourt.sources.warehouse import Warehouse

# Indexed by grouping_id() of a cube over dealer and category.
CUBE_GRAINS = {0b00: "dealer_category", 0b01: "dealer", 0b10: "category", 0b11: "total"}


def export_flat(warehouse: Warehouse) -> DataFrame:
    """Overwrite the export folder with denormalized fact rows, for tools that cannot join."""
    denormalized = with_dimension_attributes(
        warehouse.read(FACT_TABLE), warehouse.dimensions(), *FLAT_COLUMNS
    )
    return overwrite_folder(denormalized, warehouse.path("exports", "flat_sales"))


def build_revenue_cube(fact: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Build a cube of row count, revenue and units over dealer and model category."""
    group_cols = ["dealer_id", "model_category"]
    measure_cols = ["fact_rows", "revenue", "units_sold"]
    # Pre-aggregate to the finest grain, because a cube duplicates its input once per grain.
    return (
        with_dimension_attributes(
            fact, dimensions, *group_cols, "revenue", "units_sold"
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("fact_rows"), *sum_columns("revenue", "units_sold"))
        .cube(*group_cols)
        .agg(grain_label(CUBE_GRAINS).alias("grain"), *sum_columns(*measure_cols))
        .select("grain", *group_cols, *measure_cols)
    )


def aggregate_quarterly_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate row count, revenue and units by calendar quarter. Undated rows form a null group."""
    quarter_cols = ["calendar_year", "calendar_quarter"]
    measure_cols = ["revenue", "units_sold"]
    daily_totals = fact.groupBy(DATE.key).agg(
        count("*").alias("fact_rows"), *sum_columns(*measure_cols)
    )
    dated_totals = daily_totals.join(calendar, DATE.key, "left")
    return dated_totals.groupBy(*quarter_cols).agg(
        *sum_columns("fact_rows", *measure_cols)
    )


def get_top_models_per_dealer(
    fact: DataFrame, dimensions: DimensionTables, top_n: int = 3
) -> DataFrame:
    """Return each dealer's top models by revenue, breaking ties by ascending model id."""
    group_cols = ["dealer_id", "model_id"]
    rank_window = Window.partitionBy("dealer_id").orderBy(desc("revenue"), "model_id")
    return (
        with_dimension_attributes(
            fact, dimensions, *group_cols, "revenue", "units_sold"
        )
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(*sum_columns("revenue", "units_sold"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("dealer_id", "place", "model_id", "revenue", "units_sold")
    )
