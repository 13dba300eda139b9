"""Streaming queries that maintain running aggregates in gold tables. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.measures import sum_columns
from forecourt.operators.merge import replace_by_key
from forecourt.operators.star import deduplicate_dimensions, with_dimension_keys
from forecourt.reports.branches import sum_units_per_year
from forecourt.schema import SALE_IDS, DimensionTables
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import create_foreach_batch_writer, start

UNITS_TABLE = "units_by_branch_year"
MISSES_TABLE = "daily_lookup_misses"


def track_units(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain units sold per branch name and year, upserting the totals that change."""

    def upsert_totals(updates_df: DataFrame) -> None:
        existing_df = warehouse.read_or_empty(UNITS_TABLE, updates_df.schema)
        merge_keys = ["branch_name", "sale_year"]
        warehouse.publish(
            UNITS_TABLE,
            replace_by_key(existing_df, updates_df, merge_keys, null_safe=True),
        )

    return start(
        create_foreach_batch_writer(
            sum_units_per_year(sales), warehouse, upsert_totals
        ),
        warehouse,
        UNITS_TABLE,
        every,
    )


def track_lookup_misses(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the number of lookup misses for each dimension, per landing date.

    A stream-static join cannot be salted or re-planned, so each micro-batch uses a batch join and
    its counts are added to the table. The `through_batch` column prevents double counting on replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_lookup_misses(batch_df, warehouse.dimensions())
        metric_columns = counts_df.drop("landed_date").columns
        counts_df = counts_df.withColumn("through_batch", lit(batch_id).cast("bigint"))
        existing_df = warehouse.read_or_empty(MISSES_TABLE, counts_df.schema)
        if existing_df.filter(col("through_batch") >= batch_id).isEmpty():
            by_date = existing_df.unionByName(counts_df).groupBy("landed_date")
            max_batch_id = F.max("through_batch").alias("through_batch")
            warehouse.publish(
                MISSES_TABLE, by_date.agg(*sum_columns(*metric_columns), max_batch_id)
            )
            warehouse.discard_superseded()

    incoming_sales = sales.select("landed_at", "revenue", *SALE_IDS)
    return start(
        incoming_sales.writeStream.foreachBatch(process_batch),
        warehouse,
        MISSES_TABLE,
        every,
    )


def count_lookup_misses(sales: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Return the sales count, revenue and lookup misses (null or unknown ids) per landing date."""
    return (
        with_dimension_keys(sales, deduplicate_dimensions(dimensions))
        .groupBy(col("landed_at").cast("date").alias("landed_date"))
        .agg(
            count("*").alias("sale_rows"),
            *sum_columns("revenue"),
            *(
                count_if(isnull(dim.key)).alias(f"{dim.name}_misses")
                for dim in dimensions
            ),
        )
    )
