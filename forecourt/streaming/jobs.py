"""Streaming job entry points that run against a data directory.

Each job streams all available files of its input table, then returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.dimensions import with_stored_key
from forecourt.plans.status import get_facts_with_business_ids
from forecourt.schema import DEALER, DIMENSION_TABLES, GOLD_TABLES
from forecourt.sources.data_folder import DELIVERIES, LANDING, DataFolder
from forecourt.streaming import ingest, monitors, upserts
from forecourt.streaming.runner import await_all, read_batches


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed CSV exports into bronze and return a per-file ingestion summary."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    ingest.ingest_landing(data.stream(LANDING), warehouse).awaitTermination()
    return ingest.summarize_ingested_files(warehouse)


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incremental sales to the silver layer, one output row per input row."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    ingest.append_silver(data.stream(DELIVERIES), warehouse).awaitTermination()
    return spark.read.parquet(warehouse.path(ingest.STREAMED_SILVER))


def stream_drop_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incremental sales and append them to the bronze layer."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    ingest.drop_resent(data.stream(DELIVERIES), warehouse).awaitTermination()
    return read_batches(spark, warehouse.path(ingest.DEDUPLICATED_SALES))


def stream_dim_dealer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dealer dimension from incremental sales, keeping the most recently landed name."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse(DEALER.table)
    upserts.upsert_dimension(
        data.stream(DELIVERIES), warehouse, DEALER
    ).awaitTermination()
    return with_stored_key(warehouse.read(DEALER.table), data.dimension(DEALER), DEALER)


def stream_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incremental sales into the full star schema, keeping each sale's latest version."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse(*GOLD_TABLES)
    await_all(upserts.upsert_mart(data.stream(DELIVERIES), warehouse))
    return get_facts_with_business_ids(warehouse)


def stream_units_by_branch_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incremental sales into running unit totals per branch name and year."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse()
    monitors.track_units(data.stream(DELIVERIES), warehouse).awaitTermination()
    return warehouse.read(monitors.UNITS_TABLE)


def stream_daily_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up incremental sales in the stored dimensions and count lookup misses per day."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse(*DIMENSION_TABLES)
    monitors.track_lookup_misses(data.stream(DELIVERIES), warehouse).awaitTermination()
    return warehouse.read(monitors.MISSES_TABLE).drop("through_batch")
