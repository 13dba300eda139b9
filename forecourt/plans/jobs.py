"""Predefined ETL jobs that run against a data folder.

Each job runs in a new warehouse in the shared folder, leaves its inputs unmodified, and returns
its output read back from storage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.star import union_member_keys, with_dimension_attributes
from forecourt.plans import (
    bronze,
    cancellations,
    date_calendar,
    dimensions,
    facts,
    mart,
    repairs,
    set_aside,
    silver,
    status,
    steps,
)
from forecourt.plans.options import DEFAULT_OPTIONS, LoadOptions
from forecourt.schema import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_TABLE,
    FLAT_COLUMNS,
    GOLD_TABLES,
    MODEL,
    Dimension,
)
from forecourt.session import run_in_parallel
from forecourt.sources.data_folder import BRONZE, DELIVERIES, DataFolder
from forecourt.sources.parquet import query_path, read_bronze
from forecourt.sources.warehouse import Warehouse


def landing_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV exports into bronze, quarantining malformed lines."""
    data_folder = DataFolder(spark, data_dir)
    return query_path(
        spark,
        bronze.ingest_files(
            data_folder.landing_files(), data_folder.warehouse()
        ).bronze,
    )


def landing_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their file name, line number and rejection reason."""
    data_folder = DataFolder(spark, data_dir)
    return bronze.quarantine_rejects(
        data_folder.landing_files(), data_folder.warehouse()
    )


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver folder from bronze, adding the model category and unit price."""
    data_folder = DataFolder(spark, data_dir)
    return silver.load_silver(
        read_bronze(spark, data_folder.path(BRONZE)), data_folder.warehouse()
    )


def model_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with the make code extracted from the model id."""
    return silver.with_model_prefix(DataFolder(spark, data_dir).bronze())


def year_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with the model category added and the year cast to a string."""
    categorised = silver.with_model_category(DataFolder(spark, data_dir).bronze())
    return silver.with_year_as_string(categorised)


def dim_branch_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the branch dimension from the full extract."""
    return _build_dimension(DataFolder(spark, data_dir), BRANCH)


def dim_dealer_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dealer dimension from the full extract."""
    return _build_dimension(DataFolder(spark, data_dir), DEALER)


def dim_model_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the model dimension from the full extract."""
    return _build_dimension(DataFolder(spark, data_dir), MODEL)


def dim_date_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the date dimension from the full extract."""
    return _build_dimension(DataFolder(spark, data_dir), DATE)


def dim_branch_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales into the existing branch dimension."""
    return _merge_dimension(DataFolder(spark, data_dir), BRANCH)


def dim_dealer_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales into the existing dealer dimension."""
    return _merge_dimension(DataFolder(spark, data_dir), DEALER)


def dim_model_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales into the existing model dimension."""
    return _merge_dimension(DataFolder(spark, data_dir), MODEL)


def dim_date_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales into the existing date dimension."""
    return _merge_dimension(DataFolder(spark, data_dir), DATE)


def dim_branch_null_safe_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the branch dimension with null-safe id matching, so reruns insert no rows."""
    return _merge_dimension(
        DataFolder(spark, data_dir), BRANCH, LoadOptions(null_safe=True)
    )


def dense_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys from 1 in sort order per dimension."""
    return dimensions.assign_surrogate_keys(
        silver.to_silver(DataFolder(spark, data_dir).bronze())
    )


def date_calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each existing date key to the most frequent calendar date among its raw sales."""
    data_folder = DataFolder(spark, data_dir)
    return date_calendar.build_calendar(
        data_folder.all_sales(), data_folder.warehouse(DATE.table)
    )


def fact_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table from the full extract, looking up keys in the existing dimensions."""
    data_folder = DataFolder(spark, data_dir)
    return facts.load_fact(
        silver.to_silver(data_folder.bronze()), data_folder.warehouse(*DIMENSION_TABLES)
    )


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales into the existing fact table on its four dimension keys."""
    data_folder = DataFolder(spark, data_dir)
    return facts.load_fact(
        silver.to_silver(data_folder.deliveries()), data_folder.warehouse(*GOLD_TABLES)
    )


def fact_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales and return the facts matched by multiple source rows."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    facts.load_fact(silver.to_silver(data_folder.deliveries()), warehouse)
    return status.get_ambiguous_facts(warehouse)


def ambiguous_offer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental sales, then resolve conflicts to the latest row in a separate run."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    facts.load_fact(
        silver.to_silver(data_folder.deliveries()), warehouse, loads=["deliveries"]
    )
    return set_aside.resolve_ambiguous_matches(Warehouse(spark, warehouse.root))


def fact_summed_grain_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full extract by the four dimension keys and merge it into the fact table."""
    data_folder = DataFolder(spark, data_dir)
    return facts.load_aggregated_fact(
        data_folder.bronze(), data_folder.warehouse(*GOLD_TABLES)
    )


def fact_one_per_sale_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fact table with one row per sale, deferring sales that fail a dimension lookup."""
    data_folder = DataFolder(spark, data_dir)
    return facts.load_one_fact_per_sale(
        data_folder.bronze(), data_folder.warehouse(*DIMENSION_TABLES)
    )


def fact_parked_sales_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental sales, merge their late-arriving members, then retry pending sales."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*DIMENSION_TABLES)
    sales = data_folder.deliveries()
    facts.load_one_fact_per_sale(sales, warehouse)
    merge_dimension = partial(
        dimensions.load_dimension, silver.to_silver(sales), warehouse
    )
    run_in_parallel(
        spark, [partial(merge_dimension, dimension) for dimension in DIMENSIONS]
    )
    facts.retry_pending_sales(warehouse)
    return status.get_facts_with_business_ids(warehouse)


def gold_catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the schemas, register the gold tables, and return their row counts and next keys."""
    warehouse = DataFolder(spark, data_dir).warehouse(*GOLD_TABLES)
    return status.summarize_tables(warehouse).select(
        "table_name", "row_count", "next_key"
    )


def mart_initial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the full extract and return the denormalized facts."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse()
    mart.load_mart(data_folder.path(BRONZE), warehouse)
    return with_dimension_attributes(
        warehouse.read(FACT_TABLE), warehouse.dimensions(), *FLAT_COLUMNS
    )


def mart_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental sales into the existing star schema in a single load."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    mart.load_mart(data_folder.path(DELIVERIES), warehouse)
    return status.get_facts_with_business_ids(warehouse)


def mart_initial_then_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract, then reopen the warehouse and merge the incremental sales."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse()
    mart.load_mart(data_folder.path(BRONZE), warehouse)
    reopened = Warehouse(spark, warehouse.root)
    mart.load_mart(data_folder.path(DELIVERIES), reopened)
    return status.get_facts_with_business_ids(reopened)


def mart_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial and incremental loads step by step, and return the step log."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse()

    def run_step(step: str, run_no: int, source_path: str | None = None) -> None:
        steps.run_step(
            step, run_no, Warehouse(spark, warehouse.root), bronze_path=source_path
        )

    for run_no, table in enumerate((BRONZE, DELIVERIES), 1):
        run_step(steps.SILVER_STEP, run_no, data_folder.path(table))
        run_in_parallel(
            spark, [partial(run_step, step, run_no) for step in DIMENSION_TABLES]
        )
        run_step(FACT_TABLE, run_no)
    return steps.read_step_log(warehouse)


def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV exports through bronze and silver into the existing star schema."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    mart.load_landed_files(data_folder.landing_files(), warehouse)
    return status.get_facts_with_business_ids(warehouse).drop("rev_per_unit")


def mart_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a merge of the full extract after two dimensions, resume it, and summarize the tables."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    mart.load_mart(
        data_folder.path(BRONZE), warehouse, load_id="full_extract", stop_after=2
    )
    reopened = Warehouse(spark, warehouse.root)
    mart.load_mart(data_folder.path(BRONZE), reopened, load_id="full_extract")
    return status.summarize_tables(reopened).drop("next_key")


def mart_batch_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each pending incremental batch to the star schema exactly once, in batch order."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    mart.catch_up(data_folder.deliveries(), warehouse)
    return status.get_facts_with_business_ids(warehouse)


def dealer_duplicate_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dealer dimension by id and remove facts duplicated by join fan-out."""
    warehouse = DataFolder(spark, data_dir).warehouse(DEALER.table, FACT_TABLE)
    return repairs.merge_duplicate_members(warehouse, DEALER)


def fact_null_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicate null-key fact rows inserted by repeated merges."""
    return repairs.drop_null_key_duplicates(
        DataFolder(spark, data_dir).warehouse(FACT_TABLE)
    )


def fact_unit_price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rounded and missing unit prices in the fact table with exact values."""
    return repairs.recompute_unit_prices(
        DataFolder(spark, data_dir).warehouse(FACT_TABLE)
    )


def fact_cancelled_sales_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete facts that are absent from both the full extract and the incremental sales."""
    data_folder = DataFolder(spark, data_dir)
    return cancellations.drop_cancelled_facts(
        data_folder.all_sales(), data_folder.warehouse(*GOLD_TABLES)
    )


def star_placeholder_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inferred member for each orphaned fact key and return all dimension members."""
    warehouse = DataFolder(spark, data_dir).warehouse(*GOLD_TABLES)
    repairs.add_inferred_members(warehouse)
    return union_member_keys(warehouse.dimensions())


def _build_dimension(data_folder: DataFolder, dimension: Dimension) -> DataFrame:
    return dimensions.load_dimension(
        silver.to_silver(data_folder.bronze()), data_folder.warehouse(), dimension
    )


def _merge_dimension(
    data_folder: DataFolder,
    dimension: Dimension,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    sales = silver.to_silver(data_folder.deliveries())
    warehouse = data_folder.warehouse(dimension.table)
    merged = dimensions.load_dimension(sales, warehouse, dimension, options)
    return dimensions.with_stored_key(
        merged, data_folder.dimension(dimension), dimension
    )
