"""A folder of input tables, each stored as a `<table>.parquet` file or directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import (
    DELIVERY_SCHEMA,
    DIMENSIONS,
    FACT_TABLE,
    GOLD_SCHEMAS,
    LANDING_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
    Dimension,
    DimensionTables,
)
from forecourt.session import run_in_parallel
from forecourt.sources.files import unique_name
from forecourt.sources.parquet import stream_parquet
from forecourt.sources.scratch import get_checkpoint_dir
from forecourt.sources.warehouse import Warehouse

BRONZE = "bronze_car_sales"
DELIVERIES = "incremental_car_sales"
LANDING = "landing_files"

SCHEMAS = {
    BRONZE: SALES_SCHEMA,
    DELIVERIES: DELIVERY_SCHEMA,
    LANDING: LANDING_SCHEMA,
    **{f"stored_{table}": schema for table, schema in GOLD_SCHEMAS.items()},
}


class DataFolder:
    """Read-only job inputs: raw sales and the star schema tables written by previous loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(table), SCHEMAS[table])

    def bronze(self) -> DataFrame:
        return self.read(BRONZE)

    def deliveries(self) -> DataFrame:
        return self.read(DELIVERIES)

    def all_sales(self) -> DataFrame:
        """Union the full extract and the incremental deliveries on their shared sales columns."""
        return self.bronze().unionByName(self.deliveries().select(*SALES_COLUMNS))

    def landing_files(self) -> DataFrame:
        return self.read(LANDING)

    def fact(self) -> DataFrame:
        return self.read(f"stored_{FACT_TABLE}")

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.read(f"stored_{dimension.table}")

    def dimensions(self, *selected: Dimension) -> DimensionTables:
        return {
            dimension: self.dimension(dimension) for dimension in selected or DIMENSIONS
        }

    def warehouse(self, *stored_tables: str) -> Warehouse:
        """Create a warehouse in the checkpoint directory, seeded with the given stored gold tables."""
        warehouse = Warehouse(
            self.spark, f"{get_checkpoint_dir(self.spark)}/{unique_name('mart')}"
        )

        def seed_table(table: str) -> None:
            warehouse.adopt(table, self.path(f"stored_{table}"), GOLD_SCHEMAS[table])

        run_in_parallel(
            self.spark, [partial(seed_table, table) for table in stored_tables]
        )
        return warehouse
