"""Bronze-to-silver transformations that add derived columns and preserve every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.measures import rev_per_unit
from forecourt.functions.text import make_code
from forecourt.sources import catalog
from forecourt.sources.parquet import query_path, overwrite_folder
from forecourt.sources.warehouse import Warehouse

SILVER_TABLE = "car_sales"


def with_model_category(sales: DataFrame) -> DataFrame:
    """Add `model_category`. The source has no grouping of models, so each is its own category."""
    return sales.withColumn("model_category", col("model_id"))


def with_model_prefix(sales: DataFrame) -> DataFrame:
    """Add `model_prefix`, the make code at the start of the model id."""
    return sales.withColumn("model_prefix", make_code("model_id"))


def with_year_as_string(sales: DataFrame) -> DataFrame:
    """Cast `sale_year` to a string so downstream tools don't sum it or format it as a number."""
    return sales.withColumn("sale_year", col("sale_year").cast("string"))


def to_silver(sales: DataFrame) -> DataFrame:
    """Add the silver columns to batch or streaming sales, without cleansing or filtering."""
    return with_model_category(sales).withColumn("rev_per_unit", rev_per_unit())


def silver_path(warehouse: Warehouse) -> str:
    return warehouse.path("silver", SILVER_TABLE)


def load_silver(
    sales: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> DataFrame:
    """Overwrite the silver folder with the transformed `sales` and read it back."""
    silver = overwrite_folder(to_silver(sales), silver_path(warehouse))
    if load_id:
        warehouse.files.create_text(_load_marker_path(warehouse), load_id)
    return silver


def register_silver(warehouse: Warehouse) -> None:
    """Register or refresh the silver folder as the `car_sales` table in the silver schema."""
    spark = warehouse.spark
    table_name = warehouse.catalog_name(SILVER_TABLE, "silver")
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
    else:
        column_types = dict(query_path(spark, silver_path(warehouse)).dtypes)
        catalog.create_table(
            spark,
            table_name,
            catalog.CatalogEntry(silver_path(warehouse), column_types),
        )


def read_completed_silver(warehouse: Warehouse, load_id: str) -> DataFrame | None:
    """Return the silver data for reuse on restart if this load finished writing it, else None."""
    files = warehouse.files
    marker_path = _load_marker_path(warehouse)
    if files.exists(marker_path) and files.read_text(marker_path) == load_id:
        return query_path(warehouse.spark, silver_path(warehouse))
    return None


def _load_marker_path(warehouse: Warehouse) -> str:
    return f"{silver_path(warehouse)}/_load_id"
