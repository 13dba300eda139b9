"""Schemas for the raw sales, the four dimension tables and the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES_SCHEMA = StructType(
    [
        StructField("branch_id", StringType()),
        StructField("dealer_id", StringType()),
        StructField("model_id", StringType()),
        StructField("revenue", LongType()),
        StructField("units_sold", IntegerType()),
        StructField("date_id", StringType()),
        StructField("sale_day", IntegerType()),
        StructField("sale_month", IntegerType()),
        StructField("sale_year", IntegerType()),
        StructField("branch_name", StringType()),
        StructField("dealer_name", StringType()),
        StructField("product_name", StringType()),
    ]
)
SALES_COLUMNS = SALES_SCHEMA.fieldNames()

DELIVERY_SCHEMA = StructType(
    [
        *SALES_SCHEMA,
        StructField("batch_no", IntegerType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("csv_text", StringType()),
    ]
)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with a business key, an optional attribute and a surrogate key."""

    name: str
    attribute: str | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def member_columns(self) -> list[str]:
        return [self.id, self.attribute] if self.attribute else [self.id]

    @property
    def schema(self) -> StructType:
        member_fields = [
            StructField(name, StringType()) for name in self.member_columns
        ]
        return StructType([*member_fields, StructField(self.key, LongType())])


BRANCH = Dimension("branch", "branch_name")
DEALER = Dimension("dealer", "dealer_name")
DATE = Dimension("date")
MODEL = Dimension("model", "model_category")
DIMENSIONS = (BRANCH, DEALER, DATE, MODEL)

DimensionTables = Mapping[Dimension, DataFrame]

SALE_IDS = [dimension.id for dimension in DIMENSIONS]
FACT_KEYS = [dimension.key for dimension in DIMENSIONS]
MEASURES = ["revenue", "units_sold", "rev_per_unit"]

FACT_TABLE = "fact_sales"
FACT_SCHEMA = StructType(
    [
        StructField("revenue", LongType()),
        StructField("units_sold", IntegerType()),
        StructField("rev_per_unit", DoubleType()),
        *(StructField(key, LongType()) for key in FACT_KEYS),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
FLAT_COLUMNS = [
    name for dimension in DIMENSIONS for name in dimension.member_columns
] + MEASURES

DIMENSION_TABLES = [dimension.table for dimension in DIMENSIONS]
GOLD_TABLES = [*DIMENSION_TABLES, FACT_TABLE]
GOLD_SCHEMAS = {
    **{dim.table: dim.schema for dim in DIMENSIONS},
    FACT_TABLE: FACT_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its SQL type name."""
    return {field.name: field.dataType.simpleString() for field in schema}


def require_columns(
    df: DataFrame, expected_schema: StructType, *, allow_wider: bool = False
) -> None:
    """Raise SchemaMismatchError unless `df` has every expected column with the expected type.

    With `allow_wider`, a bigint column is accepted where an int is expected.
    """
    actual_types = get_column_types(df.schema)
    allowed_widenings = [("int", "bigint")] if allow_wider else []
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in get_column_types(expected_schema).items()
        if actual_types.get(name) != expected_type
        and (expected_type, actual_types.get(name)) not in allowed_widenings
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
