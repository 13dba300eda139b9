"""Row-level validation rules that quarantine invalid sales before a load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from forecourt.functions.dates import sale_date
from forecourt.functions.logic import any_null, any_of
from forecourt.functions.text import is_blank
from forecourt.schema import SALE_IDS, SALES_SCHEMA, require_columns
from forecourt.session import run_in_parallel
from forecourt.sources.files import unique_name
from forecourt.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    """Output paths of a validation run. Each input row is written to exactly one of them."""

    passed: str
    quarantine: str


def get_rule_failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition, which never evaluates to null.

    Negative measures are valid because they represent returns.
    """
    return {
        "missing_id": any_of(is_blank(name) for name in SALE_IDS),
        "missing_measure": any_null(["revenue", "units_sold"]),
        "zero_units": col("units_sold").eqNullSafe(0),
        "bad_date": sale_date().isNull(),
    }


def validate_sales(sales: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Write valid sales to a bronze folder and quarantine the rest with a `reasons` column."""
    require_columns(sales, SALES_SCHEMA)
    rules = get_rule_failure_conditions()
    folder_name = unique_name("validation")
    is_invalid = any_of(rules.values())
    reasons = concat_ws(
        ",", *(when(condition, rule) for rule, condition in rules.items())
    )
    valid_df = sales.filter(~is_invalid)
    invalid_df = sales.filter(is_invalid).withColumn("reasons", reasons)
    result = ValidationResult(
        warehouse.path("bronze", folder_name), warehouse.path("quarantine", folder_name)
    )
    run_in_parallel(
        warehouse.spark,
        [
            lambda: valid_df.write.parquet(result.passed),
            lambda: invalid_df.write.parquet(result.quarantine),
        ],
    )
    return result
