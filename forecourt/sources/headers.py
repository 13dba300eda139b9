"""Map between source system headers, such as `BranchName`, and canonical column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forecourt.schema import SchemaMismatchError, get_column_types, require_columns

# Source system headers that differ from the canonical names by more than case.
SOURCE_HEADERS = {
    "day": "sale_day",
    "month": "sale_month",
    "year": "sale_year",
    "branchname": "branch_name",
    "dealername": "dealer_name",
    "revperunit": "rev_per_unit",
}


def normalize_header(header: str) -> str:
    return SOURCE_HEADERS.get(header.lower(), header.lower())


def conform_to_schema(
    df: DataFrame, schema: StructType, *, allow_wider: bool = False
) -> DataFrame:
    """Normalize column names and widen int columns that the schema declares as bigint.

    Raises SchemaMismatchError if a declared column is still missing or has a different type. With
    `allow_wider`, a bigint is accepted where an int is declared.
    """
    df = _rename_columns(df, [normalize_header(header) for header in df.columns])
    df = _widen_columns(df, get_column_types(schema))
    require_columns(df, schema, allow_wider=allow_wider)
    return df


def align_to_table_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Match a stored table's column names, order and types, allowing int-to-bigint widening."""
    expected = {normalize_header(header): dtype for header, dtype in columns.items()}
    df = _widen_columns(
        _rename_columns(df, [normalize_header(header) for header in df.columns]),
        expected,
    )
    actual = dict(df.dtypes)
    type_pairs = {(expected.get(name), actual.get(name)) for name in expected | actual}
    if any(
        old_type != new_type for old_type, new_type in type_pairs - {("int", "bigint")}
    ):
        raise SchemaMismatchError(
            f"the table has the columns {expected}, the new rows {actual}"
        )
    ordered_df = df if df.columns == list(expected) else df.select(*expected)
    return _rename_columns(ordered_df, list(columns))


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if df.columns == names else df.toDF(*names)


def _widen_columns(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    to_widen = [
        name
        for name, dtype in df.dtypes
        if (dtype, expected.get(name)) == ("int", "bigint")
    ]
    casts = {name: col(name).cast("bigint") for name in to_widen}
    return df.withColumns(casts) if casts else df
