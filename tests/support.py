"""Helpers for building test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.skew import HOT_ROWS_SETTING
from forecourt.schema import DELIVERY_SCHEMA, SALES_SCHEMA
from forecourt.sources.data_folder import SCHEMAS

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_ROWS_SETTING: "20",
}


def make_sale(**overrides):
    """Return a valid synthetic sale, including delivery columns that the sales schema ignores."""
    return {
        "branch_id": "B1",
        "dealer_id": "D1",
        "model_id": "Axo-M1",
        "revenue": 100,
        "units_sold": 1,
        "date_id": "T1",
        "sale_day": 1,
        "sale_month": 1,
        "sale_year": 2024,
        "branch_name": "North",
        "dealer_name": "Motors",
        "product_name": "Axo",
        "batch_no": 1,
        "landed_at": datetime(2025, 1, 1),
    } | overrides


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. The schema may be a DDL string or a StructType."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_sales_df(spark, *rows):
    return make_df(spark, SALES_SCHEMA, rows)


def make_deliveries_df(spark, *rows):
    return make_df(spark, DELIVERY_SCHEMA, rows)


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_data_folder(data_dir, **tables):
    """Write each table as three Parquet files. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        for part in range(3):
            write_table(
                data_dir / f"{name}.parquet" / f"{part}.parquet", schema, rows[part::3]
            )
    return str(data_dir)


def collect_rows(df):
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df):
    return Counter(collect_rows(df))


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if row != expected_row:
            assert row == tuple(_approx_if_float(value) for value in expected_row)


def assert_keys_stable_and_increasing(dimension_df, key_column):
    """Assert that existing surrogate keys are unchanged and new rows get unique, higher keys."""
    key_pairs = collect_rows(dimension_df.select(key_column, "stored_key"))
    max_stored_key = max(
        (stored_key for _, stored_key in key_pairs if stored_key is not None), default=0
    )
    assert len({key for key, _ in key_pairs}) == len(key_pairs)
    assert all(
        key > max_stored_key if stored_key is None else key == stored_key
        for key, stored_key in key_pairs
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_after_scan(column, plan):
    """Return the number of shuffles downstream of each file scan that reads `column`."""
    counts, path = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        path = [entry for entry in path if entry[0] < depth] + [(depth, node)]
        if "FileScan" in node and column in node.partition("]")[0]:
            counts.append(sum(ancestor.startswith("Exchange") for _, ancestor in path))
    return counts


def job_name(value):
    return getattr(value, "__name__", "")


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def _sort_key(row):
    rounded = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
