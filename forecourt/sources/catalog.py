"""Catalog operations for Parquet tables. All tables are external, so no data is ever deleted."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class CatalogEntry:
    """A table's storage location and its columns with their SQL types."""

    location: str = ""
    columns: dict[str, str] = field(default_factory=dict)


def create_schema(
    spark: SparkSession, name: str, location: str, *, may_exist: bool
) -> None:
    """Create the schema if missing. Raise if it exists at another location, unless `may_exist`."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION :at", {"at": location})
    elif (
        not may_exist
        and (existing_location := spark.catalog.getDatabase(name).locationUri)
        != location
    ):
        raise ValueError(
            f"schema {name} belongs to {existing_location}; give the warehouse another name"
        )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a table's location, or None if missing. Raise if it cannot be relocated atomically."""
    if not spark.catalog.tableExists(name):
        return None
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{name} is taken by a {metadata['type'].lower()} table")
    is_partitioned_or_bucketed = metadata.keys() & {
        "partition_columns",
        "bucket_columns",
    }
    if is_partitioned_or_bucketed or metadata["provider"].lower() != "parquet":
        raise ValueError(
            f"{name} is not a Parquet table without partitions and buckets"
        )
    return metadata["location"]


def create_table(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    ddl = (
        f"CREATE TABLE {name} ({_build_columns_ddl(entry)}) USING parquet LOCATION :at"
    )
    spark.sql(ddl, {"at": entry.location})


def move_table(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    """Atomically point a table at a new location for all readers."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION :at", {"at": entry.location})


def widen_table(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    """Widen a table's column types in the catalog. Existing files remain readable."""
    # Spark SQL has no DDL for this on Parquet tables, and dropping one would make it unavailable.
    session_state = spark._jsparkSession.sessionState()
    parser = session_state.sqlParser()
    schema = parser.parseTableSchema(_build_columns_ddl(entry))
    session_state.catalog().alterTableSchema(parser.parseTableIdentifier(name), schema)


def _build_columns_ddl(entry: CatalogEntry) -> str:
    return ", ".join(
        f"`{column}` {sql_type}" for column, sql_type in entry.columns.items()
    )
