"""Streaming upserts into the gold tables.

Each stream holds the latest record per id in state and emits those that a micro-batch touched.
Late-arriving rows therefore cannot overwrite newer ones, and replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.logic import any_null
from forecourt.operators.merge import update_by_key, find_unmatched, upsert
from forecourt.operators.stacking import union_by_name
from forecourt.operators.star import with_dimension_keys
from forecourt.plans.dimensions import publish_members
from forecourt.plans.silver import to_silver
from forecourt.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_SCHEMA,
    FACT_TABLE,
    SALE_IDS,
    Dimension,
)
from forecourt.session import run_in_parallel
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    create_foreach_batch_writer,
    start,
    create_parquet_writer,
)

NULL_ID_SALES = "set_aside/streamed_sales/null_id"


def upsert_dimension(
    sales: DataFrame,
    warehouse: Warehouse,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Update existing members with their latest name and insert new ones with new surrogate keys."""

    def upsert_batch(latest_members: DataFrame) -> None:
        stored = warehouse.read_or_empty(dimension.table, dimension.schema)
        updated = update_by_key(stored, latest_members, [dimension.id])
        publish_members(
            warehouse,
            dimension,
            updated,
            find_unmatched(latest_members, stored, [dimension.id]),
        )

    latest_members = _get_latest_members(to_silver(sales), dimension)
    return start(
        create_foreach_batch_writer(latest_members, warehouse, upsert_batch),
        warehouse,
        dimension.table,
        every,
    )


def upsert_mart(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Insert missing dimension members, then upsert the latest version of each sale.

    Sales with a null id cannot be matched, so a second stream quarantines them. Each micro-batch
    rewrites the fact table, so choose the trigger interval `every` to suit the table's size.
    """

    def upsert_batch(latest_sales: DataFrame) -> None:
        silver = to_silver(latest_sales)
        insert_tasks = [
            partial(_insert_missing_members, silver, warehouse, dim)
            for dim in DIMENSIONS
        ]
        run_in_parallel(warehouse.spark, insert_tasks)
        _upsert_facts(silver, warehouse)

    latest_sales = _get_latest_records(
        sales, SALE_IDS, ["revenue", "units_sold", "branch_name", "dealer_name"]
    )
    quarantine_writer = create_parquet_writer(
        sales.filter(any_null(SALE_IDS)), warehouse.path(NULL_ID_SALES)
    )
    return [
        start(
            create_foreach_batch_writer(latest_sales, warehouse, upsert_batch),
            warehouse,
            "mart",
            every,
        ),
        start(quarantine_writer, warehouse, "null_ids", every),
    ]


def _insert_missing_members(
    silver: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> None:
    """Insert one row per new id. Skip the write if the table exists and there are no new ids."""
    stored = warehouse.read_or_empty(dimension.table, dimension.schema)
    with ScratchSpace(warehouse.spark) as scratch:
        latest_members = _get_latest_members(silver, dimension)
        new_members = scratch.stage(
            find_unmatched(latest_members, stored, [dimension.id])
        )
        if not (warehouse.exists(dimension.table) and new_members.isEmpty()):
            publish_members(warehouse, dimension, stored, new_members)


def _upsert_facts(silver: DataFrame, warehouse: Warehouse) -> None:
    """Upsert sales, which must be unique on their four ids to avoid ambiguous matches."""
    stored = warehouse.read_or_empty(FACT_TABLE, FACT_SCHEMA)
    updates = with_dimension_keys(silver, warehouse.dimensions()).select(*FACT_COLUMNS)
    with ScratchSpace(warehouse.spark) as scratch:
        result = upsert(stored, updates, FACT_KEYS, scratch)
        warehouse.publish(FACT_TABLE, union_by_name(result.kept, result.added))


def _get_latest_records(
    sales: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key, breaking ties by greatest `value_columns` in order."""
    latest = F.max(struct("landed_at", *value_columns)).alias("last")
    return (
        sales.dropna(subset=list(id_columns))
        .groupBy(*id_columns)
        .agg(latest)
        .select(*id_columns, "last.*")
    )


def _get_latest_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    member_id, *attributes = dimension.member_columns
    return _get_latest_records(silver, [member_id], attributes).select(
        *dimension.member_columns
    )
