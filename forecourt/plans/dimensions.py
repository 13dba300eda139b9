"""Load gold dimensions from silver as SCD Type 1: keys are stable and names are overwritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from forecourt.operators.keys import next_key, with_dense_keys, with_sparse_keys
from forecourt.operators.merge import upsert
from forecourt.operators.stacking import union_by_name
from forecourt.operators.star import union_across_dimensions, attribute_column
from forecourt.plans.options import DEFAULT_OPTIONS, LoadOptions
from forecourt.plans.set_aside import AMBIGUOUS, COUNTS, build_merge_side_outputs
from forecourt.schema import FACT_TABLE, Dimension
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse


def members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct (member_id, member_name) pairs; an id with two names yields two rows."""
    member_cols = col(dimension.id).alias("member_id"), attribute_column(
        dimension
    ).alias("member_name")
    return silver.select(*member_cols).distinct()


def assign_surrogate_keys(silver: DataFrame) -> DataFrame:
    """Assign all dimension members a gapless `member_key` that is deterministic across rebuilds."""
    all_members = union_across_dimensions(lambda dimension: members(silver, dimension))
    return with_dense_keys(
        all_members, "member_key", ScratchSpace(silver.sparkSession), by=["dimension"]
    )


def load_dimension(
    silver: DataFrame,
    warehouse: Warehouse,
    dimension: Dimension,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    loads: Sequence[str] = (),
    batch: str | None = None,
) -> DataFrame:
    """Create or upsert into the dimension table and return the published result.

    An existing id keeps its surrogate keys and has its name updated. If the source has conflicting
    names for it, the existing rows are unchanged and the source members go to the 'ambiguous' side
    output. All other members are inserted with new surrogate keys.

    `loads` are recorded as applied in the same commit. If `batch` is set, each value of that column
    is treated as a separate load, in ascending order.
    """
    source = silver.select(
        *dimension.member_columns, *([batch] if batch else [])
    ).distinct()
    if not batch and not warehouse.exists(dimension.table):
        return publish_members(warehouse, dimension, None, source, options, loads=loads)
    target = warehouse.read_or_empty(dimension.table, dimension.schema)
    with ScratchSpace(warehouse.spark) as scratch:
        merge_keys = [dimension.id]
        null_safe = options.null_safe
        result = upsert(
            target, source, merge_keys, scratch, batch=batch, null_safe=null_safe
        )
        side_outputs = build_merge_side_outputs(result, options, loads)
        if not dimension.attribute:
            del side_outputs[AMBIGUOUS]
        return publish_members(
            warehouse,
            dimension,
            result.kept,
            result.added,
            options,
            loads=loads,
            set_aside=side_outputs,
        )


def publish_members(
    warehouse: Warehouse,
    dimension: Dimension,
    existing: DataFrame | None,
    inserts: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    loads: Sequence[str] = (),
    set_aside: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Publish `existing` rows with their surrogate keys and `inserts` with new, higher ones."""
    start_key = next_available_key(warehouse, dimension)
    key_floor = start_key if warehouse.exists(FACT_TABLE) else 0
    with ScratchSpace(warehouse.spark) as scratch:
        if options.dense_keys:
            keyed_inserts = with_dense_keys(inserts, dimension.key, scratch, start_key)
        else:
            keyed_inserts = with_sparse_keys(inserts, dimension.key, start_key)
        all_members = (
            keyed_inserts
            if existing is None
            else union_by_name(existing, keyed_inserts)
        )
        return warehouse.publish(
            dimension.table,
            all_members,
            loads=loads,
            side_outputs=set_aside,
            settled=[COUNTS],
            key_floor=key_floor,
        )


def with_stored_key(
    after: DataFrame, before: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add `stored_key`: the surrogate key if the row existed `before` the load, otherwise null."""
    first_new_key = before.agg(next_key(dimension.key)).scalar()
    key = col(dimension.key)
    return after.withColumn("stored_key", when(key < first_new_key, key))


def next_available_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the next surrogate key above all keys in the dimension and fact tables.

    An adopted fact table may contain orphaned keys, which new members must not reuse. Later facts
    get their keys from the dimension, so the fact table is scanned only until `key_floor` is set.
    """
    key_floor = warehouse.version(dimension.table).key_floor
    tables = [dimension.table] if key_floor else [dimension.table, FACT_TABLE]
    key_dfs = [
        warehouse.read(name).select(dimension.key)
        for name in tables
        if warehouse.exists(name)
    ]
    if not key_dfs:
        return 1
    return max(
        key_floor, union_by_name(*key_dfs).agg(next_key(dimension.key)).first()[0]
    )
