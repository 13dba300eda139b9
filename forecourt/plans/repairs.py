"""Idempotent repairs for data quality issues caused by merging dirty sales into the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from forecourt.functions.logic import any_null
from forecourt.functions.measures import rev_per_unit
from forecourt.operators.merge import find_unmatched
from forecourt.operators.sizes import fits_broadcast
from forecourt.operators.skew import lookup_join, repeat_rows
from forecourt.operators.stacking import union_by_name
from forecourt.plans.dimensions import next_available_key
from forecourt.schema import DIMENSIONS, FACT_KEYS, FACT_TABLE, Dimension
from forecourt.session import run_in_parallel
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse


def repair_star(warehouse: Warehouse) -> None:
    """Run all repairs that need no source extract, minimizing passes over the fact table.

    The fact table is written once, plus once for each dimension that has duplicate ids.
    """
    for dimension in DIMENSIONS:
        merge_duplicate_members(warehouse, dimension)
    add_inferred_members(warehouse)
    fact = _deduplicate_null_key_facts(
        _recompute_rev_per_unit(warehouse.read(FACT_TABLE))
    )
    warehouse.publish(FACT_TABLE, fact)


def drop_null_key_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts with a null key, which never match and so are reinserted by each merge."""
    return warehouse.publish(
        FACT_TABLE, _deduplicate_null_key_facts(warehouse.read(FACT_TABLE))
    )


def recompute_unit_prices(warehouse: Warehouse) -> DataFrame:
    """Recompute the unit price of every fact, since a merge only corrects matched rows."""
    return warehouse.publish(
        FACT_TABLE, _recompute_rev_per_unit(warehouse.read(FACT_TABLE))
    )


def add_inferred_members(warehouse: Warehouse) -> None:
    """Add a null-id dimension member for each orphaned fact key, so inner joins drop no facts."""

    def add_placeholders(dimension: Dimension) -> None:
        members = warehouse.read(dimension.table)
        referenced_keys = (
            warehouse.read(FACT_TABLE).select(dimension.key).dropna().distinct()
        )
        orphaned_keys = find_unmatched(referenced_keys, members, [dimension.key])
        warehouse.publish(dimension.table, union_by_name(members, orphaned_keys))

    run_in_parallel(
        warehouse.spark, [partial(add_placeholders, dim) for dim in DIMENSIONS]
    )


def merge_duplicate_members(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Deduplicate members by id, keeping the smallest key, and return the repaired fact table.

    Facts duplicated by join fan-out are removed. The fact table is published first, with the
    dropped-to-surviving key map as a side output, so a failure between the two writes leaves at
    worst unreferenced members, and a rerun completes the repair. Nothing is written if there are
    no duplicate ids. Dropped keys are never reused.
    """
    key = dimension.key
    members = warehouse.read(dimension.table)
    with ScratchSpace(warehouse.spark) as scratch:
        duplicates = lookup_join(
            members, _get_surviving_keys(members, dimension), [dimension.id], "inner"
        )
        duplicates = scratch.stage(
            duplicates.select(dimension.id, key, "surviving_key")
        )
        if duplicates.isEmpty():
            return warehouse.read(FACT_TABLE)
        next_key = next_available_key(warehouse, dimension)
        dropped = duplicates.filter(col(key) != col("surviving_key"))
        output_name, key_map = f"{dimension.name}_key_map", dropped.withColumnRenamed(
            key, "dropped_key"
        )
        if output_name in warehouse.version(FACT_TABLE).side_outputs:
            key_map = key_map.subtract(warehouse.side_output(FACT_TABLE, output_name))
        fact = _remap_fact_keys(
            warehouse.read(FACT_TABLE), duplicates.drop(dimension.id), key, scratch
        )
        fact = warehouse.publish(FACT_TABLE, fact, side_outputs={output_name: key_map})
        remaining = members.join(dropped.select(key), key, "left_anti")
        warehouse.publish(dimension.table, remaining, key_floor=next_key)
        return fact


def _deduplicate_null_key_facts(fact: DataFrame) -> DataFrame:
    has_null_key = any_null(FACT_KEYS)
    return fact.filter(~has_null_key).unionByName(fact.filter(has_null_key).distinct())


def _recompute_rev_per_unit(fact: DataFrame) -> DataFrame:
    return fact.withColumn("rev_per_unit", rev_per_unit())


def _get_surviving_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the smallest surrogate key for each duplicated id."""
    return (
        members.dropna(subset=dimension.id)
        .groupBy(dimension.id)
        .agg(
            F.min(dimension.key).alias("surviving_key"), count("*").alias("member_rows")
        )
        .filter("member_rows > 1")
    )


def _remap_fact_keys(
    fact: DataFrame, key_map: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Remap facts to the surviving key. Identical rows keep their highest count under any old key."""
    joined = lookup_join(fact, key_map, [key])
    if not fits_broadcast(key_map):
        joined = scratch.stage(joined)
    is_affected = isnotnull("surviving_key")
    other_columns = [name for name in fact.columns if name != key]
    max_counts = (
        joined.filter(is_affected)
        .groupBy(*fact.columns, "surviving_key")
        .count()
        .groupBy(*other_columns, col("surviving_key").alias(key))
        .agg(F.max("count").alias("copies"))
    )
    unchanged = joined.filter(~is_affected).select(*fact.columns)
    return unchanged.unionByName(repeat_rows(max_counts, "copies"))
