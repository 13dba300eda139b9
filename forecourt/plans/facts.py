"""Three silver-to-gold fact load strategies that trade source fidelity against data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from forecourt.functions.logic import any_null, any_of
from forecourt.functions.measures import rev_per_unit
from forecourt.operators.merge import replace_by_key, upsert
from forecourt.operators.skew import lookup_join_all
from forecourt.operators.stacking import union_by_name
from forecourt.operators.star import deduplicate_dimensions, with_dimension_keys
from forecourt.plans.options import DEFAULT_OPTIONS, LoadOptions
from forecourt.plans.set_aside import ARRIVAL_COLUMNS, COUNTS, build_merge_side_outputs
from forecourt.schema import (
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_SCHEMA,
    FACT_TABLE,
    DimensionTables,
)
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse


def load_fact(
    silver: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    loads: Sequence[str] = (),
    batch: str | None = None,
) -> DataFrame:
    """Create or upsert into the fact table and return the published result.

    Each sale yields one source row per combination of matching dimension rows; a null or unknown id
    yields a null key. An existing fact with exactly one match on its four keys has its measures
    updated. Multiple matches go to the 'ambiguous' side output for `resolve_ambiguous_matches` to
    handle. All other source rows are inserted, including every row with a null key.

    `loads` and `batch` work as in `load_dimension`.
    """
    keyed_sales = with_dimension_keys(silver, warehouse.dimensions())
    if not batch and not warehouse.exists(FACT_TABLE):
        return warehouse.publish(
            FACT_TABLE, keyed_sales.select(*FACT_COLUMNS), loads=loads
        )
    arrival_cols = [
        name for name in silver.columns if name in (*ARRIVAL_COLUMNS, batch)
    ]
    source = keyed_sales.select(*FACT_COLUMNS, *arrival_cols)
    target = warehouse.read_or_empty(FACT_TABLE, FACT_SCHEMA)
    with ScratchSpace(warehouse.spark) as scratch:
        result = upsert(target, source, FACT_KEYS, scratch, batch=batch)
        facts = union_by_name(result.kept, result.added)
        side_outputs = build_merge_side_outputs(result, options, loads)
        return warehouse.publish(
            FACT_TABLE, facts, loads=loads, side_outputs=side_outputs, settled=[COUNTS]
        )


def load_aggregated_fact(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate a full extract by the four fact keys and merge it; idempotent and never ambiguous.

    Each aggregate replaces all existing facts with the same keys. Sales with a null or unknown id
    go to the 'held_back' side output, overwriting those from the previous extract.
    """
    target = warehouse.read_or_empty(FACT_TABLE, FACT_SCHEMA)
    with ScratchSpace(warehouse.spark) as scratch:
        resolved, unresolved = _resolve_dimension_keys(
            sales, warehouse.dimensions(), scratch, every_key=True
        )
        aggregated = (
            resolved.groupBy(*FACT_KEYS)
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("units_sold").alias("units_sold"),
            )
            .withColumn("rev_per_unit", rev_per_unit())
        )
        facts = replace_by_key(target, scratch.stage(aggregated), FACT_KEYS)
        side_outputs = {"held_back": unresolved}
        return warehouse.publish(
            FACT_TABLE, facts, side_outputs=side_outputs, settled=side_outputs
        )


def load_one_fact_per_sale(
    sales: DataFrame, warehouse: Warehouse, *, load_id: str | None = None
) -> DataFrame:
    """Append exactly one fact for each sale that matches all four dimensions, so no key is null.

    An id with multiple dimension rows resolves to its smallest surrogate key. Unresolved sales go
    unchanged to the 'parked' side output and are retried on every later call.

    Sales are not matched against existing facts, so the load is idempotent only with a `load_id`.
    """
    current_version = warehouse.version(FACT_TABLE)
    target = warehouse.read_or_empty(FACT_TABLE, FACT_SCHEMA)
    if load_id in current_version.loads:
        return target
    if "parked" in current_version.side_outputs:
        sales = union_by_name(sales, warehouse.side_output(FACT_TABLE, "parked"))
    with ScratchSpace(warehouse.spark) as scratch:
        resolved, unresolved = _resolve_dimension_keys(
            sales, warehouse.dimensions(), scratch, every_key=False
        )
        facts = union_by_name(
            target, resolved.withColumn("rev_per_unit", rev_per_unit())
        )
        side_outputs = {"parked": unresolved}
        loads = [load_id] if load_id else []
        return warehouse.publish(
            FACT_TABLE,
            facts,
            loads=loads,
            side_outputs=side_outputs,
            settled=side_outputs,
        )


def retry_pending_sales(warehouse: Warehouse) -> DataFrame:
    """Load pending sales whose late-arriving dimension members now exist; the rest stay pending."""
    return load_one_fact_per_sale(
        warehouse.side_output(FACT_TABLE, "parked").limit(0), warehouse
    )


def _resolve_dimension_keys(
    sales: DataFrame,
    dimensions: DimensionTables,
    scratch: ScratchSpace,
    *,
    every_key: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return fully keyed measures and unresolved sales (once each) from a single lookup pass."""
    lookups = {}
    for dimension, table in (
        dimensions if every_key else deduplicate_dimensions(dimensions)
    ).items():
        min_key = F.min(dimension.key).over(Window.partitionBy(dimension.id))
        is_extra_key = col(dimension.key) > min_key if every_key else lit(False)
        valid_members = table.dropna(subset=dimension.id)
        lookups[dimension.id] = valid_members.select(
            dimension.id,
            dimension.key,
            is_extra_key.alias(f"_further_{dimension.name}"),
        )

    has_null_key = any_null(FACT_KEYS)
    is_duplicate = any_of(
        col(f"_further_{dimension.name}").eqNullSafe(True) for dimension in dimensions
    )
    unresolved_sale = when(has_null_key & ~is_duplicate, struct(*sales.columns)).alias(
        "sale"
    )
    keyed_sales = lookup_join_all(sales, lookups, fans_out=every_key)
    keyed_sales = scratch.stage(
        keyed_sales.select("revenue", "units_sold", *FACT_KEYS, unresolved_sale)
    )
    return keyed_sales.filter(~has_null_key).drop("sale"), keyed_sales.dropna(
        subset="sale"
    ).select("sale.*")
