"""Entry points that load sales into the star schema: silver, dimensions, then the fact table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.plans.bronze import ingest_files
from forecourt.plans.dimensions import load_dimension
from forecourt.plans.facts import load_fact
from forecourt.plans.options import DEFAULT_OPTIONS, LoadOptions
from forecourt.plans.silver import read_completed_silver, load_silver
from forecourt.schema import DIMENSIONS, FACT_TABLE, GOLD_TABLES, Dimension
from forecourt.session import run_in_parallel
from forecourt.sources.files import unique_name
from forecourt.sources.parquet import read_bronze
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_mart(
    bronze_path: str,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    load_id: str | None = None,
    stop_after: int | None = None,
) -> None:
    """Load a bronze folder into the star schema, creating missing tables and upserting the rest.

    Each table records the `load_id` in the step that publishes it. Calling again with the same id
    skips completed steps, so a failed run can be resumed by rerunning it. Without an id, each call
    is a new load. `stop_after` ends the run after that many gold tables to simulate a failure.
    """
    _load_idempotently(
        lambda: bronze_path, warehouse, GOLD_TABLES[:stop_after], options, load_id
    )


def load_landed_files(
    files: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    load_id: str | None = None,
) -> None:
    """Ingest CSV exports into bronze, quarantining bad records, then proceed as in `load_mart`.

    A resumed run skips ingestion if silver is already complete.
    """

    def ingest() -> str:
        return ingest_files(files, warehouse).bronze

    _load_idempotently(ingest, warehouse, GOLD_TABLES, options, load_id)


def catch_up(
    incremental_sales: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> list[int]:
    """Apply all pending batches to the star schema and return their `batch_no` values.

    The result is equivalent to one load per batch in ascending order, but each table is merged and
    written only once, regardless of backlog size. Each table tracks its own applied batches.
    """
    batch_numbers = sorted(
        row.batch_no
        for row in incremental_sales.select("batch_no").distinct().collect()
    )
    load_ids = {n: f"batch_{n}" for n in batch_numbers}
    pending_by_table = {}
    for table in GOLD_TABLES:
        applied = set(warehouse.version(table).loads)
        pending_by_table[table] = [
            n for n in batch_numbers if load_ids[n] not in applied
        ]
    backlog = sorted(set().union(*pending_by_table.values()))
    if backlog:
        log.info("catching up on batches %s", backlog)
        if newer_applied := [
            n for n in batch_numbers if n > backlog[0] and n not in backlog
        ]:
            log.warning(
                "batch %d comes after %s and may undo their changes",
                backlog[0],
                newer_applied,
            )
        batch_no = col("batch_no")
        silver = load_silver(
            incremental_sales.filter(batch_no.isin(backlog)), warehouse
        )
        table_inputs = {
            table: (
                silver.filter(batch_no.isin(batches)),
                [load_ids[n] for n in batches],
            )
            for table, batches in pending_by_table.items()
            if batches
        }
        _load_star(warehouse, table_inputs, options, batch="batch_no")
    return backlog


def _load_idempotently(
    get_bronze_path: Callable[[], str],
    warehouse: Warehouse,
    tables: Sequence[str],
    options: LoadOptions,
    load_id: str | None,
) -> None:
    """Run a load, skipping steps completed by an earlier attempt with the same load id."""
    load_id = load_id or unique_name("load")
    pending_tables = [
        table for table in tables if load_id not in warehouse.version(table).loads
    ]
    if not pending_tables:
        log.info("load %s is already complete", load_id)
        return
    log.info("load %s goes into %s", load_id, ", ".join(pending_tables))
    silver = read_completed_silver(warehouse, load_id)
    if silver is None:
        silver = load_silver(
            read_bronze(warehouse.spark, get_bronze_path()), warehouse, load_id
        )
    _load_star(
        warehouse, {table: (silver, [load_id]) for table in pending_tables}, options
    )


def _load_star(
    warehouse: Warehouse,
    table_inputs: Mapping[str, tuple[DataFrame, list[str]]],
    options: LoadOptions,
    batch: str | None = None,
) -> None:
    """Load each given table from its silver rows and record its load ids, dimensions first."""

    def run_dimension_load(dimension: Dimension) -> None:
        silver, load_ids = table_inputs[dimension.table]
        load_dimension(
            silver, warehouse, dimension, options, loads=load_ids, batch=batch
        )

    run_in_parallel(
        warehouse.spark,
        [
            partial(run_dimension_load, dim)
            for dim in DIMENSIONS
            if dim.table in table_inputs
        ],
    )
    if FACT_TABLE in table_inputs:
        silver, load_ids = table_inputs[FACT_TABLE]
        load_fact(silver, warehouse, options, loads=load_ids, batch=batch)
