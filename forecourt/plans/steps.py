"""Run a load as six separately scheduled steps and log the metrics of each.

Steps share state only through their persisted output. Silver runs first and the fact table last;
the four dimensions may run in any order or in parallel.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from forecourt.operators.merge import MERGE_METRICS
from forecourt.plans.dimensions import load_dimension
from forecourt.plans.facts import load_fact
from forecourt.plans.options import DEFAULT_OPTIONS, LoadOptions
from forecourt.plans.set_aside import COUNTS
from forecourt.plans.silver import read_completed_silver, load_silver, register_silver
from forecourt.schema import DIMENSION_TABLES, DIMENSIONS, FACT_TABLE, GOLD_TABLES
from forecourt.sources.parquet import read_bronze
from forecourt.sources.warehouse import Warehouse

SILVER_STEP = "silver"
STEPS = (SILVER_STEP, *GOLD_TABLES)
LOG_FOLDER = "step_log"


class MissingInputError(LookupError):
    """Raised when a step starts before its input is available."""


def run_step(
    step: str,
    run_no: int,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    bronze_path: str | None = None,
) -> None:
    """Run one step and append its metrics to the step log. Only silver reads `bronze_path`.

    Side outputs use the load id `run_<run_no>`. A completed step is skipped. A step with
    missing input raises MissingInputError without changing anything.
    """
    if step not in STEPS:
        raise ValueError(f"there is no step {step}; the steps are {', '.join(STEPS)}")
    log_path = warehouse.path(LOG_FOLDER, f"run_no={run_no}", f"step={step}")
    if warehouse.files.exists(f"{log_path}/_SUCCESS"):
        return
    if step == SILVER_STEP:
        metrics = _overwrite_silver(bronze_path, warehouse, f"run_{run_no}")
    else:
        metrics = _load_gold(
            step, warehouse, replace(options, counted=True), f"run_{run_no}"
        )
    metrics.write.mode("append").parquet(log_path)


def read_step_log(warehouse: Warehouse) -> DataFrame:
    """Return the merge metrics and table row count for each run and step."""
    entries = warehouse.spark.read.parquet(warehouse.path(LOG_FOLDER))
    # Deduplicate: a step that failed while committing its log entry writes it again on retry.
    return entries.select("run_no", "step", *MERGE_METRICS, "row_count").distinct()


def _overwrite_silver(
    bronze_path: str | None, warehouse: Warehouse, load_id: str
) -> DataFrame:
    if not bronze_path or not warehouse.files.exists(bronze_path):
        raise MissingInputError(
            f"silver needs a bronze folder, and there is none at {bronze_path}"
        )
    silver = load_silver(read_bronze(warehouse.spark, bronze_path), warehouse, load_id)
    register_silver(warehouse)
    return _count_all_as_inserted(silver)


def _load_gold(
    table: str, warehouse: Warehouse, options: LoadOptions, load_id: str
) -> DataFrame:
    if load_id not in warehouse.version(table).loads:
        silver = read_completed_silver(warehouse, load_id)
        dependencies = DIMENSION_TABLES if table == FACT_TABLE else []
        missing = [
            dep for dep in dependencies if load_id not in warehouse.version(dep).loads
        ]
        if silver is None or missing:
            pending_steps = ", ".join(missing) or SILVER_STEP
            raise MissingInputError(
                f"{table} needs the steps {pending_steps} of {load_id}"
            )
        if table == FACT_TABLE:
            load_fact(silver, warehouse, options, loads=[load_id])
        else:
            dimension = DIMENSIONS[DIMENSION_TABLES.index(table)]
            load_dimension(silver, warehouse, dimension, options, loads=[load_id])

    # A merge commits its metrics with its data, so a step that failed afterwards can log on retry.
    df = warehouse.read(table)
    if COUNTS not in warehouse.version(table).side_outputs:
        return _count_all_as_inserted(df)
    row_count = df.agg(count("*")).scalar()
    return warehouse.side_output(table, COUNTS).withColumn("row_count", row_count)


def _count_all_as_inserted(df: DataFrame) -> DataFrame:
    row_count = count("*")
    zero = lit(0).cast("bigint")
    return df.agg(row_count, row_count, zero, zero, row_count).toDF(
        *MERGE_METRICS, "row_count"
    )
