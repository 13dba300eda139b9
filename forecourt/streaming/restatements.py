"""Maintain monthly dealer totals as incoming records restate earlier sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.logic import any_null
from forecourt.functions.measures import sum_columns
from forecourt.operators.merge import filter_by_keys
from forecourt.operators.stacking import union_by_name
from forecourt.schema import SALE_IDS
from forecourt.session import run_in_parallel
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import append_batch, start

MONTHLY_TABLE = "dealer_monthly_sales"
SALE_VERSIONS = "silver/sale_versions"
NULL_ID_ARRIVALS = f"set_aside/{MONTHLY_TABLE}/arrivals"

_DEALER_MONTH_COLUMNS = ["dealer_id", "sale_year", "sale_month"]
_VERSION_ORDER = ["landed_at", "revenue", "units_sold", "sale_year", "sale_month"]


def track_monthly_sales(
    history: DataFrame,
    incoming_sales: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each dealer's monthly sales count, revenue and units, initialized from `history`.

    The most recently landed version of each sale is used, with ties broken by the highest values.
    It retracts the previous contribution of the same four ids: either an earlier streamed version
    or all matching history rows, regardless of month. Sales with a null id are quarantined. The
    history must not change between runs.

    Each micro-batch writes only its own sale versions and the totals, which are committed with its
    batch id. A batch replayed after a restart is therefore never added or retracted twice.
    """
    valid_history = history.dropna(subset=SALE_IDS)
    if not warehouse.exists(MONTHLY_TABLE):
        side_outputs = {"null_id": history.filter(any_null(SALE_IDS))}
        warehouse.publish(
            MONTHLY_TABLE,
            _aggregate_deltas(_to_signed_deltas(valid_history, 1)),
            side_outputs=side_outputs,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"micro_batch_{batch_id}"
        versions_path = warehouse.path(SALE_VERSIONS)
        if load_id in warehouse.version(MONTHLY_TABLE).loads:
            return
        latest_version = F.max(struct(*_VERSION_ORDER)).alias("version")
        latest_df = (
            batch_df.dropna(subset=SALE_IDS).groupBy(*SALE_IDS).agg(latest_version)
        )
        rejected_df = batch_df.filter(any_null(SALE_IDS))
        run_in_parallel(
            warehouse.spark,
            [
                lambda: append_batch(latest_df, versions_path, batch_id),
                lambda: append_batch(
                    rejected_df, warehouse.path(NULL_ID_ARRIVALS), batch_id
                ),
            ],
        )
        with ScratchSpace(warehouse.spark) as scratch:
            deltas = _compute_deltas(
                warehouse.spark.read.parquet(versions_path),
                batch_id,
                valid_history,
                scratch,
            )
            updated_totals = _aggregate_deltas(
                union_by_name(warehouse.read(MONTHLY_TABLE), deltas)
            )
            warehouse.publish(MONTHLY_TABLE, updated_totals, loads=[load_id])
        warehouse.discard_superseded()

    return start(
        incoming_sales.writeStream.foreachBatch(process_batch),
        warehouse,
        MONTHLY_TABLE,
        every,
    )


def _compute_deltas(
    versions: DataFrame, batch_id: int, history: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the additions and retractions that one micro-batch applies to the totals."""
    batch_col = col("micro_batch")
    version_col = col("version")
    affected_sales = scratch.stage(
        filter_by_keys(versions, versions.filter(batch_col == batch_id), SALE_IDS)
        .groupBy(*SALE_IDS)
        .agg(
            F.max(version_col).alias("now"),
            F.max(when(batch_col < batch_id, version_col)).alias("before"),
        )
    )
    first_seen_sales = affected_sales.filter(isnull("before"))
    return union_by_name(
        _to_signed_deltas(affected_sales.select("dealer_id", "now.*"), 1),
        _to_signed_deltas(
            affected_sales.filter(isnotnull("before")).select("dealer_id", "before.*"),
            -1,
        ),
        _to_signed_deltas(filter_by_keys(history, first_seen_sales, SALE_IDS), -1),
    )


def _to_signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    factor = lit(sign).cast("bigint")
    measures = ((factor * col(name)).alias(name) for name in ("revenue", "units_sold"))
    return sales.select(*_DEALER_MONTH_COLUMNS, factor.alias("sale_rows"), *measures)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    monthly_totals = deltas.groupBy(*_DEALER_MONTH_COLUMNS).agg(
        *sum_columns("sale_rows", "revenue", "units_sold")
    )
    return monthly_totals.filter("sale_rows > 0")
