"""Ordered window functions for groups too large for one task.

A Spark window sends an entire group to one task. These functions range-partition the rows by sort
order into roughly equal partitions, evaluate the window within each one, and then apply a
carryover from the preceding partitions. Only the first group in a partition can have started in an
earlier one, so there is at most one carryover per partition and they can always be broadcast.

Rows that tie on all ordering columns share a partition, so pre-aggregate large ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from forecourt.functions.measures import or_zero
from forecourt.operators.skew import join_on
from forecourt.sources.scratch import ScratchSpace

_PARTITION_ID_COLUMN = "_slice"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `amounts`."""
    partitioned = _range_partition(df, group_cols, order_cols, scratch)
    group_window = Window.partitionBy(*group_cols).orderBy(_PARTITION_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_sums = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
    )
    carryover = (
        partitioned.groupBy(_PARTITION_ID_COLUMN, *group_cols)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumn(
            "_inherited", when(row_number().over(group_window) > 1, preceding_sums)
        )
    )
    partition_window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_cols).orderBy(
        *order_cols
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {
        name: or_zero(F.sum(amount).over(running_window))
        + or_zero(f"_inherited.{name}")
        for name, amount in amounts.items()
    }
    return _apply_partition_carryover(partitioned, carryover, group_cols, columns)


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a struct of the previous row's `order_cols`, or null for the first row in a group."""
    partitioned = _range_partition(df, group_cols, order_cols, scratch)
    sort_key = struct(*order_cols)
    carryover = (
        partitioned.groupBy(_PARTITION_ID_COLUMN, *group_cols)
        .agg(F.max(sort_key).alias("_last"))
        .withColumn(
            "_inherited",
            lag("_last").over(
                Window.partitionBy(*group_cols).orderBy(_PARTITION_ID_COLUMN)
            ),
        )
    )
    local_lag = lag(sort_key).over(
        Window.partitionBy(_PARTITION_ID_COLUMN, *group_cols).orderBy(*order_cols)
    )
    return _apply_partition_carryover(
        partitioned,
        carryover,
        group_cols,
        {output_col: coalesce(local_lag, "_inherited")},
    )


def _range_partition(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    scratch: ScratchSpace,
) -> DataFrame:
    # Stage the result because range boundaries are sampled and can differ between evaluations.
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return scratch.stage(
        partitioned.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
    )


def _apply_partition_carryover(
    partitioned: DataFrame,
    carryover: DataFrame,
    group_cols: Sequence[str],
    columns: dict[str, Column],
) -> DataFrame:
    corrections = carryover.select(
        _PARTITION_ID_COLUMN, *group_cols, "_inherited"
    ).dropna(subset="_inherited")
    joined = join_on(
        partitioned,
        broadcast(corrections),
        [_PARTITION_ID_COLUMN, *group_cols],
        "left",
        null_safe=True,
    )
    return joined.withColumns(columns).drop(_PARTITION_ID_COLUMN, "_inherited")
