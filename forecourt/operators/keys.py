"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from forecourt.functions.measures import or_zero
from forecourt.operators.ordered import running_totals
from forecourt.sources.scratch import ScratchSpace


def next_key(key_col: str) -> Column:
    """Return an aggregate expression for the maximum key plus 1, or 1 if there are no keys."""
    return or_zero(F.max(key_col)) + 1


def with_sparse_keys(df: DataFrame, key_col: str, start: int = 1) -> DataFrame:
    """Assign non-consecutive keys from `start` without a shuffle, using one range per partition.

    The keys depend on the partitioning, so write the result and read it back before using them.
    """
    return df.withColumn(key_col, monotonically_increasing_id() + start)


def with_dense_keys(
    df: DataFrame,
    key_col: str,
    scratch: ScratchSpace,
    start: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive keys from `start` within each group, ordered by the remaining columns.

    The keys are deterministic, at the cost of a distributed sort.
    """
    order_cols = [name for name in df.columns if name not in by]
    numbered = running_totals(df, by, order_cols, {key_col: lit(1)}, scratch)
    return numbered.withColumn(key_col, col(key_col) + (start - 1))
