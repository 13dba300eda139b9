"""Size estimates for choosing a join strategy. None of them triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.session import get_shuffle_partitions

HASHED_BYTES_PER_TASK = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which is very large if size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the session's auto-broadcast join threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def hint_hash_join_if_fits(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with few rows per key, if its partitions are small.

    This avoids sorting the other side. Larger tables use a sort-merge join, which can spill.
    """
    max_bytes = HASHED_BYTES_PER_TASK * get_shuffle_partitions(table.sparkSession)
    return table.hint("shuffle_hash") if estimated_bytes(table) <= max_bytes else table
