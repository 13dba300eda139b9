"""Helpers for replacing a join with a union and a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def placeholder_rows(
    spark: SparkSession, group_col: str, groups: Iterable[str]
) -> DataFrame:
    """Return one row per group to union with the data, so that empty groups are still reported."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(groups))).alias(group_col)
    )
