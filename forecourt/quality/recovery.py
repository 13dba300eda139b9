"""Impute missing ids from a sale's other columns, so that fewer facts get a null key."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, max_by, struct, when

from forecourt.functions.dates import sale_date
from forecourt.functions.text import is_blank
from forecourt.operators.skew import lookup_join_all
from forecourt.sources.files import unique_name
from forecourt.sources.parquet import query_path
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def recover_ids(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Impute missing ids, write the sales to a new bronze folder, and read them back.

    A null or blank id takes the strict majority value among sales that have an id and share its
    lookup key: the branch and dealer names for a branch, the name for a dealer, and the calendar
    date for a date. `recovered` lists the imputed columns.
    """
    key_cols = {id_col: f"_{id_col}_clue" for id_col in _get_recovery_keys()}
    keyed_sales = sales.withColumns(
        {key_cols[name]: key_expr for name, key_expr in _get_recovery_keys().items()}
    )
    is_recoverable = {
        name: is_blank(name) & isnotnull(f"_usual_{name}") for name in key_cols
    }
    recovered_ids = {
        name: when(is_recoverable[name], col(f"_usual_{name}")).otherwise(col(name))
        for name in key_cols
    }
    recovered_col_names = concat_ws(
        ",", *(when(is_recoverable[name], name) for name in key_cols)
    )

    path = warehouse.path("bronze", unique_name("recovered"))
    with ScratchSpace(warehouse.spark) as scratch:
        majority_ids = scratch.stage_all(
            *(_get_majority_ids(keyed_sales, *pair) for pair in key_cols.items())
        )
        # Join only the few sales with a missing id. The rest are copied without a shuffle.
        has_missing_id = (
            is_blank("branch_id") | is_blank("dealer_id") | is_blank("date_id")
        )
        repaired = (
            lookup_join_all(
                scratch.stage(keyed_sales.filter(has_missing_id)),
                dict(zip(key_cols.values(), majority_ids)),
            )
            .withColumns(recovered_ids | {"recovered": recovered_col_names})
            .select(*sales.columns, "recovered")
        )
        repaired.union(
            sales.filter(~has_missing_id).select("*", lit(""))
        ).write.parquet(path)
    log.info("the sales with restored ids are in %s", path)
    return query_path(warehouse.spark, path)


def _get_recovery_keys() -> dict[str, Column]:
    """Return the lookup key expression for each id column; it is null for unusable inputs."""
    has_dealer = ~is_blank("dealer_name")
    has_branch = ~is_blank("branch_name")
    return {
        "branch_id": when(
            has_branch & has_dealer, struct("branch_name", "dealer_name")
        ),
        "dealer_id": when(has_dealer, col("dealer_name")),
        "date_id": sale_date(),
    }


def _get_majority_ids(sales: DataFrame, id_col: str, key_col: str) -> DataFrame:
    id_counts = (
        sales.filter(isnotnull(key_col) & ~is_blank(id_col))
        .groupBy(key_col, id_col)
        .count()
    )
    return (
        id_counts.groupBy(key_col)
        .agg(
            max_by(id_col, "count").alias(f"_usual_{id_col}"),
            (2 * F.max("count") > F.sum("count")).alias("is_majority"),
        )
        .filter("is_majority")
        .drop("is_majority")
    )
