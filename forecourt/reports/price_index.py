"""A monthly price index that controls for changes in model and dealer mix.

Log price is decomposed into model, dealer and month effects by backfitting: each iteration sets
each effect in turn to the mean residual after subtracting the other two.

The number of dealers grows with the business, while the model-by-month grid does not. Sales are
therefore pre-aggregated per dealer and grid cell and repartitioned by dealer once. Each iteration
fits the dealer effects within those partitions, so only grid-level data moves between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    min_by,
    struct,
)

from forecourt.functions.dates import has_valid_month
from forecourt.functions.measures import is_priced, rev_per_unit
from forecourt.operators.keys import with_sparse_keys
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

_MONTH_COLUMNS = ["sale_year", "sale_month"]
_MODEL_MONTH_COLUMNS = ["model_id", *_MONTH_COLUMNS]


def compute_price_index(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute each month's count of priced sales and price index (earliest month = 100)."""
    scratch = ScratchSpace(sales.sparkSession)
    valid_sales = sales.filter(is_priced() & has_valid_month()).dropna(
        subset=["model_id", "dealer_id"]
    )
    agg_exprs = [count("*").alias("sale_rows"), avg(log(rev_per_unit())).alias("price")]
    grid = scratch.stage(
        with_sparse_keys(
            valid_sales.groupBy(*_MODEL_MONTH_COLUMNS).agg(*agg_exprs), "cell"
        )
    )
    dealer_cells = (
        lookup_join(
            valid_sales,
            grid.select(*_MODEL_MONTH_COLUMNS, "cell"),
            _MODEL_MONTH_COLUMNS,
            "inner",
        )
        .groupBy("dealer_id", "cell")
        .agg(*agg_exprs)
        .repartition("dealer_id")
        .sortWithinPartitions("dealer_id")
        .persist()
    )
    try:
        grid = _fit_model_effects(grid.withColumn("month", lit(0.0)))
        for _ in range(num_iterations):
            grid = scratch.stage(
                _fit_model_effects(
                    _fit_month_effects(_remove_dealer_effects(grid, dealer_cells))
                )
            )
    finally:
        dealer_cells.unpersist()
    base_effect = grid.agg(min_by("month", struct(*_MONTH_COLUMNS))).scalar()
    return (
        grid.groupBy(*_MONTH_COLUMNS)
        .agg(F.sum("sale_rows").alias("sale_rows"), any_value("month").alias("month"))
        .select(
            *_MONTH_COLUMNS,
            "sale_rows",
            (100 * exp(col("month") - base_effect)).alias("price_index"),
        )
    )


def _remove_dealer_effects(grid: DataFrame, dealer_cells: DataFrame) -> DataFrame:
    """Refit the dealer effects and subtract them from each grid cell's mean log price."""
    effects = grid.select("cell", expr("model + month").alias("explained"))
    adjusted_prices = (
        lookup_join(dealer_cells, effects, ["cell"])
        .withColumn("dealer", _weighted_mean("price - explained", "dealer_id"))
        .groupBy("cell")
        .agg(_weighted_mean("price - dealer").alias("price"))
    )
    return adjusted_prices.join(grid.drop("price"), "cell", "left")


def _fit_month_effects(grid: DataFrame) -> DataFrame:
    return grid.withColumn("month", _weighted_mean("price - model", *_MONTH_COLUMNS))


def _fit_model_effects(grid: DataFrame) -> DataFrame:
    return grid.withColumn("model", _weighted_mean("price - month", "model_id"))


def _weighted_mean(value_expr: str, *partition_cols: str) -> Column:
    """Return the mean weighted by `sale_rows`: over `partition_cols` if given, else an aggregate."""
    weighted_sum = F.sum(expr(f"({value_expr}) * sale_rows"))
    total_weight = F.sum("sale_rows")
    if not partition_cols:
        return weighted_sum / total_weight
    window = Window.partitionBy(*partition_cols)
    return weighted_sum.over(window) / total_weight.over(window)
