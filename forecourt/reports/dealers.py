"""Dealer revenue reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from forecourt.functions.dates import sale_date
from forecourt.functions.measures import is_priced, or_zero, total, sum_columns
from forecourt.operators.ordered import running_totals
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace


def compute_running_revenue(sales: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Compute each dealer's daily, year-to-date and trailing calendar-day revenue."""
    # Pre-aggregate by day so that window size is bounded by the date range, not by sales volume.
    daily_revenue = (
        sales.select("dealer_id", sale_date().alias("sale_date"), "revenue")
        .dropna(subset=["dealer_id", "sale_date"])
        .groupBy("dealer_id", "sale_date")
        .agg(total("revenue").alias("day_revenue"))
    )
    dealer_window = Window.partitionBy("dealer_id").orderBy(unix_date("sale_date"))
    trailing_window = dealer_window.rangeBetween(1 - trailing_days, 0)
    ytd_window = Window.partitionBy("dealer_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    # In this order the second window reuses the shuffle of the first.
    return (
        daily_revenue.withColumn(
            "trailing_revenue", F.sum("day_revenue").over(trailing_window)
        )
        .withColumn("ytd_revenue", F.sum("day_revenue").over(ytd_window))
        .select(*daily_revenue.columns, "ytd_revenue", "trailing_revenue")
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank dealers with positive revenue and compute their individual and cumulative shares."""
    scratch = ScratchSpace(sales.sparkSession)
    revenue = col("revenue")
    dealer_totals = scratch.stage(
        sales.dropna(subset="dealer_id")
        .groupBy("dealer_id")
        .agg(*sum_columns("revenue"))
        .filter(revenue > 0)
    )
    increments = {
        "dealers_so_far": col("count"),
        "revenue_so_far": revenue * col("count"),
    }
    revenue_counts = dealer_totals.groupBy(revenue).count()
    cumulative_totals = running_totals(
        revenue_counts, [], [revenue.desc()], increments, scratch
    )
    total_revenue = dealer_totals.agg(F.sum(revenue)).scalar()
    return lookup_join(dealer_totals, cumulative_totals, ["revenue"], "inner").select(
        "dealer_id",
        revenue,
        (col("dealers_so_far") - col("count") + 1).alias("place"),
        (revenue / total_revenue).alias("revenue_share"),
        (col("revenue_so_far") / total_revenue).alias("cumulative_share"),
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Compute each dealer's year-over-year price-volume-mix bridge from its priced sales.

    Restricting `revenue_before` to models sold in both years gives `kept_before`. The current
    year's total units (volume), units per model (mix) and prices are then applied in turn to these
    retained models. Adding the new models gives `revenue`.
    """
    year = col("sale_year").cast("bigint")
    yearly_totals = (
        sales.filter(is_priced())
        .dropna(subset=["dealer_id", "model_id", "sale_year"])
        .groupBy("dealer_id", "model_id", "sale_year")
        .agg(*sum_columns("revenue", "units_sold"))
    )
    # Emit each total twice: for its own year, and as the prior-year value for the next.
    exploded = yearly_totals.select(
        "*", posexplode(array(year, year + 1)).alias("is_before", "year")
    )
    model_yoy = exploded.groupBy("dealer_id", "model_id", "year").agg(
        *(
            F.sum(when(col("is_before") == is_prior, col(name))).alias(
                f"{name}{suffix}"
            )
            for is_prior, suffix in enumerate(("", "_before"))
            for name in ("revenue", "units_sold")
        )
    )

    def sum_retained(value: Column) -> Column:
        return total(when(isnotnull("revenue") & isnotnull("revenue_before"), value))

    revenue = col("revenue")
    prior_revenue = col("revenue_before")
    units = col("units_sold").cast("double")
    prior_units = col("units_sold_before")
    after_volume = try_divide(
        sum_retained(prior_revenue) * sum_retained(units), sum_retained(prior_units)
    )
    return (
        model_yoy.groupBy("dealer_id", col("year").try_cast("int").alias("sale_year"))
        .agg(
            F.sum(prior_revenue).alias("revenue_before"),
            sum_retained(prior_revenue).alias("kept_before"),
            or_zero(after_volume).alias("after_volume"),
            sum_retained(units * prior_revenue / prior_units).alias("after_mix"),
            sum_retained(revenue).alias("after_price"),
            F.sum(revenue).alias("revenue"),
        )
        .dropna(subset=["revenue_before", "revenue"])
    )
