"""Sales reports by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from forecourt.functions.dates import has_valid_month
from forecourt.functions.logic import any_null, grain_label
from forecourt.functions.measures import sum_columns

# Indexed by grouping_id() of a rollup over year, month and day.
CALENDAR_GRAINS = {0b000: "day", 0b001: "month", 0b011: "year", 0b111: "total"}


def filter_by_date_id(sales: DataFrame, date_id: str) -> DataFrame:
    """Return sales with the given date id. The predicate is pushed down to the Parquet scan."""
    return sales.filter(col("date_id") == date_id)


def build_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up row count, revenue, units and unit price by day, month and year, with a grand total.

    Dates are not validated. To avoid bias, unit price uses only rows with both measures present.
    """
    date_cols = ["sale_year", "sale_month", "sale_day"]
    has_measures = ~any_null(["revenue", "units_sold"])
    # Pre-aggregate by day, because a rollup duplicates its input once per grain.
    daily_totals = sales.groupBy(*date_cols).agg(
        count("*").alias("sale_rows"),
        *sum_columns("revenue", "units_sold"),
        F.sum(when(has_measures, col("revenue"))).alias("priced_revenue"),
        F.sum(when(has_measures, col("units_sold"))).alias("priced_units"),
    )
    return (
        daily_totals.rollup(*date_cols)
        .agg(
            grain_label(CALENDAR_GRAINS).alias("grain"),
            *sum_columns("sale_rows", "revenue", "units_sold"),
            try_divide(F.sum("priced_revenue"), F.sum("priced_units")).alias(
                "rev_per_unit"
            ),
        )
        .select(
            "grain", *date_cols, "sale_rows", "revenue", "units_sold", "rev_per_unit"
        )
    )


def compute_make_share_and_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly units, market share and year-over-year growth for each make."""
    month_cols = ["sale_year", "sale_month"]
    units = col("units_sold")
    monthly_units = (
        sales.filter(has_valid_month())
        .groupBy("product_name", *month_cols)
        .agg(*sum_columns("units_sold"))
    )
    market_totals = monthly_units.groupBy(*month_cols).agg(
        F.sum(units).alias("market_units")
    )
    prior_year_window = (
        Window.partitionBy("product_name", "sale_month")
        .orderBy(col("sale_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    prior_units = col("units_year_before")
    return (
        monthly_units.join(market_totals, month_cols)
        .select(
            "product_name",
            *month_cols,
            units,
            try_divide(units, "market_units").alias("month_share"),
            F.max(units).over(prior_year_window).alias("units_year_before"),
        )
        .withColumn("growth", try_divide(units - prior_units, prior_units))
    )
