"""Forecast next year's monthly unit sales per make.

Monthly sales are noisy per make but stable for the whole market, so the forecast is top-down: the
market is forecast from its seasonality and growth, then allocated to makes. The model is backtested
on the last year of history. Makes for which it does not beat the seasonal naive baseline (repeating
the previous year's months) fall back to that baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from forecourt.functions.dates import has_valid_month
from forecourt.functions.measures import or_zero, total
from forecourt.sources.scratch import ScratchSpace

# Exponential decay factor: the weight of each year relative to the following year.
DECAY = 0.7
# Shrinkage prior: a make's own seasonality gets half weight at this many expected units in a month.
SEASON_PRIOR_UNITS = 5000
# A month is an outlier if its peak ratio exceeds this multiple of its highest in any other year.
OUTLIER_RATIO = 4
# Smoothing term added to a month's units and its year's median, since small counts are noisy.
NOISE_UNITS = 10

_MAKE_MONTH_KEYS = ["product_name", "sale_month"]


def forecast_units(sales_df: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual units for each month of `year`, per make seen in earlier years.

    The forecast uses only data from before `year`.
    """
    scratch = ScratchSpace(sales_df.sparkSession)
    monthly_df = scratch.stage(
        sales_df.filter(has_valid_month() & (col("sale_year") <= year))
        .dropna(subset="product_name")
        .groupBy(
            *_MAKE_MONTH_KEYS, (year - col("sale_year").cast("bigint")).alias("age")
        )
        .agg(total("units_sold").alias("units"))
    )
    history_df = scratch.stage(
        _cap_outliers(_fill_missing_months(monthly_df.filter("age > 0")))
    )
    train_df = history_df.filter("age > 1").withColumn("age", col("age") - 1)
    forecast_df, backtest_df = scratch.stage_all(
        _forecast_by_make(history_df), _forecast_by_make(train_df)
    )

    def sum_units_at_age(age: int) -> Column:
        return total(when(col("age") == age, col("units")))

    def sum_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(or_zero(prediction_col) - col("last_year"))).over(
            _make_window()
        )

    baseline_df = history_df.groupBy(*_MAKE_MONTH_KEYS).agg(
        sum_units_at_age(1).alias("last_year"), sum_units_at_age(2).alias("before")
    )
    actual_df = monthly_df.filter("age = 0").select(
        *_MAKE_MONTH_KEYS, col("units").alias("actual_units")
    )
    beats_baseline = sum_absolute_error("tried") + 1 <= sum_absolute_error("before")
    forecast = when(beats_baseline, or_zero("forecast")).otherwise(col("last_year"))
    return (
        baseline_df.join(forecast_df, _MAKE_MONTH_KEYS, "left")
        .join(
            backtest_df.withColumnRenamed("forecast", "tried"), _MAKE_MONTH_KEYS, "left"
        )
        .join(actual_df, _MAKE_MONTH_KEYS, "left")
        .withColumns(
            {"actual_units": or_zero("actual_units"), "forecast_units": forecast}
        )
        .select(*_MAKE_MONTH_KEYS, "actual_units", "forecast_units")
    )


def _fill_missing_months(monthly_df: DataFrame) -> DataFrame:
    """Expand each make and year to 12 months, setting missing or net-negative units to 0."""
    units_by_month = map_from_entries(collect_list(struct("sale_month", "units")))
    return (
        monthly_df.groupBy("product_name", "age")
        .agg(units_by_month.alias("units"))
        .withColumn("sale_month", explode(sequence(lit(1), lit(12))))
        .withColumn("units", greatest(col("units")[col("sale_month")], lit(0.0)))
    )


def _cap_outliers(history_df: DataFrame) -> DataFrame:
    """Cap outlier months (e.g. from duplicated sales) at their highest peak ratio in other years.

    The peak ratio is a month's units relative to its year's median. Peaks that recur in another
    year, or that have no reference year to compare against, are left unchanged.
    """
    units = col("units")
    year_window = Window.partitionBy("product_name", "age")
    smoothed_median = percentile(units, 0.5).over(year_window) + NOISE_UNITS
    # A year with almost no sales outside its top month is a typo, so it can't serve as a reference.
    off_peak_units = F.sum(units).over(year_window) - F.max(units).over(year_window)
    is_reference_year = 10 * col("size") > F.max("size").over(_make_window())
    peaks_df = (
        history_df.withColumns({"level": smoothed_median, "size": off_peak_units})
        .withColumn("peak", greatest((units + NOISE_UNITS) / col("level"), lit(1.0)))
        .withColumn("known_peak", when(is_reference_year, col("peak")))
    )
    preceding_window = Window.partitionBy(*_MAKE_MONTH_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    other_year_windows = preceding_window.orderBy("age"), preceding_window.orderBy(
        desc("age")
    )
    reference_peak = greatest(
        *(F.max("known_peak").over(window) for window in other_year_windows)
    )
    is_outlier = col("peak") > OUTLIER_RATIO * reference_peak
    capped_units = when(
        is_outlier, reference_peak * col("level") - NOISE_UNITS
    ).otherwise(units)
    return peaks_df.select(*_MAKE_MONTH_KEYS, "age", capped_units.alias("units"))


def _forecast_by_make(history_df: DataFrame) -> DataFrame:
    """Forecast each make and month as market forecast * market share * the make's seasonal index."""
    weighted_units_df = history_df.groupBy(*_MAKE_MONTH_KEYS).agg(
        F.sum(_recency_weight() * col("units")).alias("sold")
    )
    market_share = try_divide(
        F.sum("sold").over(_make_window()), F.sum("market_sold").over(_make_window())
    )
    expected_units = market_share * col("market_sold")
    seasonal_index = (col("sold") + SEASON_PRIOR_UNITS) / (
        expected_units + SEASON_PRIOR_UNITS
    )
    forecast = col("market_forecast") * market_share * seasonal_index
    return weighted_units_df.join(_forecast_market(history_df), "sale_month").select(
        *_MAKE_MONTH_KEYS, forecast.alias("forecast")
    )


def _forecast_market(history_df: DataFrame) -> DataFrame:
    """Return the market's recency-weighted historical units and forecast per calendar month."""
    units = col("units")
    market_df = (
        history_df.groupBy("sale_month", "age")
        .agg(F.sum(units).alias("units"))
        .filter(units > 0)
    )
    prior_year_window = (
        Window.partitionBy("sale_month").orderBy("age").rangeBetween(1, 1)
    )
    year_over_year_df = market_df.withColumn(
        "before", F.sum(units).over(prior_year_window)
    ).dropna()
    # Down-weight low-volume months (e.g. from mistyped years) in the growth and level estimates.
    growth_weight = ceil(_recency_weight() * least(units, "before"))
    median_growth = year_over_year_df.agg(
        percentile(units / col("before"), 0.5, growth_weight)
    ).scalar()
    # Decay faster in a shrinking market, which keeps both powers finite at any age.
    growth = col("growth")
    decay = DECAY * least(growth, lit(1.0))
    weight, growth_adjusted_weight = (
        sqrt(units) * F.pow(base, "age") for base in (decay, decay / growth)
    )
    return (
        market_df.withColumn("growth", coalesce(median_growth, lit(1.0)))
        .groupBy("sale_month")
        .agg(
            F.sum(_recency_weight() * units).alias("market_sold"),
            try_divide(F.sum(weight * units), F.sum(growth_adjusted_weight)).alias(
                "market_forecast"
            ),
        )
    )


def _recency_weight() -> Column:
    return F.pow(DECAY, "age")


def _make_window() -> WindowSpec:
    return Window.partitionBy("product_name")
