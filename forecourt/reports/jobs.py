"""Entry points for report jobs that read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.date_calendar import build_calendar
from forecourt.reports import branches, dealers, deliveries, prices, sales, star
from forecourt.reports.price_index import compute_price_index
from forecourt.schema import DATE, DEALER, GOLD_TABLES, MODEL
from forecourt.sources.data_folder import DataFolder


def sales_on_date(
    spark: SparkSession, data_dir: str, date_id: str = "DT01246"
) -> DataFrame:
    """Return all raw sales for one booking date."""
    return sales.filter_by_date_id(DataFolder(spark, data_dir).bronze(), date_id)


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and unit price by day, month and year, with a grand total."""
    return sales.build_calendar_rollup(DataFolder(spark, data_dir).bronze())


def monthly_make_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly units, market share and year-over-year growth for each make."""
    return sales.compute_make_share_and_growth(DataFolder(spark, data_dir).bronze())


def branch_lookup(
    spark: SparkSession, data_dir: str, branch_id: str = "BR2332"
) -> DataFrame:
    """Return the distinct names recorded for a branch."""
    return branches.get_branch_names(DataFolder(spark, data_dir).bronze(), branch_id)


def units_by_branch_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by branch name and year, sorted by year and then by units descending."""
    yearly_units = branches.sum_units_per_year(DataFolder(spark, data_dir).bronze())
    return branches.sort_by_year_and_units(yearly_units)


def top_branches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten branches by units sold, including ties."""
    return branches.get_top_branches_per_year(DataFolder(spark, data_dir).bronze())


def branch_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly branch retention and revenue, with cohorts defined by first sale month."""
    return branches.compute_cohort_activity(DataFolder(spark, data_dir).bronze())


def dealer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's daily, year-to-date and trailing 28-day revenue."""
    return dealers.compute_running_revenue(DataFolder(spark, data_dir).bronze())


def dealer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute yearly dealer revenue changes to dropped models, volume, mix, price and new models."""
    return dealers.compute_revenue_bridge(DataFolder(spark, data_dir).bronze())


def dealer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dealers by revenue and compute the cumulative revenue share at each rank."""
    return dealers.compute_revenue_concentration(DataFolder(spark, data_dir).bronze())


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit price by make and year."""
    return prices.estimate_price_quantiles(DataFolder(spark, data_dir).bronze())


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales whose unit price is an outlier relative to their model's median."""
    return prices.find_price_outliers(DataFolder(spark, data_dir).bronze())


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for model and dealer mix."""
    return compute_price_index(DataFolder(spark, data_dir).bronze())


def late_sales_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales months affected by each batch and how late their rows arrived."""
    return deliveries.compute_lateness_by_batch(
        DataFolder(spark, data_dir).deliveries()
    )


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's name history, with the batch range in which each name was valid."""
    return deliveries.build_name_history(
        DataFolder(spark, data_dir).deliveries(), DEALER
    )


def sales_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new measures for each restatement in the deliveries."""
    return deliveries.find_restatements(DataFolder(spark, data_dir).deliveries())


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star schema as a single denormalized table."""
    return star.export_flat(DataFolder(spark, data_dir).warehouse(*GOLD_TABLES))


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored fact table by dealer and model category, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return star.build_revenue_cube(data.fact(), data.dimensions(DEALER, MODEL))


def star_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored fact revenue and units by quarter, using a calendar built from the raw sales."""
    data = DataFolder(spark, data_dir)
    calendar = build_calendar(data.all_sales(), data.warehouse(DATE.table))
    return star.aggregate_quarterly_sales(data.fact(), calendar)


def star_top_models_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's top three models by revenue from the stored star schema."""
    data = DataFolder(spark, data_dir)
    return star.get_top_models_per_dealer(data.fact(), data.dimensions(DEALER, MODEL))
