"""Branch sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    desc_nulls_last,
    months_between,
    row_number,
    trunc,
    try_divide,
)

from forecourt.functions.dates import sale_date
from forecourt.functions.measures import sum_columns
from forecourt.operators.skew import lookup_join
from forecourt.schema import BRANCH
from forecourt.sources.scratch import ScratchSpace


def get_branch_names(sales: DataFrame, branch_id: str) -> DataFrame:
    """Return the distinct names recorded for a branch."""
    return (
        sales.filter(col("branch_id") == branch_id)
        .select(*BRANCH.member_columns)
        .distinct()
    )


def sum_units_per_year(sales: DataFrame) -> DataFrame:
    """Sum units by branch name and year (batch or streaming). All-null groups sum to null."""
    total_units = F.sum("units_sold").alias("total_units_sold")
    return sales.groupBy("branch_name", "sale_year").agg(total_units)


def sort_by_year_and_units(yearly_units: DataFrame) -> DataFrame:
    """Sort the output of `sum_units_per_year` by year ascending, then units descending."""
    return yearly_units.orderBy(
        asc_nulls_first("sale_year"), desc_nulls_last("total_units_sold")
    )


def get_top_branches_per_year(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top branches by units sold, with their yearly share. Ties share a rank."""
    units_col = "total_units_sold"
    valid_sales = sales.dropna(subset=["branch_id", "sale_year"]).withColumnRenamed(
        "units_sold", units_col
    )
    scratch = ScratchSpace(sales.sparkSession)
    branch_totals = scratch.stage(
        valid_sales.groupBy("sale_year", "branch_id").agg(*sum_columns(units_col))
    )
    year_totals = branch_totals.groupBy("sale_year").agg(
        F.sum(units_col).alias("year_units")
    )
    # Rank distinct totals instead of branches, since any number of branches may tie. Spark
    # applies the row_number limit before the shuffle, so no task receives a whole year.
    rank_window = Window.partitionBy("sale_year").orderBy(desc(units_col))
    top_totals = scratch.stage(
        branch_totals.groupBy("sale_year", units_col)
        .count()
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn("place", F.sum("count").over(rank_window) - col("count") + 1)
        .filter(col("place") <= top_n)
        .join(year_totals, "sale_year")
    )
    return lookup_join(
        branch_totals, top_totals, ["sale_year", units_col], "inner"
    ).select(
        "sale_year",
        "branch_id",
        units_col,
        col("place").cast("int"),
        try_divide(units_col, "year_units").alias("year_share"),
    )


def compute_cohort_activity(sales: DataFrame) -> DataFrame:
    """Compute monthly active branches and revenue per cohort (the month of a branch's first sale)."""
    monthly_revenue = (
        sales.select("branch_id", trunc(sale_date(), "month").alias("month"), "revenue")
        .dropna(subset=["branch_id", "month"])
        .groupBy("branch_id", "month")
        .agg(*sum_columns("revenue"))
    )
    # In both windows, each partition has at most one row per calendar month.
    activity = (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("branch_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_branches"), *sum_columns("revenue"))
    )
    cohort_size = F.max("active_branches").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_branches", cohort_size).select(
        "cohort_month", "months_since", "active_branches", "cohort_branches", "revenue"
    )
