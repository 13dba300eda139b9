"""Profile the size, cardinality and skew of an extract before loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from forecourt.functions.logic import any_null
from forecourt.functions.measures import total, sum_columns
from forecourt.operators.stacking import placeholder_rows, union_by_name
from forecourt.schema import DIMENSIONS, SALE_IDS

# 2**14 registers give distinct counts a standard error of about 0.8%.
SKETCH_LOG_REGISTERS = 14
# Pre-merge the per-partition sketches into this many buckets so no single task merges them all.
SKETCH_BUCKETS = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count and range of each string or integer column.

    For strings, the range is of their lengths. Each column is aggregated separately, so a
    columnar file is still read only once in total.
    """

    def count_values(name: str, dtype: str) -> DataFrame:
        size = length(name) if dtype == "string" else col(name)
        value_counts = (
            df.groupBy(name).count().select(lit(name), "count", size.cast("bigint"))
        )
        return value_counts.toDF("column_name", "count", "size")

    placeholders = placeholder_rows(df.sparkSession, "column_name", df.columns)
    return (
        union_by_name(
            placeholders, *(count_values(name, dtype) for name, dtype in df.dtypes)
        )
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total(when(isnull("size"), col("count"))).alias("null_count"),
            count("size").alias("distinct_count"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )


def estimate_member_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct ids and id combinations per year using HyperLogLog sketches."""
    id_cols_by_metric = {
        "branches": ["branch_id"],
        "dealers": ["dealer_id"],
        "dates": ["date_id"],
        "models": ["model_id"],
        "grains": SALE_IDS,
    }

    def build_sketch(id_cols: list[str]) -> Column:
        return hll_sketch_agg(
            when(~any_null(id_cols), xxhash64(*id_cols)), SKETCH_LOG_REGISTERS
        )

    partial_sketches = sales.groupBy("sale_year", _sketch_bucket()).agg(
        count("*").alias("sale_rows"),
        *(
            build_sketch(id_cols).alias(name)
            for name, id_cols in id_cols_by_metric.items()
        ),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in id_cols_by_metric
    ]
    return partial_sketches.groupBy("sale_year").agg(
        *sum_columns("sale_rows"), *estimates
    )


def find_frequent_ids(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all ids that appear in more than `min_share` of rows, and none below half that share.

    Each id column feeds a frequent-items sketch, so this takes one scan and shuffles only the
    sketches. Their size bounds the error to a tenth of `min_share`, well inside that margin.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = int(32 / min_share)
    partial_sketches = sales.groupBy(_sketch_bucket()).agg(
        count("*").alias("sale_rows"),
        *(
            expr(f"approx_top_k_accumulate({dim.id}, {max_items_tracked})").alias(
                dim.name
            )
            for dim in DIMENSIONS
        ),
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        partial_sketches.unpivot(
            "sale_rows", [dim.name for dim in DIMENSIONS], "dimension", "sketch"
        )
        .groupBy("dimension")
        .agg(*sum_columns("sale_rows"), top_items.alias("top"))
        .select(
            "dimension", "sale_rows", inline("top").alias("member_id", "estimated_rows")
        )
        .filter(
            isnotnull("member_id")
            & (col("estimated_rows") > col("sale_rows") * threshold)
        )
        .drop("sale_rows")
    )


def _sketch_bucket() -> Column:
    return (spark_partition_id() % SKETCH_BUCKETS).alias("lot")
