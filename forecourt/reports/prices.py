"""Unit price quantiles and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, percentile_approx, when

from forecourt.functions.measures import is_priced, rev_per_unit
from forecourt.operators.median import lower_medians
from forecourt.operators.skew import lookup_join
from forecourt.schema import MEASURES, SALE_IDS
from forecourt.sources.scratch import ScratchSpace

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an estimated quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit price by make and year."""
    estimates = percentile_approx(
        rev_per_unit(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.filter(is_priced())
        .groupBy("product_name", "sale_year")
        .agg(
            count("*").alias("sale_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_price_outliers(sales: DataFrame, factor: float = 4) -> DataFrame:
    """Return sales priced more than `factor` times above or below their model's exact median."""
    priced_sales = sales.filter(is_priced() & isnotnull("model_id"))
    priced_sales = priced_sales.withColumn("rev_per_unit", rev_per_unit())
    medians = lower_medians(
        priced_sales, "model_id", "rev_per_unit", ScratchSpace(sales.sparkSession)
    )
    price = col("rev_per_unit")
    median = col("median")
    too_high = price > median * factor
    too_low = price < median / factor
    return (
        lookup_join(priced_sales, medians, ["model_id"], "inner")
        .filter(too_high | too_low)
        .select(
            *SALE_IDS,
            *MEASURES,
            median.alias("model_median"),
            when(too_high, "high").otherwise("low").alias("direction"),
        )
    )
