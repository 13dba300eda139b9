"""Exact medians without collecting or sorting an entire group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, shiftright

from forecourt.operators.ordered import running_totals
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

# Bins are about 0.4% wide, so fewer than 400,000 of them cover all positive doubles.
BINS_PER_LOG_UNIT = 256


def lower_medians(
    df: DataFrame, group_col: str, value_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the lower `median` of a positive-valued column for each non-null `group_col`.

    The first scan builds a histogram per group to locate the bin containing the median. The
    second scan filters to that bin, so only its values are sorted.
    """
    binned = df.select(
        group_col, value_col, floor(log(value_col) * BINS_PER_LOG_UNIT).alias("_bin")
    )
    group_window = Window.partitionBy(group_col)
    row_count = col("count")
    median_rank = shiftright(F.sum(row_count).over(group_window) + 1, 1)
    preceding_count = F.sum(row_count).over(group_window.orderBy("_bin")) - row_count
    median_bins = scratch.stage(
        binned.groupBy(group_col, "_bin")
        .count()
        .withColumn("_wanted", median_rank - preceding_count)
        .filter(col("_wanted").between(1, row_count))
        .drop("count")
    )
    median_bin_rows = lookup_join(binned, median_bins, [group_col, "_bin"], "inner")
    value_counts = median_bin_rows.groupBy(group_col, value_col, "_wanted").count()
    cumulative_count = col("_reached")
    return scratch.stage(
        running_totals(
            value_counts, [group_col], [value_col], {"_reached": "count"}, scratch
        )
        .filter(
            col("_wanted").between(cumulative_count - row_count + 1, cumulative_count)
        )
        .select(group_col, col(value_col).alias("median"))
    )
