"""Delivery history that the star schema does not retain: late data, renames and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
)

from forecourt.functions.dates import sale_date
from forecourt.functions.measures import sum_columns
from forecourt.operators.ordered import running_totals, with_previous
from forecourt.operators.skew import find_hot_keys
from forecourt.schema import SALE_IDS, Dimension
from forecourt.sources.scratch import ScratchSpace

_VERSION_ORDER = ["landed_at", "revenue", "units_sold"]


def compute_lateness_by_batch(deliveries: DataFrame) -> DataFrame:
    """Compute row count, revenue and min/max arrival delay in days per batch and sales month."""
    days_late = datediff(col("landed_at").cast("date"), "sale_date")
    return (
        deliveries.withColumn("sale_date", sale_date())
        .groupBy("batch_no", trunc("sale_date", "month").alias("month_start"))
        .agg(
            count("*").alias("sale_rows"),
            *sum_columns("revenue"),
            F.min(days_late).alias("min_days_late"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def build_name_history(deliveries: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD Type 2 name history per id, each version valid over [`from_batch`, `to_batch`).

    Only the latest name in each batch is kept, so the windows process one row per id and batch.
    """
    name_col = dimension.attribute
    id_window = Window.partitionBy(dimension.id).orderBy("batch_no")
    is_first = lag("batch_no").over(id_window).isNull()
    return (
        deliveries.dropna(subset=dimension.id)
        .groupBy(dimension.id, "batch_no")
        .agg(F.max(struct("landed_at", name_col))[name_col].alias(name_col))
        .withColumn(
            "starts",
            is_first | ~lag(name_col).over(id_window).eqNullSafe(col(name_col)),
        )
        .filter("starts")
        .select(
            dimension.id,
            row_number().over(id_window).alias("version_no"),
            name_col,
            col("batch_no").alias("from_batch"),
            lead("batch_no").over(id_window).alias("to_batch"),
        )
    )


def find_restatements(deliveries: DataFrame) -> DataFrame:
    """Return changes to the revenue or units of previously delivered sales, numbered per sale.

    A sale's versions normally fit in one window partition. Hot keys are split across several.
    """
    versions = deliveries.dropna(subset=SALE_IDS).select(*SALE_IDS, *_VERSION_ORDER)
    is_hot_key = find_hot_keys(versions, SALE_IDS)
    if is_hot_key is None:
        changes = _detect_changes(versions)
    else:
        changes = _detect_changes(versions.filter(~is_hot_key))
        changes = changes.unionByName(
            _detect_hot_key_changes(versions.filter(is_hot_key))
        )
    return changes.select(
        *SALE_IDS,
        col("change_no").cast("int"),
        "landed_at",
        col("old.revenue").alias("old_revenue"),
        col("old.units_sold").alias("old_units_sold"),
        "revenue",
        "units_sold",
    )


def _detect_changes(versions: DataFrame) -> DataFrame:
    sale_window = Window.partitionBy(*SALE_IDS).orderBy(*_VERSION_ORDER)
    version_pairs = versions.withColumn(
        "old", lag(struct(*_VERSION_ORDER)).over(sale_window)
    )
    return _filter_changed(version_pairs).withColumn(
        "change_no", row_number().over(sale_window)
    )


def _detect_hot_key_changes(versions: DataFrame) -> DataFrame:
    scratch = ScratchSpace(versions.sparkSession)
    increments = {"change_no": lit(1)}
    version_pairs = with_previous(
        versions.distinct(), SALE_IDS, _VERSION_ORDER, "old", scratch
    )
    return running_totals(
        _filter_changed(version_pairs), SALE_IDS, _VERSION_ORDER, increments, scratch
    )


def _filter_changed(version_pairs: DataFrame) -> DataFrame:
    is_unchanged = equal_null("old.revenue", "revenue") & equal_null(
        "old.units_sold", "units_sold"
    )
    return version_pairs.filter(isnotnull("old") & ~is_unchanged)
