"""Data quality jobs that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.silver import to_silver
from forecourt.quality import (
    arrivals,
    audits,
    conflicts,
    identity,
    previews,
    profile,
    recovery,
    validation,
)
from forecourt.schema import DATE, DEALER
from forecourt.sources.data_folder import BRONZE, DataFolder
from forecourt.sources.parquet import query_path, read_bronze


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw sales into valid and quarantine folders, and return the quarantined rows."""
    data = DataFolder(spark, data_dir)
    result = validation.validate_sales(
        read_bronze(spark, data.path(BRONZE)), data.warehouse()
    )
    return query_path(spark, result.quarantine)


def missing_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ids in raw sales from names and dates, writing the result to a new folder."""
    data = DataFolder(spark, data_dir)
    return recovery.recover_ids(data.bronze(), data.warehouse())


def delivery_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that fail a validation rule far more often than the full extract does."""
    data = DataFolder(spark, data_dir)
    return arrivals.detect_rule_failure_drift(data.bronze(), data.deliveries())


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV exports resent under a new name, which would load duplicate sales."""
    return arrivals.find_duplicate_files(DataFolder(spark, data_dir).landing_files())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each column in the full extract."""
    return profile.profile_columns(DataFolder(spark, data_dir).bronze())


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of dimension members and facts for each year of the extract."""
    return profile.estimate_member_counts(DataFolder(spark, data_dir).bronze())


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids appear in more than 1% of raw sales."""
    return profile.find_frequent_ids(DataFolder(spark, data_dir).bronze())


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch and dealer ids whose conflicting names would load as separate members."""
    return conflicts.find_name_conflicts(DataFolder(spark, data_dir).bronze())


def member_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of ids, each paired with the most frequent spelling."""
    return conflicts.find_id_variants(DataFolder(spark, data_dir).bronze())


def repeated_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales that are duplicates at the fact table's grain."""
    return conflicts.find_duplicate_grains(DataFolder(spark, data_dir).bronze())


def date_id_calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ids that map to multiple calendar dates."""
    return conflicts.find_calendar_conflicts(DataFolder(spark, data_dir).bronze())


def member_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming members as new, changed or unchanged against the stored dimensions."""
    data = DataFolder(spark, data_dir)
    return previews.preview_member_changes(
        to_silver(data.deliveries()), data.dimensions()
    )


def fact_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview merging the full extract into the stored fact table, per key combination."""
    data = DataFolder(spark, data_dir)
    return previews.preview_fact_merge(data.bronze(), data.dimensions(), data.fact())


def fact_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows and revenue per year that duplicate dimension ids add to a fact load."""
    data = DataFolder(spark, data_dir)
    return previews.compute_fanout_by_year(data.bronze(), data.dimensions())


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the stored fact table and each dimension."""
    data = DataFolder(spark, data_dir)
    return audits.check_key_integrity(data.fact(), data.dimensions())


def source_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dealers and dates for which the stored fact table differs from the full extract."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile(data.bronze(), data.fact(), data.dimensions(DEALER, DATE))


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer ids into businesses by shared current or historical names."""
    data = DataFolder(spark, data_dir)
    return identity.group_dealers(
        data.bronze(), data.deliveries(), data.dimension(DEALER)
    )
