"""Pre-load checks for incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, sqrt, struct

from forecourt.operators.skew import lookup_join
from forecourt.quality.validation import get_rule_failure_conditions
from forecourt.sources.landing import count_record_lines
from forecourt.sources.scratch import ScratchSpace

# By chance alone, a count exceeds its mean by this many standard deviations about once in 30,000.
ALERT_Z_SCORE_THRESHOLD = 4


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with the same content as an earlier file, and their duplicate line counts.

    Only file hashes are shuffled, not contents. Files with no sales records are ignored.
    """
    digests = ScratchSpace(files.sparkSession).stage(
        files.select(
            "file_name",
            "landed_at",
            sha2("csv_text", 256).alias("digest"),
            count_record_lines("csv_text").alias("repeated_lines"),
        ).filter("repeated_lines > 0")
    )
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    originals = (
        digests.groupBy("digest")
        .agg(earliest_file.alias("original_name"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup_join(digests, originals, ["digest"], "inner")
        .filter("file_name != original_name")
        .select("file_name", "landed_at", "original_name", "repeated_lines")
    )


def detect_rule_failure_drift(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count failures per batch and validation rule, and flag unusually high counts.

    Some invalid rows are expected. A spike above the historical rate suggests an upstream fault.
    """
    failures = col("failed_rows")
    row_count = col("sale_rows")
    baseline_rate = col("usual_share")
    # Laplace smoothing avoids zero variance for a rule with no historical failures.
    smoothed_rate = ((failures + 1) / (row_count + 2)).alias("usual_share")
    threshold = row_count * baseline_rate + ALERT_Z_SCORE_THRESHOLD * sqrt(
        row_count * baseline_rate * (1 - baseline_rate)
    )
    return (
        _count_rule_failures(deliveries, "batch_no")
        .join(_count_rule_failures(history).select("rule", smoothed_rate), "rule")
        .select(
            "batch_no",
            "rule",
            row_count,
            failures,
            baseline_rate,
            (failures > threshold).alias("is_unusual"),
        )
    )


def _count_rule_failures(sales: DataFrame, *group_cols: str) -> DataFrame:
    rules = get_rule_failure_conditions()
    failure_counts = [
        count_if(condition).alias(rule) for rule, condition in rules.items()
    ]
    aggregated = sales.groupBy(*group_cols).agg(
        count("*").alias("sale_rows"), *failure_counts
    )
    return aggregated.unpivot(
        [*group_cols, "sale_rows"], list(rules), "rule", "failed_rows"
    )
