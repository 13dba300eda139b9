"""Join-based upserts for tables that do not support MERGE."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, lit, max_by, struct, when
from pyspark.sql.types import IntegralType

from forecourt.functions.logic import any_of
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.sizes import fits_broadcast, hint_hash_join_if_fits
from forecourt.operators.skew import (
    aggregate_by_key,
    join_on,
    lookup_join,
    prefilter_table,
)
from forecourt.operators.stacking import union_by_name
from forecourt.sources.scratch import ScratchSpace

MERGE_METRICS = ("offered", "inserted", "updated", "set_aside")


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


@dataclass(frozen=True)
class MergeResult:
    """The result of an upsert. Inserts are separate so they can be assigned surrogate keys."""

    kept: DataFrame
    added: DataFrame
    ambiguous: DataFrame
    source: DataFrame
    updated: Callable[[], DataFrame]

    def counts(self) -> DataFrame:
        """Return one row with the `offered`, `inserted`, `updated` and `set_aside` row counts."""
        metric_dfs = self.source, self.added, self.updated(), self.ambiguous
        tagged = union_by_name(
            *(
                df.select(lit(1).alias(name))
                for name, df in zip(MERGE_METRICS, metric_dfs)
            )
        )
        return tagged.agg(*(count(name).alias(name) for name in MERGE_METRICS))

    def require_unambiguous(self) -> None:
        example = self.ambiguous.first()
        if example is not None:
            raise AmbiguousMergeError(
                f"several rows match one stored row, such as {example}"
            )


def upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    scratch: ScratchSpace,
    *,
    batch: str | None = None,
    null_safe: bool = False,
) -> MergeResult:
    """Upsert `source` into `target` using the merge key `on`. No rows are deleted.

    A target row with exactly one source match is updated with all its values, including nulls.
    With multiple matches, it is unchanged and the source rows are returned as `ambiguous`. All
    unmatched source rows are `added`, including duplicates. Null keys match only with `null_safe`.

    `batch` names a non-null source column. The result is then equivalent to merging each batch in
    ascending order, so later batches also match rows inserted by earlier ones, but it takes no
    more scans of the target than a single batch does.

    Source columns missing from the target are retained only in the ambiguous rows.

    Target rows are shuffled at most once. If the source can be broadcast, none are shuffled;
    otherwise only those that pass a Bloom filter of the source keys are.
    """
    staged_source = scratch.stage(source)
    source, out_of_range = (
        (staged_source, None)
        if batch
        else _split_at_max_keys(staged_source, target, on)
    )
    group_cols = [*on, batch] if batch else list(on)
    value_cols = [
        name
        for name in source.columns
        if name in target.columns and name not in group_cols
    ]
    keyed_source = source if null_safe else source.dropna(subset=list(on))
    value_aggs = [any_value(name).alias(name) for name in value_cols]
    grouped_source = aggregate_by_key(
        keyed_source, group_cols, count("*").alias("_offers"), *value_aggs
    )

    def build_updates(grouped: DataFrame) -> DataFrame:
        """Return `_new` per key: the values from its latest batch with exactly one row, or null."""
        is_unique = col("_offers") == 1
        new_values = when(is_unique, struct(*value_cols))
        if batch:
            latest_values = max_by(new_values, when(is_unique, col(batch)))
            return grouped.groupBy(*on).agg(latest_values.alias("_new"))
        return grouped.select(*on, new_values.alias("_new"))

    if value_cols and not fits_broadcast(source) and not fits_broadcast(target):
        grouped_source = scratch.stage(grouped_source)
        candidates, unaffected = _split_by_keys(target, grouped_source, on)
        flagged_updates = build_updates(grouped_source).withColumn("_found", lit(True))
        joined = lookup_join(
            candidates, flagged_updates, on, null_safe=null_safe, skewed_like=target
        )
        candidates = scratch.stage(
            joined.withColumns(_updated_columns(value_cols)).select(
                *target.columns, "_found"
            )
        )
        target_keys = _get_target_keys(
            candidates.filter("_found"), keyed_source, on, null_safe
        )
        matches = scratch.stage(
            _find_matched_source_keys(
                grouped_source.drop(*value_cols), target_keys, on, batch, null_safe
            )
        )
        updated_target = unaffected.union(candidates.drop("_found"))
    else:
        target_keys = _get_target_keys(target, keyed_source, on, null_safe)
        grouped_source = matches = scratch.stage(
            _find_matched_source_keys(grouped_source, target_keys, on, batch, null_safe)
        )
        updated_target = (
            _apply_updates(target, build_updates(matches), on, null_safe)
            if value_cols
            else target
        )

    ambiguous_keys = matches.filter("_offers > 1").select(*group_cols)
    if not fits_broadcast(ambiguous_keys):
        # Spark's size estimate ignores filters. Once staged, these keys can usually be broadcast.
        ambiguous_keys = scratch.stage(ambiguous_keys)
    ambiguous = filter_by_keys(source, ambiguous_keys, group_cols, null_safe=null_safe)

    inserts = lookup_join(
        source,
        matches.select(*group_cols),
        group_cols,
        "left_anti",
        null_safe=null_safe,
    )
    if batch and value_cols:
        inserts = _apply_updates(
            inserts, build_updates(grouped_source), on, null_safe, skewed_like=source
        )
    if out_of_range is not None:
        inserts = union_by_name(inserts, out_of_range)

    def get_updated_keys() -> DataFrame:
        unambiguous_keys = matches.filter("_offers = 1").select(*on).distinct()
        return filter_by_keys(
            target.select(*on), unambiguous_keys, on, null_safe=null_safe
        )

    shared_cols = [name for name in source.columns if name in target.columns]
    return MergeResult(
        updated_target,
        inserts.select(*shared_cols),
        ambiguous,
        staged_source,
        get_updated_keys,
    )


def update_by_key(df: DataFrame, updates: DataFrame, on: Sequence[str]) -> DataFrame:
    """Overwrite matching rows with values from `updates` (one row per key), including nulls."""
    value_cols = [name for name in updates.columns if name not in on]
    if not value_cols:
        return df
    return _apply_updates(
        df, updates.select(*on, struct(*value_cols).alias("_new")), on, null_safe=False
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Semi-join `df` to the distinct `keys`, shuffling very few non-matching rows."""
    keys = keys.select(*on)
    candidates = df if fits_broadcast(keys) else _split_by_keys(df, keys, on)[0]
    matched = lookup_join(
        candidates, keys, on, "left_semi", null_safe=null_safe, skewed_like=df
    )
    return matched.select(*df.columns)


def find_unmatched(
    source: DataFrame, target: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `source` (one per key) whose key is null or missing from `target`."""
    target_keys = _get_target_keys(target, source, on, null_safe=False)
    return source.join(target_keys, list(on), "left_anti").select(*source.columns)


def replace_by_key(
    target: DataFrame, source: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Delete target rows whose key is in `source` (one row per key), then insert `source`."""
    unmatched_target = lookup_join(
        target, source.select(*on), on, "left_anti", null_safe=null_safe
    )
    return union_by_name(unmatched_target.select(*target.columns), source)


def _apply_updates(
    df: DataFrame,
    updates: DataFrame,
    on: Sequence[str],
    null_safe: bool,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    joined = lookup_join(df, updates, on, null_safe=null_safe, skewed_like=skewed_like)
    return joined.withColumns(
        _updated_columns(updates.schema["_new"].dataType.names)
    ).select(*df.columns)


def _updated_columns(value_cols: Sequence[str]) -> dict[str, Column]:
    new_values = col("_new")
    return {
        name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
        for name in value_cols
    }


def _split_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and non-matches with a Bloom filter, without a shuffle."""
    key = struct(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    return BloomFilter.of_keys(keys, key).split(df, key)


def _split_at_max_keys(
    source: DataFrame, target: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `source` into possible matches and rows with an integer key above the target's maximum.

    The latter, such as facts for new dimension members, can be inserted without an aggregation or
    shuffle. The source is not split if it can be broadcast or has no integer key column.
    """
    integer_keys = [
        name
        for name in on
        if all(
            isinstance(df.schema[name].dataType, IntegralType)
            for df in (source, target)
        )
    ]
    if not integer_keys or fits_broadcast(source):
        return source, None
    max_keys = target.agg(*(F.max(name) for name in integer_keys)).first()
    exceeds_max = any_of(
        col(name) > max_key for name, max_key in zip(integer_keys, max_keys)
    ).eqNullSafe(True)
    return source.filter(~exceeds_max), source.filter(exceeds_max)


def _find_matched_source_keys(
    grouped_source: DataFrame,
    target_keys: DataFrame,
    on: Sequence[str],
    batch: str | None,
    null_safe: bool,
) -> DataFrame:
    """Return the source groups (one per key and batch) that match an existing row."""
    if not batch:
        return join_on(
            grouped_source, target_keys, on, "left_semi", null_safe=null_safe
        )
    # Even if a key is not in the target, later batches match the rows its first batch inserted.
    is_later_batch = col(batch) > F.min(batch).over(Window.partitionBy(*on))
    target_keys = target_keys.distinct().withColumn("_stored", lit(True))
    flagged = join_on(
        grouped_source.withColumn("_later", is_later_batch),
        target_keys,
        on,
        "left",
        null_safe=null_safe,
    )
    return flagged.filter("_later OR _stored").select(*grouped_source.columns)


def _get_target_keys(
    target: DataFrame, source: DataFrame, on: Sequence[str], null_safe: bool
) -> DataFrame:
    """Return the target keys for a semi or anti join, deduplicated if too large to broadcast."""
    keys = prefilter_table(target.select(*on), source, on, null_safe=null_safe)
    return keys if fits_broadcast(keys) else hint_hash_join_if_fits(keys.distinct())
