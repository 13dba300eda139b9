"""Skew-aware joins, aggregation and row replication."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from forecourt.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    hint_hash_join_if_fits,
)
from forecourt.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Approximate row count at which a key is considered hot; the session config overrides the default.
HOT_ROWS_SETTING = "spark.forecourt.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
SAMPLED_ROWS_PER_HOT_KEY = 50
# Any key beyond this limit has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1024
MIN_SALTS = 256
HIGH_FANOUT_SALTS = 256
COPIES_PER_CHUNK = 10_000
GROUPS_PER_TASK = 250_000
# Minimum ratio of table size to key size at which a broadcast prefilter is worthwhile.
PREFILTER_RATIO = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    Hot keys are detected by sampling, which affects only partitioning, never query results.
    """
    return find_hot_keys_per_join(df, [keys])[0]


def find_hot_keys_per_join(
    df: DataFrame, key_lists: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Run `find_hot_keys` for several sets of join keys in a single scan of `df`."""
    if not key_lists:
        return []
    hot_threshold = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    # Cast so that equal keys hash the same even if the other join side uses a different type.
    key_hashes = [
        xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
        for keys in key_lists
    ]
    hot_keys = (
        df.select(*dict.fromkeys(key for keys in key_lists for key in keys))
        .sample(fraction, seed=0)
        .select(posexplode(array(*key_hashes)).alias("join", "fingerprint"))
        .groupBy("join", "fingerprint")
        .count()
        .filter(col("count") >= hot_threshold * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS * len(key_lists))
    )
    log.debug("found %d hot keys on %s", len(hot_keys), key_lists)
    hot_hashes = [
        [row.fingerprint for row in hot_keys if row.join == i]
        for i in range(len(key_lists))
    ]
    return [
        key_hash.isin(hashes) if hashes else None
        for key_hash, hashes in zip(key_hashes, hot_hashes)
    ]


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a materialized DataFrame by high-cardinality keys, bounding the groups per task.

    A plain `groupBy` holds all keys of a file split at once, and a highly compressed split can
    have many millions. Rows are therefore repartitioned by key first, into a partition count based
    on the row count. Hot-key rows form few groups, so they are combined map-side instead.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    num_partitions = 1 if fits_broadcast(df) else df.count() // GROUPS_PER_TASK + 1
    if num_partitions == 1:
        return aggregate(df)
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return aggregate(df.repartition(num_partitions, *keys))
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).union(
        aggregate(df.filter(is_hot))
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared column names, optionally null-safe."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {key: f"_other_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prefilter_table(
    table: DataFrame, df: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Filter a large `table` to the join keys in `df`, if those are small enough to broadcast.

    Joining a small load to a large table then scans the table without shuffling it.
    """
    keys = df.select(*on)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    if estimated_bytes(table) < PREFILTER_RATIO * estimated_bytes(keys):
        return table
    return join_on(table, keys, on, "left_semi", null_safe=null_safe)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` of any size with few rows per key.

    Spark broadcasts a table within the broadcast threshold, so `df` is not shuffled. Otherwise hot
    keys are salted: their rows are spread across tasks and the matching lookup rows are replicated
    to each. `skewed_like` is a cheaper DataFrame to sample for hot keys.
    """
    if fits_broadcast(table):
        return join_on(df, table, on, how, null_safe=null_safe)
    is_hot = find_hot_keys(df if skewed_like is None else skewed_like, on)
    return _salted_join(df, table, on, how, is_hot, null_safe)


def lookup_join_all(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    *,
    fans_out: bool = False,
) -> DataFrame:
    """Join one lookup table per join key, as in `lookup_join`, sampling `df` at most once.

    Small tables are joined first to avoid carrying their columns through a shuffle.

    Set `fans_out` for left or inner joins to tables that may have many rows per key. If such a
    table is too large to broadcast, its high-fanout keys are spread across many tasks.
    """
    keys_by_table_size = sorted(
        tables, key=lambda join_key: estimated_bytes(tables[join_key])
    )
    joined, large_tables = df, {}
    for join_key in keys_by_table_size:
        table = prefilter_table(tables[join_key], df, [join_key])
        if fits_broadcast(table):
            joined = joined.join(table, join_key, how)
        else:
            large_tables[join_key] = table
    hot_predicates = find_hot_keys_per_join(
        df, [[join_key] for join_key in large_tables]
    )
    for (join_key, table), is_hot in zip(large_tables.items(), hot_predicates):
        if fans_out and (fanout_keys := _find_high_fanout_keys(table, join_key)):
            joined = _salted_fanout_join(
                joined, table, join_key, how, is_hot, fanout_keys
            )
        else:
            joined = _salted_join(
                joined, table, [join_key], how, is_hot, null_safe=False
            )
    return joined


def _find_high_fanout_keys(table: DataFrame, join_key: str) -> list:
    """Return keys with enough matches to outweigh the cost of replicating a row for every salt."""
    counts = (
        table.dropna(subset=join_key).groupBy(join_key).agg(F.count("*").alias("_rows"))
    )
    high_fanout = counts.filter(col("_rows") >= HIGH_FANOUT_SALTS).orderBy(
        desc("_rows")
    )
    return [key for key, _ in high_fanout.take(MAX_HOT_KEYS)]


def _salted_fanout_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    how: str,
    is_hot: Column | None,
    fanout_keys: list,
) -> DataFrame:
    """Join by salting `fanout_keys` in `table` and replicating their `df` rows for every salt."""
    is_high_fanout = col(join_key).isin(fanout_keys).eqNullSafe(True)
    num_salts = when(is_high_fanout, HIGH_FANOUT_SALTS).otherwise(1)
    salt = pmod(F.hash(*table.columns), num_salts)
    salted = table.withColumns({"_part": salt, "_matched": lit(True)})
    replicated = df.withColumn("_part", explode(sequence(lit(0), num_salts - 1)))
    joined = _salted_join(
        replicated, salted, [join_key, "_part"], how, is_hot, null_safe=False
    )
    # Drop replicas that hit an empty salt bucket: the original row has matches in other buckets.
    return joined.filter(col("_matched") | ~is_high_fanout).drop("_part", "_matched")


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    is_hot: Column | None,
    null_safe: bool,
) -> DataFrame:
    table = hint_hash_join_if_fits(table)
    if is_hot is None:
        return join_on(df, table, on, how, null_safe=null_safe)

    # Salt by partition id. Unlike a row hash, it also spreads duplicate rows, and unlike a random
    # number, it is deterministic across task retries.
    num_salts = max(get_shuffle_partitions(df.sparkSession), MIN_SALTS)
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = df.withColumn("_salt", salt)
    replicated = table.withColumn("_salt", all_salts)
    return join_on(salted, replicated, [*on, "_salt"], how, null_safe=null_safe).drop(
        "_salt"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the positive count in `count_col`, then drop that column.

    Large counts are split into chunks across tasks so that no task builds a huge array.
    """
    count = col(count_col)
    chunk_size = lit(COPIES_PER_CHUNK)
    chunks = df.withColumn("_done", explode(sequence(lit(0), count - 1, chunk_size)))
    copies_in_chunk = least(count - col("_done"), chunk_size)
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn("_copy", explode(sequence(lit(1), copies_in_chunk)))
        .drop(count_col, "_done", "_copy")
    )
