"""Test that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from forecourt.operators import sizes, skew
from forecourt.operators.sizes import fits_broadcast
from forecourt.operators.skew import (
    aggregate_by_key,
    find_hot_keys,
    join_on,
    lookup_join,
    lookup_join_all,
    prefilter_table,
    repeat_rows,
)
from forecourt.operators.star import with_dimension_keys
from forecourt.schema import BRANCH
from tests.support import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows are duplicates of key 7 and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id)
    return spark.range(0, 6400, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def table(spark):
    rows = [(7, "a"), (7, "b"), (5, "c"), (None, "d"), (2, "e")]
    return make_df(spark, "key int, name string", rows)


def max_partition_share(df):
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, table, as_if_large, how, null_safe):
    salted = lookup_join(skewed, table, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted)
    assert collect_multiset(salted) == collect_multiset(
        join_on(skewed, table, ["key"], how, null_safe=null_safe)
    )


def test_salting_distributes_duplicate_rows_across_partitions(
    skewed, table, as_if_large
):
    assert max_partition_share(skewed.join(table, "key", "left")) > 0.6
    assert max_partition_share(lookup_join(skewed, table, ["key"])) < 0.25


def test_small_lookup_table_is_broadcast_without_shuffle(skewed, table):
    plan = get_physical_plan(lookup_join(skewed, table, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_broadcast_respects_session_threshold(spark, skewed, scratch):
    lookup_df = scratch.stage(spark.range(5000).toDF("key"))
    assert fits_broadcast(lookup_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not fits_broadcast(lookup_df)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )


def test_hash_join_falls_back_to_sort_merge_above_per_task_limit(
    spark, skewed, scratch, as_if_large, monkeypatch
):
    lookup_df = scratch.stage(spark.range(5000).toDF("key"))
    hash_join = lookup_join(skewed, lookup_df, ["key"], "inner")
    monkeypatch.setattr(sizes, "HASHED_BYTES_PER_TASK", 100)
    sort_merge_join = lookup_join(skewed, lookup_df, ["key"], "inner")
    assert "ShuffledHashJoin" in get_physical_plan(
        hash_join
    ) and "SortMergeJoin" in get_physical_plan(sort_merge_join)
    assert collect_multiset(hash_join) == collect_multiset(sort_merge_join)


@pytest.mark.parametrize("null_safe", [False, True])
def test_small_input_prefilters_large_table_without_shuffle(spark, scratch, null_safe):
    large_df = scratch.stage(
        spark.range(50_000).select(nullif("id", lit(0)).alias("key"))
    )
    small_df = make_df(spark, "key bigint", [(7,), (7,), (None,), (-1,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        filtered = prefilter_table(large_df, small_df, ["key"], null_safe=null_safe)
        assert "hashpartitioning" not in get_physical_plan(filtered)
        assert collect_multiset(filtered) == Counter(
            [(7,), (None,)] if null_safe else [(7,)]
        )
        assert prefilter_table(large_df, large_df, ["key"]) is large_df


def test_sampling_detects_only_hot_keys(spark):
    df = spark.range(600_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    hot_rows = df.filter(find_hot_keys(df, ["key"]))
    assert collect_rows(hot_rows.groupBy("key").count()) == [(None, 200_000)]
    assert find_hot_keys(spark.range(600_000), ["id"]) is None


def test_lookup_join_all_samples_input_once(
    spark, skewed, table, as_if_large, monkeypatch
):
    sample, calls = type(skewed).sample, []
    monkeypatch.setattr(
        type(skewed),
        "sample",
        lambda *args, **kwargs: calls.append(args) or sample(*args, **kwargs),
    )
    df = skewed.withColumn("other", col("key") - 2)
    tables = {"key": table, "other": table.toDF("other", "other_name")}
    joined = lookup_join_all(df, tables).select("key", "name", "other", "other_name")
    assert (
        len(calls) == 1 and get_physical_plan(joined).count("SPARK_PARTITION_ID") == 2
    )
    expected = df.join(tables["key"], "key", "left").join(
        tables["other"], "other", "left"
    )
    assert collect_multiset(joined) == collect_multiset(
        expected.select(*joined.columns)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("blank_sales", [5, 30], ids=["few sales", "hot"])
def test_dimension_join_fan_out_is_distributed_across_tasks(
    spark, as_if_large, how, blank_sales
):
    member_ids = [""] * 300 + [None] * 300 + ["B1", "B2", "B2"]
    members = make_df(
        spark, "dim_branch_key bigint, branch_id string", enumerate(member_ids)
    )
    sale_branch_ids = [""] * blank_sales + [None, "B1", "B2", "unknown"]
    sales = make_df(
        spark, "revenue bigint, branch_id string", enumerate(sale_branch_ids)
    ).coalesce(1)
    keyed = with_dimension_keys(sales, {BRANCH: members}, how)
    expected = sales.join(members, "branch_id", how)
    assert keyed.columns == expected.columns and collect_multiset(
        keyed
    ) == collect_multiset(expected)
    assert max_partition_share(keyed) < 0.25


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_aggregation_parallelism_scales_with_group_count(
    skewed, scratch, as_if_large, monkeypatch, with_hot_keys
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 100)
    df = scratch.stage(skewed if with_hot_keys else skewed.distinct())
    key_counts = aggregate_by_key(df, ["key"], F.count("*"))
    assert collect_multiset(key_counts) == collect_multiset(df.groupBy("key").count())
    assert max_partition_share(key_counts) * key_counts.count() < 150
    assert ("Union" in get_physical_plan(key_counts)) == with_hot_keys


def test_repeat_rows_distributes_copies_across_tasks(spark):
    counts = [("many", 1_000_001), ("few", 3), (None, 1), ("whole chunk", 10_000)]
    repeated = repeat_rows(
        make_df(spark, "name string, copies bigint", counts), "copies"
    )
    assert collect_multiset(repeated.groupBy("name").count()) == Counter(counts)
    assert max_partition_share(repeated) < 0.25
