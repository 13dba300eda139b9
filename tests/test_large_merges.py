"""Shuffle behavior of merges and Bloom filters when no input is small enough to broadcast."""

import pytest
from pyspark.sql.functions import col, lit, when

from forecourt.operators import skew
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.merge import upsert
from forecourt.quality.conflicts import find_duplicate_grains
from forecourt.sources.data_folder import DataFolder
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    make_df,
    get_physical_plan,
    settings,
    count_shuffles_after_scan,
)


def test_upsert_shuffles_only_candidate_target_rows_once(
    spark, scratch, as_if_large, monkeypatch
):
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    columns = {"id": skewed_id, "value": lit("old"), "own": lit(1)}
    target = scratch.stage(spark.range(9000).withColumns(columns))
    source = spark.range(-50, 50).withColumn("value", lit("new"))
    stage, staged = scratch.stage, {}
    monkeypatch.setattr(
        scratch, "stage", lambda df: staged.setdefault(get_physical_plan(df), stage(df))
    )

    merge = upsert(target, source, ["id"], scratch)
    [(plan, joined)] = [
        item for item in staged.items() if count_shuffles_after_scan("own", item[0])
    ]
    assert count_shuffles_after_scan("own", plan) == [1] and "_salt" in plan
    assert joined.count() == 3000 + 33
    assert set(count_shuffles_after_scan("own", get_physical_plan(merge.kept))) == {0}
    assert collect_multiset(merge.kept.select("value")) == {
        ("new",): 3033,
        ("old",): 5967,
    }
    assert merge.counts().first() == (100, 66, 3033, 0)


def test_keys_above_target_max_are_inserted_without_aggregation(
    spark, scratch, as_if_large, monkeypatch
):
    schema = "a bigint, b bigint, value string"
    target = make_df(spark, schema, [(1, 1, "old"), (5, 9, "old"), (None, 3, "old")])
    above_max = [(a, 1, "new") for a in range(6, 500)] + [
        (1, 10, "new"),
        (None, 10, "new"),
    ] * 2
    unmatched = [*above_max, (2, 2, "new"), (None, 3, "new")]
    source = make_df(
        spark, schema, [*unmatched, (5, 9, "new"), (1, 1, "x"), (1, 1, "y")]
    )
    stage, staged = scratch.stage, []
    monkeypatch.setattr(
        scratch, "stage", lambda df: staged.append(stage(df)) or staged[-1]
    )

    merge = upsert(target, source, ["a", "b"], scratch)
    assert collect_multiset(merge.added) == collect_multiset(
        make_df(spark, schema, unmatched)
    )
    assert collect_multiset(merge.kept) == {
        (1, 1, "old"): 1,
        (5, 9, "new"): 1,
        (None, 3, "old"): 1,
    }
    assert merge.counts().first() == (503, 500, 1, 2)
    assert max(df.count() for df in staged if "_offers" in df.columns) == 3


@pytest.mark.parametrize(("batch", "null_safe"), [(None, True), ("batch_no", False)])
def test_upsert_with_multi_task_aggregation_matches_small_data_result(
    spark, scratch, monkeypatch, batch, null_safe
):
    target = make_df(
        spark, "id int, value int", [(key, -1) for key in [None, *range(0, 40, 2)]]
    )
    keys = [None, *range(60), *range(10), *[4] * 90]
    source_rows = [(key, i, i % 3) for i, key in enumerate(keys)]
    source = make_df(spark, "id bigint, value int, batch_no int", source_rows)

    def upsert_and_collect():
        merge = upsert(
            target, source, ["id"], scratch, batch=batch, null_safe=null_safe
        )
        return [
            collect_multiset(df) for df in (merge.kept, merge.added, merge.ambiguous)
        ]

    expected = upsert_and_collect()
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 20)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert upsert_and_collect() == expected


@pytest.mark.parametrize(("n_words", "most_let_through"), [(2**20, 310), (16, 6000)])
def test_bloom_filter_has_no_false_negatives(spark, scratch, n_words, most_let_through):
    keys = spark.range(300)
    probe_df = spark.range(10_000)
    filters = (
        BloomFilter.of_keys(keys, "id", n_words),
        BloomFilter.of_repeated_keys(
            spark.range(600).union(keys), "id", scratch, n_words
        ),
    )
    for bloom in filters:
        positives, negatives = bloom.split(probe_df, "id")
        assert bloom.words.count() <= n_words
        assert (
            collect_multiset(keys) <= collect_multiset(positives)
            and positives.count() <= most_let_through
        )
        assert collect_multiset(positives) + collect_multiset(
            negatives
        ) == collect_multiset(probe_df)


def test_find_duplicate_grains_scans_input_once(spark, awkward_dir, as_if_large):
    assert (
        get_physical_plan(
            find_duplicate_grains(DataFolder(spark, awkward_dir).bronze())
        ).count("FileScan")
        == 1
    )
