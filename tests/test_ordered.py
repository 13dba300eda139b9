"""Compare distributed windows, surrogate keys and medians with plain Python equivalents."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from forecourt.operators.keys import next_key, with_dense_keys, with_sparse_keys
from forecourt.operators.median import lower_medians
from forecourt.operators.ordered import running_totals, with_previous
from tests.support import collect_multiset, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUP_SIZES = {None: 300, "a": 1, "b": 7, "hot": 600, "z": 40}
ROW_SCHEMA = "name string, position int, amount bigint"


@pytest.fixture
def groups():
    rng = random.Random(3)
    return [
        [(name, position, rng.choice([None, -5, 0, 1, 9])) for position in range(size)]
        for name, size in GROUP_SIZES.items()
    ]


def test_running_totals_span_partition_boundaries(spark, scratch, groups):
    expected = Counter()
    for rows in groups:
        descending = rows[::-1]
        totals = accumulate(amount or 0 for _, _, amount in descending)
        expected.update((*row, total) for row, total in zip(descending, totals))
    rows = make_df(spark, ROW_SCHEMA, sum(groups, []))
    order = [desc("position")]
    assert (
        collect_multiset(
            running_totals(rows, ["name"], order, {"so_far": "amount"}, scratch)
        )
        == expected
    )


def test_with_previous_spans_partition_boundaries(spark, scratch, groups):
    rows = sum(groups, [])
    lagged = with_previous(
        make_df(spark, ROW_SCHEMA, rows), ["name"], ["position"], "before", scratch
    )
    expected = Counter(
        (name, position, position - 1 if position else None)
        for name, position, _ in rows
    )
    assert (
        collect_multiset(
            lagged.select("name", "position", col("before.position").alias("old"))
        )
        == expected
    )


def test_dense_keys_follow_code_point_order_regardless_of_partitioning(spark, scratch):
    ids = ["", "～", "🚗", *(f"BR{number}" for number in range(9900, 10100))]
    expected = Counter(
        (member_id, key) for key, member_id in enumerate([None, *sorted(ids)], 2**40)
    )
    members = make_df(spark, "id string", [(member_id,) for member_id in [*ids, None]])
    for partitioned_df in (members.coalesce(1), members.repartition(13)):
        assert (
            collect_multiset(with_dense_keys(partitioned_df, "key", scratch, 2**40))
            == expected
        )


def test_sparse_keys_are_unique_and_start_at_given_value(spark, scratch):
    keyed = scratch.stage(
        with_sparse_keys(spark.range(0, 500, numPartitions=5), "key", 42)
    )
    keys = {key for _, key in collect_rows(keyed)}
    assert (len(keys), min(keys)) == (500, 42)
    assert collect_rows(keyed.agg(next_key("key"), next_key("id"))) == [
        (max(keys) + 1, 500)
    ]
    assert collect_rows(keyed.limit(0).agg(next_key("key"))) == [(1,)]


def test_medians_are_exact(spark, scratch):
    rng = random.Random(5)
    values = {
        "single": [3.5],
        "even": [1.0, 2.0, 3.0, 4.0],
        "ties": [7.0] * 500 + [1.0, 9.0],
        "in one bin": [1000 + rng.random() / 1000 for _ in range(2000)],
        "wide": [10 ** rng.uniform(-9, 18) for _ in range(2001)],
    }
    pairs = [(name, x) for name in values for x in values[name]]
    df = make_df(spark, "name string, x double", pairs)
    medians = dict(collect_rows(lower_medians(df, "name", "x", scratch)))
    assert medians == {
        name: statistics.median_low(group) for name, group in values.items()
    }
