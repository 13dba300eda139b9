"""Compare upsert with a row-by-row reference implementation."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forecourt.operators.merge import (
    AmbiguousMergeError,
    replace_by_key,
    find_unmatched,
    upsert,
)
from tests.support import collect_multiset, make_df

ROW_SCHEMA = "id int, value string"
IDS = st.one_of(st.none(), st.integers(1, 6))
VALUES = st.sampled_from([None, "a", "b", "c"])
few_examples = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def reference_merge(target, source, null_safe):
    def keys_match(left, right):
        return left[0] == right[0] and (null_safe or left[0] is not None)

    merged, ambiguous = [], []
    for target_row in target:
        matches = [
            source_row for source_row in source if keys_match(source_row, target_row)
        ]
        merged.append(matches[0] if len(matches) == 1 else target_row)
    for source_row in source:
        if not any(keys_match(source_row, target_row) for target_row in target):
            merged.append(source_row)
        elif sum(keys_match(source_row, other) for other in source) > 1:
            ambiguous.append(source_row)
    return merged, ambiguous


def run_upsert(spark, scratch, target, source, **options):
    return upsert(
        make_df(spark, ROW_SCHEMA, target),
        make_df(spark, ROW_SCHEMA, source),
        ["id"],
        scratch,
        **options,
    )


@pytest.mark.parametrize(
    ("target", "source", "table", "ambiguous"),
    [
        pytest.param([(1, "a")], [(1, None)], [(1, None)], [], id="null overwrites"),
        pytest.param(
            [(1, "a")], [(2, "b")], [(1, "a"), (2, "b")], [], id="nothing is deleted"
        ),
        pytest.param(
            [(1, "a"), (1, "b")],
            [(1, "c")],
            [(1, "c")] * 2,
            [],
            id="all matches change",
        ),
        pytest.param(
            [(None, "a")], [(None, "a")], [(None, "a")] * 2, [], id="null key inserts"
        ),
        pytest.param(
            [], [(1, "a")] * 2, [(1, "a")] * 2, [], id="new repeats all insert"
        ),
        pytest.param(
            [(1, "a")], [(1, "b")] * 2, [(1, "a")], [(1, "b")] * 2, id="equal rivals"
        ),
    ],
)
def test_upsert_semantics(spark, scratch, target, source, table, ambiguous):
    merge = run_upsert(spark, scratch, target, source)
    assert collect_multiset(merge.kept.unionByName(merge.added)) == Counter(table)
    assert collect_multiset(merge.ambiguous) == Counter(ambiguous)


@pytest.mark.parametrize("null_safe", [False, True])
@few_examples
@given(
    target=st.lists(st.tuples(IDS, VALUES), max_size=5),
    source=st.lists(
        st.tuples(IDS, VALUES, st.integers(-1, 3)), min_size=6, max_size=25
    ),
)
def test_multi_batch_upsert_matches_sequential_merges(
    spark, scratch, null_safe, target, source
):
    expected, ambiguous = target, []
    for batch_no in sorted({row[2] for row in source}):
        batch = [row[:2] for row in source if row[2] == batch_no]
        expected, batch_ambiguous = reference_merge(expected, batch, null_safe)
        ambiguous += [(*row, batch_no) for row in batch_ambiguous]

    target_df = make_df(spark, ROW_SCHEMA, target)
    source_df = make_df(spark, f"{ROW_SCHEMA}, batch int", source)
    merge = upsert(
        target_df, source_df, ["id"], scratch, batch="batch", null_safe=null_safe
    )
    assert collect_multiset(merge.kept.unionByName(merge.added)) == Counter(expected)
    assert collect_multiset(merge.ambiguous) == Counter(ambiguous)


@pytest.mark.parametrize("null_safe", [False, True])
def test_hot_keys_on_both_sides(spark, scratch, as_if_large, null_safe):
    target = [(1, "a"), (2, "a"), (None, "a")] * 100 + [(n, "a") for n in range(10, 40)]
    source = [(1, "b"), (None, "b")] + [(2, "b"), (3, "b")] * 100
    source += [(n, None) for n in range(30, 50)]
    expected, ambiguous = reference_merge(target, source, null_safe)
    merge = run_upsert(spark, scratch, target, source, null_safe=null_safe)
    assert collect_multiset(merge.kept.unionByName(merge.added)) == Counter(expected)
    assert collect_multiset(merge.ambiguous) == Counter(ambiguous)


def test_duplicate_source_keys_raise_only_when_matched_in_target(spark, scratch):
    duplicates = [(1, "b"), (1, "c")]
    run_upsert(spark, scratch, [(2, "a")], duplicates).require_unambiguous()
    with pytest.raises(AmbiguousMergeError):
        run_upsert(spark, scratch, [(1, "a")], duplicates).require_unambiguous()


def test_replace_by_key_leaves_one_row_per_source_key(spark):
    target = make_df(spark, ROW_SCHEMA, [(1, "a"), (1, "b"), (2, "a"), (None, "a")])
    source = make_df(spark, ROW_SCHEMA, [(1, "c"), (None, "c")])
    replaced = replace_by_key(target, source, ["id"], null_safe=True)
    assert collect_multiset(replaced) == Counter([(1, "c"), (2, "a"), (None, "c")])
    assert collect_multiset(find_unmatched(source, target, ["id"])) == Counter(
        [(None, "c")]
    )
