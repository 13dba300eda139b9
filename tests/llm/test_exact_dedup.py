from collections import Counter
from hashlib import sha256

import pytest

from forecourt.llm import jobs, sql
from forecourt.llm.exact_dedup import drop_exact_copies, find_exact_copies
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_matches_sql, collect_multiset, get_physical_plan

LONG_TEXT = generate_prose("long", 20_000)
ROWS = [
    *[
        (5, "a b"),
        (3, "a\t\r\n b"),
        (None, "a\vb"),
        (4, "a b "),
        (6, "A b"),
        (7, "a b"),
    ],
    *[
        (9, None),
        (8, ""),
        (10, "  "),
        (11, LONG_TEXT),
        (11, LONG_TEXT),
        (12, LONG_TEXT + "!"),
        (None, "alone"),
    ],
]


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, sample_dir), sample_dir, sql.EXACT_DUPLICATES
    )


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_edge_case_grouping_is_independent_of_filter_size(
    spark, scratch, as_if_large, filter_words
):
    actual = collect_multiset(
        find_exact_copies(documents(spark, ROWS), scratch, filter_words=filter_words)
    )
    assert Counter(row[:4] for row in actual.elements()) == Counter(
        [
            *[(5, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False)],
            *[(9, 8, 2, False), (8, 8, 2, True), (11, 11, 2, True), (11, 11, 2, False)],
            *((doc_id, doc_id, 1, True) for doc_id in (4, 6, 7, 10, 12, None)),
        ]
    )
    assert (3, 3, 3, True, sha256(b"a b").hexdigest()) in actual


def test_dedup_preserves_columns_and_shuffles_only_candidates(spark, scratch):
    deduplicated = drop_exact_copies(documents(spark, ROWS), scratch)
    expected = documents(spark, set(ROWS) - {(5, "a b"), (None, "a\vb"), (9, None)})
    plan = get_physical_plan(deduplicated)
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    assert (deduplicated.columns, collect_multiset(deduplicated)) == (
        expected.columns,
        collect_multiset(expected),
    )


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, scratch, operator):
    assert operator(documents(spark, []), scratch).count() == 0
