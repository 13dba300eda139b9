from collections import Counter

import pytest

from forecourt.operators.bloom import N_WORDS, BloomFilter
from tests.support import make_df, collect_rows

SINGLE_KEYS = range(1000, 6000)


@pytest.mark.parametrize("n_words", [1, 2**10, N_WORDS])
def test_no_false_negatives_for_duplicate_keys_at_any_frequency(
    spark, scratch, n_words
):
    duplicates = Counter(
        {key: 2 + key % 6 for key in range(120)} | {None: 3, 999: 2501}
    )
    df = make_df(
        spark, "key bigint", [(key,) for key in (*duplicates.elements(), *SINGLE_KEYS)]
    )
    split_dfs = BloomFilter.of_repeated_keys(df, "key", scratch, n_words).split(
        df, "key"
    )
    matched, unmatched = (
        Counter(key for (key,) in collect_rows(split_df)) for split_df in split_dfs
    )
    assert matched >= duplicates
    assert matched + unmatched == duplicates + Counter(SINGLE_KEYS)
    if n_words > 1:
        assert unmatched.total() > 0.95 * len(SINGLE_KEYS)


def test_empty_filter_matches_no_keys(spark, scratch):
    empty_filter = BloomFilter.of_repeated_keys(spark.range(0), "id", scratch)
    assert [
        split_df.count() for split_df in empty_filter.split(spark.range(5), "id")
    ] == [0, 5]
