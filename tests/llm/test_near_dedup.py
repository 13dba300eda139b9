import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import jobs
from forecourt.llm.arrays import local_connected_components
from forecourt.llm.near_dedup import jaccard_join, near_duplicate_components
from forecourt.llm.shingles import SimilarityConfig, TokenSets
from forecourt.llm.token_groups import TokenGroupJoin
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    read_sample_texts,
)
from tests.support import collect_multiset, collect_rows


def generate_near_duplicate_texts():
    """Generate variants above and below the threshold, a transitive chain and partial overlaps."""
    numbered_words = [f"w{n}" for n in range(400)]
    passage = generate_prose("passage", 80)
    texts = [apply_random_edits(generate_prose(n % 4), n, n % 7) for n in range(120)]
    texts += [
        " ".join(numbered_words[start : start + 60]) for start in range(100, 340, 6)
    ]
    texts += [f"{passage} {generate_prose(n, 2 * n, 'fr')}" for n in range(25)]
    texts += [" ".join(numbered_words[:length]) for length in (12, 10, 8)]
    texts += ["Few Words", "few\nwords", "words few", "É", "é"]
    random.Random(7).shuffle(texts)
    return dict(enumerate(texts))


def expected_components(texts):
    roots = brute_force.find_connected_components(texts, brute_force.links(texts))
    return Counter(
        (i, len(brute_force.shingles(text)), roots[i]) for i, text in texts.items()
    )


def test_job_matches_brute_force(spark, sample_dir):
    assert collect_multiset(
        jobs.near_duplicates(spark, sample_dir)
    ) == expected_components(read_sample_texts(sample_dir))


def test_components_match_brute_force_with_small_groups_and_edge_cases(
    spark, scratch, as_if_large
):
    rows = [
        *generate_near_duplicate_texts().items(),
        *EDGE_CASE_ROWS,
        (3000, apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 100)),
    ]
    shared_id_rows = [
        (4000, generate_prose("a")),
        (4001, generate_prose("b")),
        (4002, generate_prose("a")),
        (4002, generate_prose("b")),
    ]
    actual = near_duplicate_components(
        documents(spark, rows + shared_id_rows), scratch, group_tokens=600
    )
    expected = expected_components(
        {row[0]: row[1] for row in rows if row[0] is not None}
    )
    expected.update([(None, 116, None), (2002, 116, 2002)])
    assert collect_multiset(actual) == expected + Counter(
        (doc_id, 116, 4000) for doc_id, _ in shared_id_rows
    )


def test_jaccard_join_returns_each_similar_pair_of_distinct_sets_once(spark, scratch):
    texts = generate_near_duplicate_texts()
    representatives = {}
    class_ids = {
        i: representatives.setdefault(brute_force.shingles(text, 3), i)
        for i, text in texts.items()
    }
    docs = documents(spark, texts.items())
    joined = jaccard_join(
        docs, scratch, SimilarityConfig(shingle_words=3, percent=70), group_tokens=600
    )
    assert dict(collect_rows(joined.members.drop("n_shingles"))) == class_ids
    edges = collect_rows(joined.links)
    expected = brute_force.links({i: texts[i] for i in representatives.values()}, 3, 70)
    assert len(edges) == len(expected)
    assert {edge[:2]: edge[2] for edge in edges} == pytest.approx(expected)


def test_prunes_group_pairs_within_large_cluster(spark, scratch, monkeypatch):
    def spy_pairs_to_bound(join, groups, scratch_space):
        captured.extend([groups, pairs_to_bound(join, groups, scratch_space)])
        return captured[-1]

    pairs_to_bound = TokenGroupJoin._pairs_to_bound
    captured = []
    monkeypatch.setattr(TokenGroupJoin, "_pairs_to_bound", spy_pairs_to_bound)
    docs = documents(
        spark,
        [
            (n, apply_random_edits(generate_prose("hot", 200), n, 2))
            for n in range(1000)
        ],
    )
    actual = near_duplicate_components(docs, scratch, group_tokens=2000)
    assert collect_multiset(actual.select("component_id")) == {(0,): 1000}
    groups, pairs = captured
    assert groups.count() > 90 and pairs.count() <= 10


@pytest.mark.parametrize("length", [1, 5])
def test_hashed_set_overlaps_match_shingle_overlaps(length):
    rng = random.Random(8)
    words = ["a", "A", "a\0", "eightlen", "eightlens", "x" * 16, "x" * 17]
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *(" ".join(rng.choices(words, k=n % 50)) for n in range(100)),
    ]
    token_sets = TokenSets.of_texts(pa.array(["skipped", *texts])[1:], length)
    shingle_sets = [brute_force.shingles(text, length) for text in texts]
    overlaps, _ = token_sets.compare(token_sets, np.unique(token_sets.tokens))
    assert overlaps.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_local_connected_components_match_brute_force():
    edges = np.random.default_rng(9).integers(-300, 300, (2, 350))
    expected = brute_force.find_connected_components(
        edges.ravel().tolist(), edges.T.tolist()
    )
    assert dict(zip(*local_connected_components(*edges))) == expected


def test_empty_input_returns_no_rows(spark, scratch):
    assert near_duplicate_components(documents(spark, []), scratch).count() == 0
