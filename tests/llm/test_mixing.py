from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt.llm import jobs
from forecourt.llm.mixing import MixPlan, mix_sources, permute
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_table,
)
from tests.support import (
    collect_multiset,
    get_physical_plan,
    collect_rows,
    count_shuffles_after_scan,
)

PLAN = MixPlan(total_share=0.9, block_words=50, shard_blocks=20)
WEIGHTS = {"web": 4, "news": 3, None: 2, "blank": 1, "absent": 9}
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_prose(n, 10 * n), "en", "news") for n in range(30)),
    (50, "", "en", "blank"),
    (51, "never wanted", "en", "unweighted"),
]


def test_job_samples_target_word_count_per_source(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_sample_table(sample_dir, "documents")}
    source_sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        source_sizes[doc["source"]] += len(brute_force.words(doc["text"]))
    weights = {
        source: [3, 1, 2][i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = brute_force.compute_source_targets(source_sizes, weights, 1.5, 2)

    for doc_id, doc_size, source_size, target, n_sampled in collect_rows(
        jobs.source_mix(spark, sample_dir)
    ):
        source = docs[doc_id]["source"]
        assert doc_size == len(brute_force.words(docs.pop(doc_id)["text"]))
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert target // source_size * doc_size <= n_sampled <= 2 * doc_size
        sampled_words[source] += n_sampled
    assert not docs and sampled_words == pytest.approx(targets, abs=0.51)


def test_edge_cases_are_mixed_into_whole_blocks_and_shards(spark, scratch, as_if_large):
    docs = documents(spark, ROWS)
    mix = mix_sources(docs, WEIGHTS, scratch, PLAN)
    spans = mix.spans.collect()
    words_by_doc = {row[0]: brute_force.words(row[1]) for row in ROWS}
    source_sizes = Counter()
    sampled_words = Counter()
    block_sizes = defaultdict(int)
    expected_words = defaultdict(list)
    for row in set(ROWS):
        source_sizes[row[3]] += len(words_by_doc[row[0]])
    for span in sorted(spans, key=lambda span: span.offset):
        assert block_sizes[span.shard, span.position] == span.offset
        block_sizes[span.shard, span.position] += span.length
        sampled_words[span.source] += span.length
    targets = brute_force.compute_source_targets(source_sizes, Counter(WEIGHTS), 0.9, 2)
    assert {source: sampled_words[source] for source in source_sizes} == pytest.approx(
        targets, abs=0.51
    )
    assert (
        max(block_sizes.values()) == 50
        and sum(size < 50 for size in block_sizes.values()) <= 6
    )
    shard_sizes = Counter(shard for shard, _ in block_sizes)
    assert (
        len(shard_sizes) == -(-len(block_sizes) // 20)
        and max(shard_sizes.values()) <= 25
    )
    assert {span.source for span in spans if span.shard == 0} >= {"web", "news"}

    for span in sorted(spans, key=lambda span: span.start):
        expected_words[span.doc_id, span.epoch] += words_by_doc[span.doc_id][
            span.start :
        ][: span.length]
    corpus = mix.take(scratch.stage(docs))
    assert count_shuffles_after_scan("a.b", get_physical_plan(corpus)) == [1]
    mixed = collect_rows(corpus.select("doc_id", "epoch", "text", "`a.b`"))
    assert len(mixed) == len(expected_words) and {row[3] for row in mixed} == {"a.b"}
    assert {row[:2]: brute_force.words(row[2]) for row in mixed} == expected_words

    reordered = documents(spark, ROWS[::-1]).repartition(2)
    assert collect_multiset(
        mix_sources(reordered, WEIGHTS, scratch, PLAN).spans
    ) == Counter(map(tuple, spans))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    indexes = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    perm_a, perm_b = (
        permute(indexes, sizes, np.full(size + 1, key)) for key in (-5, 6)
    )
    assert sorted(perm_a) == sorted(perm_b) == indexes.tolist() and perm_a[-1] == size
    assert (
        size < 1000
        or abs(np.corrcoef([indexes, perm_a, perm_b]) - np.eye(3)).max() < 0.15
    )


def test_empty_input_returns_empty_mix(spark, scratch):
    assert mix_sources(documents(spark, []), WEIGHTS, scratch).usage().count() == 0
