import random
from collections import Counter

import pytest

from forecourt.llm import jobs
from forecourt.llm.quality import jensen_shannon_distance, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_table,
    read_sample_texts,
)
from tests.support import make_df, collect_rows


def expected_base_metrics(text):
    metrics = brute_force.compute_base_metrics(text)
    return (*metrics, metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0])


def test_quality_job_matches_reference_metrics_and_labels(spark, sample_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(jobs.quality_verdicts(spark, sample_dir))
    }
    expected = {
        doc_id: expected_base_metrics(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == expected
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels[i], actual[i][6]) for i in labels if not actual[i][5]
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_metrics_match_reference_for_edge_case_and_repetitive_rows(
    spark, scratch, as_if_large
):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", "<é> ", "\r"]
    random_rows = [(n, "".join(rng.choices(fragments, k=n)), "en") for n in range(150)]
    rows = [*EDGE_CASE_ROWS, *random_rows]
    actual = collect_rows(evaluate_quality(documents(spark, rows), scratch))
    assert Counter(row[:7] for row in actual) == Counter(
        (r[0], *expected_base_metrics(r[1])) for r in rows
    )
    assert not any(row[6] and row[7] for row in actual)
    assert all(row[7] for row in actual if row[0] in (None, 2000, 2001, 2002))


def test_each_histogram_rejects_outliers_except_short_documents(spark, scratch):
    trusted_rows = [
        (n, generate_prose(n, lang=lang), lang)
        for n in range(30)
        for lang in ("en", "fr")
    ]
    text = generate_prose("new", 300)
    cases = {
        (text, "en"): True,
        (text.upper(), "en"): False,
        (text.upper(), "unknown"): False,
        (text.replace(" ", "### "), "en"): False,
        (" ".join(word for word in text.split() if len(word) > 4), "en"): False,
        (text, "fr"): False,
        (text, "unknown"): True,
        (generate_prose("new", 12).upper(), "en"): True,
    }
    docs_df = documents(spark, [(n, *case) for n, case in enumerate(cases)])
    result_df = evaluate_quality(
        docs_df, scratch, trusted=documents(spark, trusted_rows)
    )
    assert dict(collect_rows(result_df.select("doc_id", "kept"))) == dict(
        enumerate(cases.values())
    )


def test_supports_languages_with_long_stop_words(spark, scratch):
    def join_with_suffix(words):
        return " ".join(f"{word}ainen" for word in words)

    trusted_df = documents(
        spark, [(n, join_with_suffix(generate_prose(n).split())) for n in range(30)]
    )
    words = generate_prose("new", 300).split()
    keywords = [word for word in words if len(word) > 4]
    docs_df = documents(
        spark, [(0, join_with_suffix(words)), (1, join_with_suffix(keywords))]
    )
    result_df = evaluate_quality(docs_df, scratch, trusted=trusted_df)
    assert dict(collect_rows(result_df.select("doc_id", "kept"))) == {0: True, 1: False}


def test_jensen_shannon_distance_matches_reference(spark):
    pairs = [([1, 0], [0, 9]), ([2, 6], [1, 3]), ([5, 0, 2], [1, 7, 2])]
    counts_df = make_df(
        spark, "p array<long>, q array<long>", [*pairs, ([0, 0], [1, 1]), ([1], None)]
    )
    expected = [
        pytest.approx(brute_force.jensen_shannon(*pair), abs=1e-7) for pair in pairs
    ]
    actual = [
        distance
        for (distance,) in collect_rows(
            counts_df.select(jensen_shannon_distance("p", "q"))
        )
    ]
    assert actual == [*expected, None, None]


def test_empty_input_returns_no_rows(spark, scratch):
    assert evaluate_quality(documents(spark, []), scratch).count() == 0
