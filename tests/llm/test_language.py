import zlib

import numpy as np
import pytest

from forecourt.llm import jobs, language
from forecourt.llm.language import identify_language, learn_profiles
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_table,
)
from tests.support import collect_multiset, collect_rows


def test_job_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    predictions = collect_rows(jobs.language_predictions(spark, sample_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        is_held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, is_held_out, _, _ in predictions
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean(
            [
                lang == labels[i]
                for i, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        > 0.98
    )


def test_edge_cases_are_classified_by_out_of_place_distance(spark):
    non_english_rows = [
        (n, generate_prose(n, lang=lang), lang)
        for n, lang in enumerate(["fr", "fr", "de"])
    ]
    rows = [
        row
        for row in [*EDGE_CASE_ROWS, *non_english_rows, (9, "Ωψ", None)]
        if "🚗" not in (row[1] or "")
    ]
    profiles = {
        lang: brute_force.rank_ngrams(
            [row[1] or "" for row in rows if row[2] == lang], 150
        )
        for lang in ("en", "fr", "de")
    }

    def expected_prediction(text):
        if not (top_ngrams := brute_force.rank_ngrams([text or ""], 100)):
            return "und", 0.0
        distances = {
            lang: brute_force.out_of_place_distance(top_ngrams, profiles[lang], 150)
            for lang in profiles
        }
        best_lang = min(distances, key=distances.get)
        return best_lang, pytest.approx(
            1 - distances[best_lang] / (150 * len(top_ngrams))
        )

    docs = documents(spark, rows)
    predictions = identify_language(docs, learn_profiles(docs, size=150), top_grams=100)
    assert len(predictions.columns) == len(docs.columns) + 1
    actual = collect_rows(predictions.select("text", "lang_pred", "score"))
    assert [row[1:] for row in actual] == [expected_prediction(row[1]) for row in rows]


def test_segmenting_long_text_preserves_ngram_counts(monkeypatch):
    text = generate_prose(1, 200, "fr") + " é"
    expected = language.count_grams(text)
    monkeypatch.setattr(language, "_SEGMENT_CHARS", 7)
    np.testing.assert_equal(language.count_grams(text), expected)
    assert not len(language.count_grams("́ 1")[0])


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = learn_profiles(documents(spark, []), docs_per_language=5)
    predictions = identify_language(documents(spark, [(1, "text")]), empty_profiles)
    assert collect_multiset(predictions.select("lang_pred", "score")) == {
        ("und", 0.0): 1
    }
    assert identify_language(documents(spark, []), empty_profiles).count() == 0
