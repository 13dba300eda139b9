"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists character
n-grams in descending order of frequency. Each document is assigned the language whose profile has
the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    create_map,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import distinct, search_sorted, text_batches
from forecourt.llm.columns import sanitized_text
from forecourt.llm.workers import configure_workers
from forecourt.sources.files import unique_name

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# The code points of an n-gram (up to three characters) are packed into a single integer.
_CODE_BITS = 21
_SPACE = ord(" ")
_SEGMENT_CHARS = 2**20
_OTHER, _ACCENT, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of all known n-grams. N-grams missing from a profile have rank `size`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, ranked_grams: Mapping[str, list[int]], size: int) -> LanguageProfiles:
        """Build profiles from each language's ranked n-grams. Earlier languages win ties."""
        grams = distinct(
            np.array(
                [gram for profile in ranked_grams.values() for gram in profile],
                np.int64,
            )
        )
        ranks = np.full((len(grams), len(ranked_grams)), size, np.min_scalar_type(size))
        for lang_index, profile in enumerate(ranked_grams.values()):
            ranks[grams.searchsorted(profile), lang_index] = np.arange(len(profile))
        return cls(tuple(ranked_grams), grams, ranks, size)

    def nearest(self, text: str, top_grams: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        grams, counts = count_grams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        doc_profile = grams[np.argsort(-counts, kind="stable")[:top_grams]]
        indexes, is_known = search_sorted(self.grams, doc_profile)
        ranks = self.ranks[indexes[is_known]]
        distances = np.abs(ranks - np.flatnonzero(is_known)[:, None]).clip(
            max=self.size
        )
        similarity = ((self.size - distances) * (ranks < self.size)).sum(axis=0)
        best = similarity.argmax()
        return self.languages[best], float(
            similarity[best] / (self.size * len(doc_profile))
        )


def learn_profiles(
    examples: DataFrame, *, size: int = 1000, docs_per_language: int | None = None
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, counted over full texts.

    `docs_per_language` downsamples larger languages to about that many examples by text hash; by
    default all are used. Rows with a null `lang` or no letters contribute no n-grams, and duplicate
    rows are counted separately. Frequency ties are broken by n-gram length, then code points.
    """
    configure_workers(examples.sparkSession)
    labelled = examples.select("lang", sanitized_text()).filter(isnotnull("lang"))
    langs_by_count = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = langs_by_count.take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the examples have more than {MAX_LANGUAGES} different languages"
        )
    if docs_per_language is not None and doc_counts:
        fractions = (
            lit(value)
            for lang, n in doc_counts
            for value in (lang, docs_per_language / n)
        )
        sample_key = pmod(xxhash64("text"), lit(2**32)) / 2**32
        labelled = labelled.filter(sample_key < create_map(*fractions)[col("lang")])

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profiles = (
        labelled.mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
    )
    ranked_grams = dict(profiles.collect())
    return LanguageProfiles.of(
        {lang: ranked_grams[lang] for lang, _ in doc_counts if lang in ranked_grams},
        size,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, top_grams: int = 300
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, replacing any existing columns with those names.

    Predictions use the full text and no other column. The result is `und` with score 0 if the text
    is null or has no letters, or if `profiles` is empty. Ties go to the language with the most
    training examples. Duplicate rows are preserved, and empty input gives empty output.
    """
    configure_workers(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_profiles.value.nearest(text.as_py(), top_grams) for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    result_col = unique_name("found")
    predict_udf = predict_language.asNondeterministic()
    fields = {name: col(result_col)[name] for name in ("lang_pred", "score")}
    return (
        docs.withColumn(result_col, predict_udf(sanitized_text()))
        .withColumns(fields)
        .drop(result_col)
    )


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text's lowercased, space-padded words, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    kinds = _character_kinds().take(code_points)
    if kinds.max() < _LETTER:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code_points = np.where(kinds, code_points, _SPACE)

    offsets = range(0, len(code_points), _SEGMENT_CHARS)
    segment_counts = [
        np.unique(_extract_segment_grams(code_points, start), return_counts=True)
        for start in offsets
    ]
    if len(segment_counts) == 1:
        return segment_counts[0]
    grams, counts = map(np.concatenate, zip(*segment_counts))
    grams, inverse = np.unique(grams, return_inverse=True)
    return grams, np.bincount(inverse, counts).astype(np.int64)


def _extract_segment_grams(code_points: np.ndarray, start: int) -> np.ndarray:
    """Return the n-grams that begin within the segment at offset `start`."""
    unigrams = code_points[start : start + _SEGMENT_CHARS + 2].astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
    in_word = unigrams != _SPACE
    candidates = (
        (unigrams, in_word),
        (bigrams, in_word[:-1] | in_word[1:]),
        (trigrams, in_word[1:-1]),
    )
    return np.concatenate(
        [grams[:_SEGMENT_CHARS][mask[:_SEGMENT_CHARS]] for grams, mask in candidates]
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # N-grams never span two words, so each language's texts can be concatenated before counting.
    for batch in text_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = count_grams(" ".join(texts.to_pylist()))
            langs = pa.repeat(lang, len(grams))
            yield pa.record_batch({"lang": langs, "gram": grams, "count": counts})


@cache
def _character_kinds() -> np.ndarray:
    kinds = {"L": _LETTER, "M": _ACCENT}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (kinds.get(category[0], _OTHER) for category in categories), np.uint8
    )
