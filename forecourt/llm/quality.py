"""Quality filtering by distribution divergence, using only DataFrame operations.

Prose in a given language has a stable distribution of character classes and common words. Keyword
lists, all-caps text and symbol noise do not. After base rules on length and repetition, each
document's two histograms are compared with its language's reference by Jensen-Shannon distance.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    ln,
    log2,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.columns import (
    SPACES,
    WORD,
    sanitized_text,
    with_computed_once,
    split_words,
)
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

WINDOW_WORDS = 5
SYMBOLS = r"#*$%&|<>"
# Lowercase and caseless letters, accents and whitespace make up nearly all ordinary text.
# Strip the ASCII ones first, because the JVM matches a simple character class much faster.
_PLAIN_ASCII = f"[{string.ascii_lowercase} ]+"
_PLAIN = r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Remaining character classes: uppercase, digits and punctuation. Anything else is a symbol.
_MARK_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", rf"[\p{{P}}&&[^{SYMBOLS}]]")
_N_CLASSES = len(_MARK_CLASSES) + 3

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 (identical distributions) to 1 (disjoint)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # The word histogram has one bin for each of a language's most frequent words.
    common_words: int = 16
    max_class_distance: float = 0.17
    max_word_distance: float = 0.2
    # Shorter documents are not compared, because sampling noise dominates their histograms.
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    # A language needs this many words in documents passing the base rules to have a reference.
    min_reference_words: int = 1000


def evaluate_quality(
    docs: DataFrame,
    scratch: ScratchSpace,
    rules: QualityRules = QualityRules(),
    *,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, base measures, `base_failed`, `kept` and both distances.

    Reference histograms are summed over the `trusted` documents (`docs` by default) in two passes:
    first over those that pass the base rules, then over those accepted by that first reference, so
    that low-quality text does not skew the baseline. A distance is null and causes no rejection if
    the document is too short or has no reference. If its `lang` has no reference (for example, when
    null), its character classes are compared with the pooled histogram of all languages.

    A null text has no words and fails the base rules. Texts are never truncated. Null ids and
    duplicate rows are each counted and each get a result. Word frequency ties are broken
    alphabetically. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = scratch.stage(
        _common_words(docs if trusted is None else trusted, rules)
    )
    measures = scratch.stage(_compute_measures(docs, vocabulary, rules))
    trusted_measures = (
        measures
        if trusted is None
        else scratch.stage(_compute_measures(trusted, vocabulary, rules))
    )
    base_passed = trusted_measures.filter(~col("base_failed"))
    inliers = _compare_to_reference(base_passed, base_passed, rules, scratch).filter(
        "kept"
    )
    results = _compare_to_reference(
        measures, inliers.select(*measures.columns), rules, scratch
    )
    return results.select(
        "doc_id",
        *BASE_MEASURES,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column | str, right: Column | str) -> Column:
    """Return the base-2 Jensen-Shannon distance of two count arrays, or null if either is empty."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)) / 2)

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms, "double")))


def _compare_to_reference(
    measures: DataFrame,
    reference_measures: DataFrame,
    rules: QualityRules,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the distances from the aggregated reference histograms, and the `kept` flag."""
    lang_histograms = scratch.stage(
        reference_measures.groupBy("lang").agg(
            _sum_histograms("class_counts", _N_CLASSES).alias("usual_classes"),
            _sum_histograms("word_counts", rules.common_words + 1).alias("usual_words"),
        )
    )
    pooled = lit(
        lang_histograms.agg(_sum_histograms("usual_classes", _N_CLASSES)).first()[0]
    ).cast("array<long>")
    references = lang_histograms.filter(
        _array_sum("usual_words") >= rules.min_reference_words
    )
    class_distance = jensen_shannon_distance(
        "class_counts", coalesce("usual_classes", pooled)
    )
    word_distance = jensen_shannon_distance("word_counts", "usual_words")
    scored = with_computed_once(
        lookup_join(measures, references, ["lang"]),
        class_distance=when(
            col("n_chars") >= rules.min_chars_to_compare, class_distance
        ),
        word_distance=when(col("n_words") >= rules.min_words_to_compare, word_distance),
    )
    is_class_outlier = _significantly_exceeds(
        "class_distance", rules.max_class_distance, _N_CLASSES, "n_chars"
    )
    is_word_outlier = _significantly_exceeds(
        "word_distance", rules.max_word_distance, rules.common_words, "n_words"
    )
    return scored.withColumn(
        "kept", ~(col("base_failed") | is_class_outlier | is_word_outlier)
    )


def _significantly_exceeds(
    distance_column: str, threshold: float, n_bins: int, count_column: str
) -> Column:
    """Check whether a distance exceeds its threshold by more than sampling noise.

    Sampling alone gives a histogram a squared distance of about bins / (8 ln 2 * count). The
    tolerance is twice that, so that documents are not rejected just for being short.
    """
    tolerance = n_bins / (4 * ln(lit(2.0)) * greatest(count_column, lit(1)))
    return coalesce(col(distance_column) ** 2 > threshold**2 + tolerance, lit(False))


def _common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the hashes of the most frequent words in each language."""
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        docs.filter(isnotnull("lang"))
        .select("lang", explode(split(sanitized_text(), SPACES)).alias("word"))
        .filter(col("word") != "")
        .groupBy("lang", "word")
        .count()
        # Spark applies this limit per task before the shuffle, so no task gets a whole language.
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(xxhash64("word"))).alias("common"))
    )


def _compute_measures(
    docs: DataFrame, vocabulary: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each document's base measures and histograms with row-level expressions."""
    df = lookup_join(
        docs.select("doc_id", "lang", sanitized_text()), vocabulary, ["lang"]
    )
    df = with_computed_once(
        df,
        n_chars=length("text"),
        words=split_words("text"),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        marks=regexp_replace(regexp_replace("text", _PLAIN_ASCII, ""), _PLAIN, ""),
    )
    df = with_computed_once(
        df,
        hashes=transform("words", lambda word: xxhash64(word)),
        n_words=size("words"),
        word_chars=length(concat_ws("", "words")),
        n_symbols=_count_chars("marks", f"[{SYMBOLS}]"),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        mark_counts=array(
            *(_count_chars("marks", char_class) for char_class in _MARK_CLASSES)
        ),
        n_marks=length("marks"),
    )
    df = _with_repeat_words(df)

    n_words = col("n_words")
    word_chars = col("word_chars")
    n_marks = col("n_marks")
    other_class_counts = array(
        word_chars - n_marks,
        col("n_chars") - word_chars,
        n_marks - _array_sum("mark_counts"),
    )
    hashes_without_word = (
        array_remove("hashes", get("common", i)) for i in range(rules.common_words)
    )
    common_counts = array(
        *(coalesce(n_words - array_size(rest), lit(0)) for rest in hashes_without_word)
    )
    is_repetitive = 100 * col(
        "n_repeat_words"
    ) > rules.max_repeat_percent * n_words.cast("long")
    return with_computed_once(df, uses=common_counts).select(
        "doc_id",
        "lang",
        "n_chars",
        *(col(name).cast("long") for name in BASE_MEASURES),
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        concat("mark_counts", other_class_counts).alias("class_counts"),
        concat("uses", array(n_words - _array_sum("uses"))).alias("word_counts"),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by repeated n-grams, in O(n log n)."""

    def hash_ngram(first_hash: Column, start: Column) -> Column:
        return xxhash64(
            first_hash, *(col("hashes")[start + i] for i in range(1, WINDOW_WORDS))
        )

    def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = get("ordered", index - 1)
        next_entry = get("ordered", index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    def count_covered_words(start: Column, index: Column) -> Column:
        return least(get("starts", index + 1) - start, lit(WINDOW_WORDS))

    n_windows = greatest(col("n_words") - WINDOW_WORDS + 1, lit(0))
    df = with_computed_once(
        df, windows=transform(F.slice("hashes", 1, n_windows), hash_ngram)
    )
    starts = sequence(lit(1), n_windows)
    indexed_windows = arrays_zip(col("windows").alias("window"), starts.alias("start"))
    has_repeats = size(array_distinct("windows")) < n_windows
    df = with_computed_once(df, ordered=when(has_repeats, sort_array(indexed_windows)))
    repeated_windows = F.filter("ordered", has_adjacent_duplicate)
    df = with_computed_once(df, starts=sort_array(repeated_windows["start"]))
    n_covered = _array_sum(transform("starts", count_covered_words))
    return df.withColumn("n_repeat_words", coalesce(n_covered, lit(0)))


def _count_chars(column: str, char_class: str) -> Column:
    return length(column) - length(regexp_replace(column, f"{char_class}+", ""))


def _array_sum(values: Column | str, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def _normalize_counts(counts: Column | str) -> Column:
    return zip_with(
        counts, array_repeat(_array_sum(counts), array_size(counts)), try_divide
    )


def _sum_histograms(histogram: str, n_bins: int) -> Column:
    return array(*(F.sum(col(histogram)[i]) for i in range(n_bins)))
