"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the `documents` schema. Each result is materialized to shared storage and read back, so
losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from forecourt.llm import jobs
from forecourt.llm.columns import WORD
from forecourt.llm.language import UNDETERMINED, identify_language, learn_profiles
from forecourt.llm.line_dedup import BoilerplateRule, drop_boilerplate, text_key
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from forecourt.llm.packing import pack_documents
from forecourt.sources.scratch import ScratchSpace

# Minimum similarity to a language profile for a text to be assigned that language.
MIN_LANGUAGE_SCORE = 0.2
# A source spans many sites, so its boilerplate lines are relatively rarer than within one site.
SOURCE_BOILERPLATE = BoilerplateRule(max_ratio=0.005, min_pages=3)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Label each document with its detected language, dropping those where detection fails.

    Null and empty texts are dropped. If no document has a `lang` to train on, all are dropped.
    """
    detected_df = identify_language(
        docs, learn_profiles(docs, docs_per_language=jobs.DOCS_PER_LANGUAGE)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _select_document_columns(
        detected_df.filter(is_known).withColumn("lang", col("lang_pred"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and drop documents that contain only boilerplate.

    Exact and near duplicates count once, so the next stage still has an intact copy to keep.
    Documents with a null source or no words pass through unchanged.
    """
    scratch = ScratchSpace(spark)
    groups_df = _near_duplicate_groups(docs, scratch)
    cleaned_df = drop_boilerplate(
        docs, scratch, SOURCE_BOILERPLATE, host="source", groups=groups_df
    )
    return _select_document_columns(
        cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(WORD))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with a null id or no words are excluded from deduplication and always kept.
    """
    return _select_document_columns(drop_near_duplicates(docs, ScratchSpace(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by dropping, truncating or duplicating documents.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    mix = mix_sources(
        docs, jobs.repeating_weights, ScratchSpace(spark), jobs.DEFAULT_MIX_PLAN
    )
    return _select_document_columns(mix.take(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicate and empty ones, and pack the chunks into sequences."""
    return pack_documents(
        docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER), ScratchSpace(spark)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Texts are processed in full regardless of length. Columns outside the `documents` schema are
    dropped, and an empty table produces an empty result.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs


def _near_duplicate_groups(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each near duplicate to its group by text key, since ids may be null or non-unique."""
    texts_df = docs.select(text_key().alias("doc_id"), "text")
    components_df = near_duplicate_components(texts_df, scratch).select(
        "doc_id", "component_id"
    )
    return scratch.stage(components_df.filter("doc_id != component_id").distinct())


def _select_document_columns(df: DataFrame) -> DataFrame:
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)
