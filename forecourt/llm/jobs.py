"""Predefined jobs that run each operator with production settings on a full input table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from forecourt.llm.exact_dedup import find_exact_copies
from forecourt.llm.language import identify_language, learn_profiles
from forecourt.llm.line_dedup import drop_boilerplate
from forecourt.llm.mixing import MixPlan, mix_sources
from forecourt.llm.near_dedup import near_duplicate_components
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import evaluate_quality
from forecourt.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from forecourt.llm.token_counts import UnigramModel, count_tokens
from forecourt.llm.toxicity import score_toxicity, train_chain
from forecourt.llm.web_pages import extract_host, extract_visible_text
from forecourt.sources.files import unique_name
from forecourt.sources.scratch import ScratchSpace, get_checkpoint_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
DEFAULT_MIX_PLAN = MixPlan(total_share=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)
DOCS_PER_LANGUAGE = 10_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeating_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(
        docs, repeating_weights, ScratchSpace(spark), DEFAULT_MIX_PLAN
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's spam probability, then its toxicity probability given that result."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    labels = labels.withColumn("spam", col("quality") == 0)
    scored = score_toxicity(
        docs, train_chain(docs, labels, ["spam", "toxic"], ScratchSpace(spark))
    )
    return scored.select(
        "doc_id", "p_spam", "p_toxic", (col("p_toxic") >= 0.5).alias("toxic")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    profiles = learn_profiles(
        docs.filter(~held_out), docs_per_language=DOCS_PER_LANGUAGE
    )
    predictions = identify_language(docs, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether they are typical for its language."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), ScratchSpace(spark)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept for that group."""
    return find_exact_copies(
        read_table(spark, data_dir, "documents"), ScratchSpace(spark)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), ScratchSpace(spark)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Locate secrets in each document. Pass a `ledger` directory to scan incrementally."""
    ledger_dir = ledger or f"{get_checkpoint_dir(spark)}/{unique_name('ledger')}"
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, BlobLedger(spark, ledger_dir), ScratchSpace(spark))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_path, ScratchSpace(spark)).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page and remove its host's boilerplate lines."""
    pages = read_table(spark, data_dir, "pages")
    scratch = ScratchSpace(spark)
    host = extract_host("url").alias("host")
    text = extract_visible_text("html").alias("text")
    return drop_boilerplate(scratch.stage(pages.select("page_id", host, text)), scratch)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and tokens in each document."""
    docs = read_table(spark, data_dir, "documents")
    model = UnigramModel.from_sentencepiece(
        tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(docs, model)
