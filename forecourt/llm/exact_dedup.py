"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass finds candidate duplicate hashes. The second shuffles and compares only the rows
with a candidate hash; all other rows skip the shuffle.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null
text is treated as empty. Each group keeps the row with the smallest `doc_id`, with nulls ordered
last. Exactly one row is kept on a tie, including ties between identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
)

from forecourt.llm.columns import sanitized_text
from forecourt.operators.bloom import N_WORDS, BloomFilter
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

# Matches whitespace runs that are not already a single space.
_IRREGULAR_SPACES = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest() -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return sha2(regexp_replace(sanitized_text(), _IRREGULAR_SPACES, " "), 256)


def find_exact_copies(
    docs: DataFrame, scratch: ScratchSpace, *, filter_words: int = N_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts of any length are read once. Other columns are ignored. Empty input gives empty output.
    """
    # The row ID is the tiebreaker. Materialise it so that it is stable across later steps.
    digests = scratch.stage(
        docs.select(
            "doc_id",
            text_digest().alias("text_sha256"),
            monotonically_increasing_id().alias("row"),
        )
    )
    bloom_filter = BloomFilter.of_repeated_keys(
        digests, "text_sha256", scratch, filter_words
    )
    candidates, unique_rows = bloom_filter.split(digests, "text_sha256")

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
    groups = candidates.groupBy("text_sha256").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    joined = lookup_join(candidates, scratch.stage(groups), ["text_sha256"], "inner")
    singletons = unique_rows.withColumns(
        {"keeper": sort_key, "group_size": lit(1).cast("long")}
    )
    return joined.unionByName(singletons).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(
    docs: DataFrame, scratch: ScratchSpace, *, filter_words: int = N_WORDS
) -> DataFrame:
    """Deduplicate rows by normalised text, preserving all columns regardless of their names."""
    bloom_filter = BloomFilter.of_repeated_keys(
        docs, text_digest(), scratch, filter_words
    )
    candidates, unique_rows = bloom_filter.split(docs, text_digest())
    sort_key = struct(isnull("row.doc_id"), "row.doc_id")
    deduplicated = (
        candidates.select(text_digest().alias("digest"), struct("*").alias("row"))
        .groupBy("digest")
        .agg(min_by("row", sort_key).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))
