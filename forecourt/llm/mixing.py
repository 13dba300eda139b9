"""Weighted source mixing by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into blocks. For each output shard, the number
of slots per source is sampled from a multinomial distribution. A source's slots are numbered across
all shards and mapped to its blocks by a pseudorandom permutation, which is computed on the fly and
differs for each epoch. Blocks are therefore sampled without replacement within an epoch, and can
be fetched with an equi-join on the block index.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import splitmix64
from forecourt.llm.columns import WORD, sanitized_text, split_words
from forecourt.llm.workers import configure_workers
from forecourt.operators.ordered import running_totals
from forecourt.operators.skew import join_on
from forecourt.operators.stacking import union_by_name
from forecourt.sources.scratch import ScratchSpace

# Only the per-source table is collected to the driver and broadcast, so its size is capped.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_DOCUMENT_KEYS = ["doc_id", "fingerprint"]
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixPlan:
    """Configuration for the size of a mix and its block and shard layout."""

    # Output size as a multiple of the combined size of all sources.
    total_share: float = 1.0
    # Maximum passes over a source. Any shortfall is redistributed among the other sources.
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    `documents` has each document's `size`, `source_size` and its source's `target`. `spans` has one
    row per sampled document span: `start` and `length` in words, the source's `epoch`, the output
    `shard`, the `position` used to sort blocks within the shard, and the span's `offset` within
    its block.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count in `taken`, summed across epochs."""
        metadata_cols = ["size", "source_size", "target"]
        return (
            union_by_name(self.documents, self.spans.select(*_DOCUMENT_KEYS, "length"))
            .groupBy(*_DOCUMENT_KEYS)
            .agg(
                *(F.max(name).alias(name) for name in metadata_cols),
                zeroifnull(F.sum("length")).alias("taken"),
            )
            .drop("fingerprint")
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus from `docs`, with one row per sampled document and epoch.

        Fully sampled texts are unchanged; others are reduced to their sampled words. Adds or
        replaces the columns `epoch` and `shard`, the first shard that contains the row.
        """
        # A single string join key matches null IDs and shuffles the texts only once.
        join_key = concat_ws(":", *_DOCUMENT_KEYS).alias("document")
        sampled = self.spans.groupBy(join_key, "epoch").agg(
            F.min("shard").alias("shard"),
            when(
                F.sum("length") < F.max("size"),
                sort_array(collect_list(struct("start", "length"))),
            ).alias("parts"),
        )
        wrapped = docs.select("doc_id", _fingerprint(), struct("*").alias("row"))
        joined = (
            wrapped.groupBy(join_key)
            .agg(first("row").alias("row"))
            .join(sampled, "document")
        )
        excerpt = _extract_word_spans(
            when(isnotnull("parts"), make_valid_utf8("row.text")), "parts"
        )
        output_row = (
            col("row")
            .withField("text", coalesce("cut", "row.text"))
            .withField("epoch", col("epoch"))
            .withField("shard", col("shard"))
        )
        return (
            joined.withColumn("cut", excerpt)
            .select(output_row.alias("row"))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame, weights: Weights, scratch: ScratchSpace, plan: MixPlan = MixPlan()
) -> Mix:
    """Sample a mix in which each `source` contributes its target size, rounded to whole words.

    `weights` is either a mapping from source to weight, with missing sources defaulting to 0, or a
    function that returns weights for the list of sources (sorted by code point, nulls last). The
    result is deterministic for the same rows and seed, regardless of partitioning.

    Null is a valid source or ID. Null and empty texts have size 0 and are never sampled; long texts
    span multiple blocks. Rows are deduplicated by ID, source and text. Other columns are ignored,
    and empty input gives an empty mix.
    """
    configure_workers(docs.sparkSession)
    word_count = F.size(split_words(sanitized_text())).cast("long").alias("size")
    doc_sizes = scratch.stage(
        docs.select("doc_id", _fingerprint(), "source", word_count).distinct()
    )
    sources = _plan_sources(doc_sizes, weights, plan)
    broadcast_sources = broadcast(docs.sparkSession.createDataFrame(sources))
    documents = join_on(
        doc_sizes, broadcast_sources, ["source"], "inner", null_safe=True
    )

    slots = _sample_slots(broadcast_sources, sources["quota"].to_numpy(), plan, scratch)
    spans = (
        _split_into_blocks(documents, plan, scratch)
        .join(slots, ["number", "block"])
        .withColumn("length", least("length", col("wanted") - col("offset")))
        .filter("length > 0")
    )
    doc_cols = *_DOCUMENT_KEYS, "source", "size"
    return Mix(
        documents.select(*doc_cols, "source_size", "target"),
        spans.select(
            *doc_cols, "start", "length", "epoch", "shard", "position", "offset"
        ),
    )


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, capping at `limits` and redistributing the excess by weight."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_limit = shares > limits
        if not exceeds_limit.any():
            break
        shares[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return shares


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    result = indexes.astype(np.uint64)
    keys = keys.view(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(indexes < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending].view(np.int64) >= sizes[pending]]
    return result.view(np.int64)


def _fingerprint() -> Column:
    return xxhash64(isnull("source"), "source", "text").alias("fingerprint")


def _plan_sources(doc_sizes: DataFrame, weights: Weights, plan: MixPlan) -> pa.Table:
    """Compute each source's `number`, size, `target`, rounded word `goal` and block `quota`."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    names = sources["source"].to_pylist()
    n_words = sources["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_by_weight(
        plan.total_share * n_words.sum(),
        np.array(source_weights),
        plan.max_epochs * n_words,
    )

    rounded_targets = np.rint(targets).astype(np.int64)
    n_blocks = -(-n_words // plan.block_words)
    full_epochs, remaining_words = np.divmod(rounded_targets, np.maximum(n_words, 1))
    return pa.table(
        {
            "source": sources["source"],
            "number": np.arange(len(names)),
            "source_size": n_words,
            "target": targets,
            "goal": rounded_targets,
            "n_blocks": n_blocks,
            "quota": full_epochs * n_blocks - (-remaining_words // plan.block_words),
        }
    )


def _split_into_blocks(
    documents: DataFrame, plan: MixPlan, scratch: ScratchSpace
) -> DataFrame:
    """Split each document into one span per source `block`, with its `offset` in that block."""
    # Order by a seeded hash so that adjacent input documents do not cluster in the same block.
    shuffled = (
        documents.filter("size > 0")
        .select(*_DOCUMENT_KEYS, "source", "number", "size")
        .withColumn("turn", xxhash64(lit(plan.seed), *_DOCUMENT_KEYS))
    )
    doc_offsets = running_totals(
        shuffled, ["number"], ["turn", *_DOCUMENT_KEYS], {"end": "size"}, scratch
    )
    doc_start = col("end") - col("size")
    doc_end = col("end")
    block_size = plan.block_words
    blocks = sequence(
        _integer_divide(doc_start, block_size), _integer_divide(doc_end - 1, block_size)
    )
    block_start = col("block") * block_size
    span_start = greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", explode(blocks)).withColumns(
        {
            "start": span_start - doc_start,
            "offset": span_start - block_start,
            "length": least(doc_end, block_start + block_size) - span_start,
        }
    )


def _sample_slots(
    sources: DataFrame, quotas: np.ndarray, plan: MixPlan, scratch: ScratchSpace
) -> DataFrame:
    """Return each slot's `shard`, `position`, source `number`, `epoch`, `block` and `wanted` words.

    Sampled counts can deviate from a source's quota. Excess slots are dropped and any shortfall is
    distributed round-robin across the shards, so every source meets its `goal` exactly.
    """
    n_shards = int(-(-quotas.sum() // plan.shard_blocks))
    sample_fn = partial(_sample_block_counts, quotas / max(quotas.sum(), 1), plan)
    sampled = sources.sparkSession.range(n_shards).mapInArrow(
        sample_fn, "shard long, number long, n long"
    )
    padding = sources.select(
        lit(n_shards).alias("shard"), "number", col("quota").alias("n")
    )
    counts = scratch.stage(sampled.unionByName(padding))
    cumulative_counts = running_totals(
        counts, ["number"], ["shard"], {"end": "n"}, scratch
    )

    first_slot = col("end") - col("n")
    last_slot = least("end", "quota") - 1
    slot = col("slot")
    shard = col("shard")
    epoch = col("epoch")
    slot_in_epoch = slot % col("n_blocks")
    seed = lit(plan.seed)
    # A source's trailing partial block is not permuted, so each slot's word offset is known.
    full_blocks = _integer_divide(col("source_size"), plan.block_words)
    word_offset = epoch * col("source_size") + slot_in_epoch * plan.block_words
    return (
        cumulative_counts.join(sources, "number")
        .filter(first_slot <= last_slot)
        .withColumn("slot", explode(sequence(first_slot, last_slot)))
        .withColumn("epoch", _integer_divide(slot, col("n_blocks")))
        .select(
            when(shard < n_shards, shard)
            .otherwise(slot % max(n_shards, 1))
            .alias("shard"),
            xxhash64(seed, "slot", "number").alias("position"),
            "number",
            "epoch",
            _permute_column(
                slot_in_epoch, full_blocks, xxhash64(seed, "source", "epoch")
            ).alias("block"),
            (col("goal") - word_offset).alias("wanted"),
        )
    )


def _sample_block_counts(
    shares: np.ndarray, plan: MixPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            rng = np.random.default_rng([plan.seed, shard])
            counts = rng.multinomial(plan.shard_blocks, shares)
            source_ids = np.flatnonzero(counts)
            shards = np.full(len(source_ids), shard)
            yield pa.record_batch(
                {"shard": shards, "number": source_ids, "n": counts[source_ids]}
            )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _permute_column(index: Column, size: Column, key: Column) -> Column:
    @arrow_udf("long")
    def permute_udf(indexes: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indexes.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for the join key's null check.
    return permute_udf.asNondeterministic()(index, size, key)


def _extract_word_spans(text: Column, spans_col: str) -> Column:
    """Extract the words within the given spans, preserving each word's trailing whitespace."""

    def extract_spans(doc_text: str, spans: list[dict]) -> str:
        starts = [
            *(word.start() for word in re.finditer(WORD, doc_text)),
            len(doc_text),
        ]
        return "".join(
            doc_text[starts[s["start"]] : starts[s["start"] + s["length"]]]
            for s in spans
        )

    @arrow_udf("string")
    def extract_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist())
        return pa.array(
            [spans and extract_spans(t.as_py(), spans) for t, spans in rows],
            pa.string(),
        )

    return extract_spans_udf(text, spans_col)
