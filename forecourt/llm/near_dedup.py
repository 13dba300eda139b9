"""Exact Jaccard similarity join on word shingles, and near-duplicate removal.

Each document is represented by its set of distinct shingles, with ASCII letters lowercased and each
shingle hashed to 64 bits. Documents with identical sets are collapsed to their smallest id. Sets
with too many exclusive shingles to reach the threshold are then pruned, and all links (matching
pairs) among the remaining sets are found through a token-group matrix.

Null, empty and blank texts produce the empty set and match nothing, not even each other. Texts are
never truncated, and the threshold is inclusive. Rows with a null id are excluded because a link
cannot reference them. Rows that share an id are treated as one document with the union of their
links. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from forecourt.llm.arrays import (
    flatten_list_array,
    run_starts,
    text_batches,
    to_list_array,
)
from forecourt.llm.columns import sanitized_text
from forecourt.llm.shingles import SimilarityConfig, TokenSets
from forecourt.llm.token_groups import (
    GROUP_TOKENS,
    LINKS_SCHEMA,
    SKETCH_TOKENS,
    TokenGroupJoin,
    spanning_links,
)
from forecourt.llm.workers import configure_workers
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.components import connected_components
from forecourt.operators.sizes import estimated_bytes
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

# Token ownership is sampled at this multiple of the fraction of tokens a set may leave unmatched.
# That is enough to prune most sets; any that are not pruned go through the join as usual.
_UNIQUE_SHARE_MARGIN = 1.4
_BUCKET_TOKENS = 2**20
_MIN_BUCKETS = 512
_PACKED_TEXT_BYTES = 2**22
_MULTIPLE_OWNERS = 0
_LINK_BYTES_PER_TASK = 2**23

# The two halves of a set's 128-bit hash.
_DIGEST_COLUMNS = ["key", "check"]


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join result, with pairs of identical sets left implicit.

    `members` has every row's `doc_id`, `n_shingles` and `class_id`, the smallest id with an
    identical set. `links` has one row per matching pair of distinct sets: their class ids as `left`
    and `right`, and their `jaccard` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    scratch: ScratchSpace,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    group_tokens: int = GROUP_TOKENS,
) -> JaccardJoin:
    """Find all matching pairs. Output and cost are quadratic in near-duplicate cluster size."""
    return _run_similarity_join(
        docs, TokenGroupJoin(similarity, True, group_tokens), scratch
    )[1]


def near_duplicate_components(
    docs: DataFrame,
    scratch: ScratchSpace,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Pairs already known to be connected are skipped, which does not affect the components.
    """
    shingle_counts, join_result = _run_similarity_join(
        docs, TokenGroupJoin(similarity, False, group_tokens), scratch
    )
    edges = join_result.links.select("left", "right").union(
        join_result.members.select("class_id", "doc_id")
    )
    edges = scratch.stage(edges.filter("left != right"))
    # Each task first connects a bounded subset of the edges, which saves most global iterations.
    coalesced_edges = edges.coalesce(estimated_bytes(edges) // _LINK_BYTES_PER_TASK + 1)
    spanning_edges = coalesced_edges.mapInArrow(
        _reduce_to_spanning_links, LINKS_SCHEMA
    ).drop("jaccard")
    roots = connected_components(spanning_edges, scratch).toDF("doc_id", "root")
    return lookup_join(shingle_counts, roots, ["doc_id"]).select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one row with the smallest id per connected component, plus all rows with a null id.

    All columns are preserved. Documents in singleton components are not shuffled.
    """
    components = near_duplicate_components(docs, scratch, similarity)
    duplicate_ids = scratch.stage(
        components.filter(isnotnull("doc_id"))
        .groupBy("doc_id", (col("doc_id") != col("component_id")).alias("goes"))
        .count()
        .filter("goes OR count > 1")
    )
    keyed_rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    rows_with_id = keyed_rows.filter(isnotnull("doc_id"))
    candidates, passthrough = BloomFilter.of_keys(duplicate_ids, "doc_id").split(
        rows_with_id, "doc_id"
    )
    deduplicated = candidates.dropDuplicates(["doc_id"]).join(
        duplicate_ids.filter("goes"), "doc_id", "left_anti"
    )
    return (
        passthrough.union(deduplicated)
        .union(keyed_rows.filter(isnull("doc_id")))
        .select("row.*")
    )


def _run_similarity_join(
    docs: DataFrame, join: TokenGroupJoin, scratch: ScratchSpace
) -> tuple[DataFrame, JaccardJoin]:
    """Return each row's `doc_id` and `n_shingles`, along with the join result."""
    configure_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    similarity = join.similarity
    totals = Observation()
    sketched = _shingle_texts(texts, similarity, "sketch").observe(
        totals, F.sum("size").alias("tokens")
    )
    signatures = scratch.stage(sketched)

    can_meet_threshold = 100 * zeroifnull("n_owned") <= (
        100 - similarity.percent
    ) * col("size")
    classes = scratch.stage(
        signatures.filter("doc_id IS NOT NULL AND size > 0")
        .groupBy(*_DIGEST_COLUMNS, "size", "sketch")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .join(
            _count_exclusive_tokens(texts, totals.get["tokens"] or 0, similarity),
            "key",
            "left",
        )
        .withColumn("linkable", can_meet_threshold)
        .filter("linkable OR copies > 1")
    )
    candidates = classes.filter("linkable").select(
        *_DIGEST_COLUMNS, "node", "size", "sketch"
    )
    candidate_texts, _ = BloomFilter.of_keys(candidates, "node").split(texts, "doc_id")
    token_sets = _shingle_texts(candidate_texts, similarity, "tokens").select(
        *_DIGEST_COLUMNS, "tokens"
    )
    links = join.links(candidates, token_sets.dropDuplicates(_DIGEST_COLUMNS), scratch)

    duplicate_classes = classes.filter("copies > 1").select(*_DIGEST_COLUMNS, "node")
    output_columns = "doc_id", col("size").alias("n_shingles")
    class_id = when(isnotnull("doc_id"), coalesce("node", "doc_id")).alias("class_id")
    members = lookup_join(
        signatures.drop("sketch"), duplicate_classes, _DIGEST_COLUMNS
    ).select(*output_columns, class_id)
    return signatures.select(*output_columns), JaccardJoin(members, links)


def _shingle_texts(
    texts: DataFrame, similarity: SimilarityConfig, output_column: str
) -> DataFrame:
    """Return each text's shingle set `size` and digest, with either its `tokens` or `sketch`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            token_sets = TokenSets.of_texts(batch["text"], similarity.shingle_words)
            tokens = (
                token_sets.as_lists()
                if output_column == "tokens"
                else token_sets.sketches(SKETCH_TOKENS)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "size": token_sets.sizes,
                output_column: tokens,
            }
            yield pa.record_batch(
                columns | dict(zip(_DIGEST_COLUMNS, token_sets.digests()))
            )

    schema = (
        f"doc_id long, size long, {output_column} array<long>, key long, check long"
    )
    return texts.mapInArrow(shingle_batches, schema)


def _reduce_to_spanning_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        left, right = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.RecordBatch.from_struct_array(spanning_links(left, right))


def _count_exclusive_tokens(
    texts: DataFrame, n_tokens: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per set `key`, a lower bound on the number of tokens exclusive to that set.

    This is the only shuffle that scales with the corpus word count, so tokens are truncated to 32
    bits and packed by bucket. Collisions only make tokens look shared, so they never prune a set.
    """
    share = min(_UNIQUE_SHARE_MARGIN * (100 - similarity.percent) / 100, 1.0)
    n_buckets = max(int(share * n_tokens / _BUCKET_TOKENS), _MIN_BUCKETS)
    pack = partial(_pack_by_bucket, similarity.shingle_words, share, n_buckets)
    return (
        texts.mapInArrow(pack, "bucket long, tokens array<int>, owners array<long>")
        .groupBy("bucket")
        .applyInArrow(_count_exclusive_in_bucket, "key long, n_owned long")
        .groupBy("key")
        .agg(F.sum("n_owned").alias("n_owned"))
    )


def _pack_by_bucket(
    shingle_words: int, share: float, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, _PACKED_TEXT_BYTES):
        token_sets = TokenSets.of_texts(batch["text"], shingle_words)
        # Bucket tokens by their upper 32 bits, sampling only a `share` fraction of the hash range.
        buckets = ((token_sets.tokens >> 32) + 2**31) // max(
            int(share * 2**32 / n_buckets), 1
        )
        sampled_indices = np.flatnonzero(buckets < n_buckets)
        keys = buckets[sampled_indices] << 32 | token_sets.tokens[sampled_indices] & (
            2**32 - 1
        )
        keys, owners = _resolve_token_owners(
            keys, token_sets.digests()[0][token_sets.owners[sampled_indices]]
        )
        nonempty_buckets, counts = np.unique(keys >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "tokens": to_list_array(keys.astype(np.int32), counts),
                "owners": to_list_array(owners, counts),
            }
        )


def _count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
    _, owners = _resolve_token_owners(
        flatten_list_array(bucket["tokens"])[0], flatten_list_array(bucket["owners"])[0]
    )
    owners, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return pa.table({"key": owners, "n_owned": counts})


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token with its owner, or with `_MULTIPLE_OWNERS` if it is shared."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    is_first = run_starts(tokens)
    resolved_owners = owners[is_first]
    resolved_owners[np.cumsum(is_first)[run_starts(owners) & ~is_first] - 1] = (
        _MULTIPLE_OWNERS
    )
    return tokens[is_first], resolved_owners
