"""Exact set similarity self-join using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021), with hashing
instead of learned partitioning. Similar sets are assigned to groups of bounded size, and each group
is stored with the union of its tokens. A set's overlap with that union is an upper bound on its
overlap with any member, so members are compared only with sets whose bound is high enough.

Candidates come from prefix filtering: the matrix is read by column, and only for each set's rarest
tokens, since two matching sets must share one of those. Passages common to many sets therefore
rarely produce a candidate pair of groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.arrays import (
    distinct,
    search_sorted,
    positions_in_runs,
    run_starts,
    local_connected_components,
)
from forecourt.llm.shingles import SimilarityConfig, TokenSets
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

# Target number of tokens per group; larger sets get about one group each. Every set counts as at
# least `_MIN_WEIGHT` tokens, which also bounds the number of members.
GROUP_TOKENS = 2**14
_MIN_WEIGHT = 128
SKETCH_TOKENS = 12

LINKS_SCHEMA = "left long, right long, jaccard double"
_LINK_TYPE = pa.struct(
    {"left": pa.int64(), "right": pa.int64(), "jaccard": pa.float64()}
)
_GROUPS_SCHEMA = (
    "group long, family long, nodes array<long>, sets array<array<long>>, union array<long>,"
    f" links array<struct<{LINKS_SCHEMA}>>"
)


@dataclass(frozen=True)
class TokenGroupJoin:
    """Similarity self-join over distinct, non-empty sets.

    With `every_link`, each matching pair is returned once. Otherwise the result has only enough
    pairs to preserve the connected components, and `jaccard` is null. In that mode, groups known to
    be connected share a `family` id and are never compared with each other, so a very large cluster
    of near-duplicates takes linear time.
    """

    similarity: SimilarityConfig
    every_link: bool
    group_tokens: int = GROUP_TOKENS

    def links(
        self, sketches: DataFrame, sets: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return matching node pairs (`left` < `right`) with their `jaccard` similarity.

        `sketches` lists the sets to join, each with a hash `key`, a `node`, a `size` and a `sketch`
        of its smallest tokens. `sets` holds their sorted `tokens`, keyed by the columns common to
        both DataFrames, and is read only after the groups are assigned.
        """
        blocks = self._blocks(sketches, sets, scratch)
        groups = scratch.stage(blocks.mapInArrow(self._to_groups, _GROUPS_SCHEMA))
        candidates = scratch.stage(self._pairs_to_bound(groups, scratch))
        family_ids = candidates.select(
            explode(array(*candidates.columns)).alias("family")
        )
        candidate_groups, _ = BloomFilter.of_keys(family_ids, "family").split(
            groups, "family"
        )
        payloads = candidate_groups.select("family", struct("nodes", "sets", "union"))
        cross_group_links = (
            candidates.join(payloads.toDF("query_family", "queries"), "query_family")
            .join(payloads.toDF("target_family", "target"), "target_family")
            .select("queries", "target")
            .mapInArrow(self._open_qualifying, LINKS_SCHEMA)
        )
        return groups.select(inline("links")).union(cross_group_links)

    def _blocks(
        self, sketches: DataFrame, sets: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Hash-partition each anchor's sets into blocks.

        Unless `every_link` is set, the anchor's leader (the set with the highest `support`) is
        replicated to its other blocks, with the replicas flagged as `guest`.
        """
        anchored = scratch.stage(_assign_anchors(sketches, scratch))
        weight = least(greatest("size", lit(_MIN_WEIGHT)), lit(self.group_tokens))
        anchors = anchored.groupBy("anchor").agg(
            ceil(F.sum(weight) / self.group_tokens).alias("n_blocks"),
            max_by("key", "support").alias("leader"),
        )
        block_id = pmod(xxhash64("key"), "n_blocks")
        all_blocks = expr("sequence(0, n_blocks - 1)")
        replicate = (col("key") == col("leader")) & lit(not self.every_link)
        member = struct(
            "key", "node", "tokens", (col("block") != block_id).alias("guest")
        )
        return (
            lookup_join(anchored, scratch.stage(anchors), ["anchor"], "inner")
            .join(sets, sets.drop("tokens").columns)
            .withColumn(
                "block", explode(when(replicate, all_blocks).otherwise(array(block_id)))
            )
            .repartition("leader", "block")
            .groupBy("leader", "block")
            .agg(collect_list(member).alias("members"))
            .drop("block")
        )

    def _to_groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = zip(batch["leader"].to_pylist(), batch["members"])
            groups = [
                row
                for leader, block in blocks
                for row in self._link_block(leader, block)
            ]
            if groups:
                yield pa.concat_batches(groups)

    def _link_block(
        self, leader: int, block: pa.ListScalar
    ) -> Iterator[pa.RecordBatch]:
        """Self-join a block and split it into groups: sets connected to the leader, and the rest."""
        keys, nodes, tokens, is_replica = block.values.flatten()
        keys = keys.to_numpy()
        nodes = nodes.to_numpy()
        sets = TokenSets.of_lists(tokens)
        sorted_tokens = np.sort(sets.tokens)
        overlaps, unions = sets.compare(
            sets, distinct(sorted_tokens[~run_starts(sorted_tokens)])
        )
        is_linked = self.similarity.is_met(overlaps, unions)
        if self.every_link:
            links = _all_links(nodes, nodes, np.triu(is_linked, 1), overlaps / unions)
            in_family = np.zeros(len(nodes), bool)
        else:
            np.fill_diagonal(is_linked, True)
            _, roots = local_connected_components(*np.nonzero(np.triu(is_linked)))
            links = spanning_links(nodes, nodes[roots])
            in_family = roots == roots[np.argmax(keys == leader)]

        is_member = ~is_replica.to_numpy(zero_copy_only=False)
        for mask, family in (is_member & in_family, leader), (
            is_member & ~in_family,
            None,
        ):
            if mask.any():
                members, group_id = sets.only(mask), keys[mask][0]
                yield pa.record_batch(
                    {
                        "group": np.array([group_id]),
                        "family": np.array([group_id if family is None else family]),
                        "nodes": _to_singleton_list(nodes[mask]),
                        "sets": _to_singleton_list(members.as_lists()),
                        "union": _to_singleton_list(distinct(members.tokens)),
                        "links": _to_singleton_list(links),
                    }
                )
                links = links[:0]

    def _pairs_to_bound(self, groups: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return candidate pairs of families whose members share one of their rarest tokens."""
        matrix = groups.select(explode("union").alias("token"), "group", "family")
        shared_tokens = scratch.stage(
            matrix.groupBy("token")
            .agg(
                count("*").alias("holders"),
                (F.min("family") < F.max("family")).alias("shared"),
            )
            .filter("shared")
            .drop("shared")
        )
        shared_tokens_by_group = (
            lookup_join(matrix, shared_tokens, ["token"], "inner")
            .groupBy("group")
            .agg(sort_array(collect_list(struct("token", "holders"))).alias("shared"))
        )
        probes = scratch.stage(
            groups.join(shared_tokens_by_group, "group")
            .select("family", "sets", "shared")
            .mapInArrow(self._rarest_tokens, "token long, family long")
            .distinct()
        )
        return (
            probes.toDF("token", "query_family")
            .join(probes.toDF("token", "target_family"), "token")
            .filter("query_family < target_family")
            .drop("token")
            .distinct()
        )

    def _rarest_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the members' prefix tokens that also occur in another family.

        A set's prefix is its rarest tokens, one more than a matching set is allowed to lack.
        """
        for batch in batches:
            probes = []
            for members, shared in zip(batch["sets"], batch["shared"]):
                sets = TokenSets.of_lists(members.values)
                shared_tokens, group_counts = (
                    field.to_numpy() for field in shared.values.flatten()
                )
                positions, is_shared = search_sorted(shared_tokens, sets.tokens)
                # The sort is stable, so tokens of equal frequency have the same order in every set.
                order = np.lexsort((group_counts[positions] * is_shared, sets.owners))
                in_prefix = (
                    positions_in_runs(sets.sizes)
                    <= self.similarity.spare(sets.sizes)[sets.owners]
                )
                prefix_indices = order[in_prefix]
                probes.append(
                    distinct(sets.tokens[prefix_indices[is_shared[prefix_indices]]])
                )
            families = np.repeat(
                batch["family"].to_numpy(), [len(tokens) for tokens in probes]
            )
            yield pa.record_batch({"token": np.concatenate(probes), "family": families})

    def _open_qualifying(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [self._links_between(*pair) for pair in zip(*batch.columns)]
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(links))

    def _links_between(
        self, queries: pa.StructScalar, target: pa.StructScalar
    ) -> pa.StructArray:
        left_nodes, left = self._within_bound(
            queries, target["union"].values.to_numpy()
        )
        if not len(left_nodes):
            return pa.array([], _LINK_TYPE)
        left_tokens = distinct(left.tokens)
        right_nodes, right = self._within_bound(target, left_tokens)
        overlaps, unions = left.compare(
            right, left_tokens[search_sorted(distinct(right.tokens), left_tokens)[1]]
        )
        is_linked = self.similarity.is_met(overlaps, unions)
        if self.every_link:
            return _all_links(left_nodes, right_nodes, is_linked, overlaps / unions)
        rows, columns = np.nonzero(is_linked)
        return spanning_links(left_nodes[rows], right_nodes[columns])

    def _within_bound(
        self, group: pa.StructScalar, union: np.ndarray
    ) -> tuple[np.ndarray, TokenSets]:
        """Return the group members that overlap `union` enough to match one of its subsets."""
        sets = TokenSets.of_lists(group["sets"].values)
        is_candidate = sets.sizes - sets.overlap_with(union) <= self.similarity.spare(
            sets.sizes
        )
        return group["nodes"].values.to_numpy()[is_candidate], sets.only(is_candidate)


def spanning_links(left: np.ndarray, right: np.ndarray) -> pa.StructArray:
    """Return a spanning forest that links each component's smallest node to its other nodes."""
    nodes, roots = local_connected_components(left, right)
    non_roots = np.flatnonzero(nodes != roots)
    columns = [
        roots[non_roots],
        nodes[non_roots],
        pa.nulls(len(non_roots), pa.float64()),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_LINK_TYPE))


def _assign_anchors(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each set an `anchor` token, a blocking key that similar sets are likely to share.

    The anchor is the set's smallest token, as in MinHash, skipping tokens that are much less
    frequent than its others. Those come from edits specific to the set and would isolate it in a
    singleton group. `support` is highest for the most representative sets.
    """
    metadata_cols = sketches.drop("sketch").columns
    tokens = sketches.select(*metadata_cols, explode("sketch").alias("token"))
    counts = scratch.stage(tokens.groupBy("token").count().filter("count > 1"))
    upper_tercile = sort_array("sketch.count", asc=False)[expr("size(sketch) div 3")]
    frequent_tokens = F.filter(
        "sketch", lambda entry: 2 * entry["count"] > upper_tercile
    )
    return (
        lookup_join(tokens, counts, ["token"])
        .fillna({"count": 1})
        .groupBy(*metadata_cols)
        .agg(
            sort_array(collect_list(struct("token", "count"))).alias("sketch"),
            F.sum(log("count")).alias("support"),
        )
        .select(*metadata_cols, "support", frequent_tokens[0]["token"].alias("anchor"))
    )


def _all_links(
    left: np.ndarray, right: np.ndarray, is_linked: np.ndarray, jaccard: np.ndarray
) -> pa.StructArray:
    rows, columns = np.nonzero(is_linked)
    endpoints = np.minimum(left[rows], right[columns]), np.maximum(
        left[rows], right[columns]
    )
    return pa.StructArray.from_arrays(
        [*endpoints, jaccard[rows, columns]], fields=list(_LINK_TYPE)
    )


def _to_singleton_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)
