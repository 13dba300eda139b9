"""Token counting under a unigram model, using Viterbi segmentation over a shared prefix trie.

A unigram tokenizer splits each pre-token into the pieces with the highest total log probability.
The best score of a prefix does not depend on what follows it, so each task inserts the distinct
pre-tokens of its texts into a trie, computes one forward score per node, and reads the token counts
from the terminal nodes. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from forecourt.llm.arrays import run_offsets, run_ids, positions_in_runs, text_batches
from forecourt.llm.columns import sanitized_text
from forecourt.llm.workers import configure_workers

WORD_START = "▁"
# Penalty for an out-of-vocabulary character relative to the rarest piece, in nats.
UNKNOWN_PENALTY = 10.0
TRIE_TEXT_BYTES = 2**21

_CODE_BITS = 21
_UNKNOWN = -1
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class Trie:
    """A trie with nodes numbered in level order. The root is node 0 and is its own parent."""

    parents: np.ndarray
    codes: np.ndarray
    level_starts: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Trie:
        """Build a trie from distinct non-empty strings. `terminals` holds each one's last node."""
        order = pc.sort_indices(strings).to_numpy()
        ordered = strings.take(order)
        lengths = pc.utf8_length(ordered).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(ordered)], ordered), ""
        )
        codes = np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.int32)
        offsets = run_offsets(lengths)
        string_ids = run_ids(lengths)
        depth = positions_in_runs(lengths)

        # In sorted order, each string adds one node per character, starting at its first mismatch
        # with the previous string.
        prev_length = np.append(0, lengths)[string_ids]
        is_mismatch = (depth >= prev_length) | (
            codes != codes[np.arange(len(codes)) - prev_length]
        )
        mismatch_counts = run_offsets(is_mismatch)
        new_chars = np.flatnonzero(
            mismatch_counts[1:] > mismatch_counts[offsets[:-1]][string_ids]
        )
        keys = np.sort(depth[new_chars] * len(ordered) + string_ids[new_chars])
        depth, string_ids = np.divmod(keys, max(len(ordered), 1))

        # A node's parent is the last node added one level up by the same or an earlier string.
        parents = keys.searchsorted(keys - len(ordered), side="right")
        ends = np.flatnonzero(depth == lengths[string_ids] - 1)
        terminals = np.empty(len(ordered), np.int64)
        terminals[order[string_ids[ends]]] = ends + 1
        return cls(
            np.append(0, parents),
            np.append(0, codes[offsets[string_ids] + depth]),
            run_offsets(np.bincount(depth)) + 1,
            terminals,
        )


class UnigramModel:
    """Pieces and their log probabilities. Unknown characters take one token per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = dict(scores)
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        # Store the pieces reversed, so walking up from a node finds every piece that ends there.
        trie = Trie.of(pa.array([piece[::-1] for piece in self.scores]))
        self._edges = pd.Index(
            np.append(-1, (trie.parents << _CODE_BITS | trie.codes)[1:])
        )
        self._longest = len(trie.level_starts) - 1
        self._score_at = np.append(
            np.full(len(trie.codes), -np.inf), self.unknown_score
        )
        self._score_at[trie.terminals] = list(self.scores.values())

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramModel:
        """Load the non-special pieces of a SentencePiece model.

        A BPE model stores integer ranks instead of probabilities. Its pieces are assigned Zipfian
        probabilities from their order, so the token counts only approximate those of the BPE.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(model.id_to_piece(ids), scores.tolist())))

    def segment(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each pre-token's best segmentation.

        The pre-tokens must be distinct. Ties are broken in favor of the longest last piece.
        """
        trie = Trie.of(pre_tokens)
        start_nodes, pieces = self._last_pieces(trie)
        extra_bytes = np.searchsorted(_UTF8_LENGTH_THRESHOLDS, trie.codes, side="right")
        forward = np.zeros(len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        bounds = trie.level_starts.tolist()
        for level in map(slice, bounds, bounds[1:]):
            candidate_scores = (
                forward[start_nodes[level]] + self._score_at[pieces[level]]
            )
            best = np.arange(len(candidate_scores)), candidate_scores.argmax(axis=1)
            is_unknown = pieces[level][best] == _UNKNOWN
            forward[level] = candidate_scores[best]
            counts[level] = (
                counts[start_nodes[level][best]] + 1 + is_unknown * extra_bytes[level]
            )
        return counts[trie.terminals], forward[trie.terminals]

    def _last_pieces(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the start nodes and ids of pieces, by end node and length (longest first)."""
        start_nodes, pieces = np.zeros((2, len(trie.codes), self._longest), np.int32)
        end_nodes = cursors = np.arange(1, len(trie.codes))
        states = np.zeros(len(end_nodes), np.int64)
        for length in range(1, self._longest + 1):
            states = self._edges.get_indexer(states << _CODE_BITS | trie.codes[cursors])
            active = np.flatnonzero((states > 0) & (cursors > 0))
            end_nodes = end_nodes[active]
            cursors = trie.parents[cursors[active]]
            states = states[active]
            start_nodes[end_nodes, -length], pieces[end_nodes, -length] = (
                cursors,
                states,
            )
        start_nodes[:, -1] = trie.parents
        pieces[np.isinf(self._score_at[pieces[:, -1]]), -1] = _UNKNOWN
        return start_nodes, pieces


def count_tokens(
    docs: DataFrame, model: UnigramModel, *, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keys`, `n_words`, `n_tokens` and total token `log_prob` of each row.

    A pre-token is a word prefixed with `▁`; whitespace itself is not counted. Null and empty
    texts yield zeros, and neither texts nor words are truncated. Rows with null keys and duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    configure_workers(docs.sparkSession)
    texts = docs.select(struct(*keys).alias("keys"), sanitized_text())
    schema = texts.select("keys").schema.add("n_words", "long").add("n_tokens", "long")
    count_fn = partial(
        _count_batch_tokens, docs.sparkSession.sparkContext.broadcast(model)
    )
    counts = texts.mapInArrow(count_fn, schema.add("log_prob", "double"))
    return counts.select("keys.*", "n_words", "n_tokens", "log_prob")


def _count_batch_tokens(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, TRIE_TEXT_BYTES):
        word_lists = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
        is_word = pc.not_equal(word_lists.flatten(), "")
        doc_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        words = word_lists.flatten().filter(is_word).dictionary_encode()
        pre_tokens = pc.binary_join_element_wise(WORD_START, words.dictionary, "")
        word_indices = words.indices.to_numpy()
        counts, scores = (
            values[word_indices] for values in model.value.segment(pre_tokens)
        )
        yield pa.record_batch(
            {
                "keys": batch["keys"],
                "n_words": np.bincount(doc_indices, minlength=len(batch)),
                "n_tokens": np.bincount(doc_indices, counts, len(batch)).astype(
                    np.int64
                ),
                "log_prob": np.bincount(doc_indices, scores, len(batch)).astype(
                    np.float64
                ),
            }
        )
