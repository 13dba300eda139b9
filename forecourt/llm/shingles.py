"""Word shingle sets and the set operations that run locally within a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from forecourt.llm.arrays import (
    Words,
    distinct,
    search_sorted,
    flatten_list_array,
    run_offsets,
    run_ids,
    positions_in_runs,
    splitmix64,
    to_list_array,
)

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity, in percent, for two sets to match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.percent * union

    def spare(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return (100 - self.percent) * size // 100


@dataclass(frozen=True)
class TokenSets:
    """Sorted sets of 64-bit tokens, concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> TokenSets:
        """Build hashed shingle sets from non-null texts, lowercasing ASCII letters.

        A text with fewer than `shingle_words` words produces a single shingle of all its words.
        """
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad after each text so that a short text still fills one shingle.
        padding, n_texts = shingle_words - 1, len(texts)
        padded_hashes = np.zeros(len(words.starts) + padding * (n_texts + 1), np.uint64)
        padded_hashes[
            np.arange(len(words.starts)) + padding * run_ids(words.per_text)
        ] = words.hashes()
        shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
        for offset, factor in enumerate(
            splitmix64(np.arange(shingle_words, dtype=np.uint64))
        ):
            shingles += padded_hashes[offset : offset + len(shingles)] * (
                factor | np.uint64(1)
            )
        shingles = splitmix64(shingles).view(np.int64)

        starts = run_offsets(words.per_text + padding)[:-1]
        ends = starts + np.maximum(words.per_text - padding, words.per_text > 0)
        sets = [
            distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return cls(np.concatenate(sets), np.array([len(tokens) for tokens in sets]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> TokenSets:
        tokens, sizes = flatten_list_array(lists)
        return cls(tokens, sizes.astype(np.int64))

    @cached_property
    def owners(self) -> np.ndarray:
        return run_ids(self.sizes)

    def as_lists(self) -> pa.ListArray:
        return to_list_array(self.tokens, self.sizes)

    def sketches(self, size: int) -> pa.ListArray:
        """Return a bottom-k sketch of each set: up to `size` of its smallest tokens."""
        sketch_sizes = np.minimum(self.sizes, size)
        starts = np.repeat(run_offsets(self.sizes)[:-1], sketch_sizes)
        return to_list_array(
            self.tokens[starts + positions_in_runs(sketch_sizes)], sketch_sizes
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two halves of each set's 128-bit hash, used to detect identical sets."""
        sets = np.split(self.tokens, run_offsets(self.sizes)[1:-1])
        halves = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
        return halves[::2], halves[1::2]

    def only(self, mask: np.ndarray) -> TokenSets:
        return TokenSets(self.tokens[mask[self.owners]], self.sizes[mask])

    def overlap_with(self, sorted_tokens: np.ndarray) -> np.ndarray:
        """Count the tokens of each set that appear in `sorted_tokens`."""
        return np.bincount(
            self.owners[search_sorted(sorted_tokens, self.tokens)[1]],
            minlength=len(self.sizes),
        )

    def compare(
        self, other: TokenSets, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and `other`.

        Only `tokens`, which must be sorted, count towards an intersection.
        """
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = max(_MATRIX_CELLS // max(*counts.shape, 1), 1)
        for start in range(0, len(tokens), chunk_size):
            columns = tokens[start : start + chunk_size]
            counts += (self._incidence(columns) @ other._incidence(columns).T).astype(
                np.int64
            )
        return counts, self.sizes[:, None] + other.sizes - counts

    def _incidence(self, columns: np.ndarray) -> np.ndarray:
        indices, is_present = search_sorted(columns, self.tokens)
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[self.owners[is_present], indices[is_present]] = 1
        return matrix
