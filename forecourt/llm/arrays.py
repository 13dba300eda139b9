"""NumPy views of Arrow batches for vectorised text processing with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(b" \t\n\v\f\r")] = False

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about `chunk_bytes` bytes each. Individual texts are never split."""
    starts = run_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_starts(starts // chunk_bytes)).tolist()
    return map(slice, boundaries, [*boundaries[1:], len(texts)])


def text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks with about `chunk_bytes` bytes in the `text` column."""
    yield from (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )
    # Workers are reused across tasks and would otherwise retain the memory Arrow has freed.
    pa.default_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(run_lengths, dtype=np.int64)])


def run_ids(run_lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = run_offsets(run_lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], run_lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in a sorted array, and a mask of the values that were found."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indexes = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return indexes, sorted_values[indexes] == values


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list, and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array, and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as UTF-8 byte ranges."""

    eight_bytes_at: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> Words:
        """Tokenise non-null texts into runs of consecutive word bytes."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts = boundaries[::2].copy()
        eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        words_per_text = np.diff(starts.searchsorted(text_offsets))
        return cls(eight_bytes_at, starts, boundaries[1::2] - starts, words_per_text)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte limbs."""
        hashes = self._limb(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_limbs = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra_limbs)
        offsets = 8 * (positions_in_runs(n_extra_limbs) + 1)
        limb_hashes = self._limb(
            self.starts[word_ids] + offsets, self.lengths[word_ids] - offsets
        )
        np.add.at(hashes, word_ids, limb_hashes)
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes of each word, up to a maximum of eight."""
        return self._limb(self.starts, np.minimum(self.lengths, length))

    def _limb(self, starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = self.eight_bytes_at[starts] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return splitmix64(content ^ splitmix64(remaining_bytes.view(np.uint64)))
