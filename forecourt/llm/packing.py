"""Best-fit packing of documents into training sequences, using hierarchical residual packing.

Each task tokenizes its own documents and packs them with best-fit decreasing. Nearly full bins are
final, and their tokens are never shuffled. Underfull bins are merged in a tree using only their id
and fill: each node treats them as items and repacks them with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from forecourt.llm.arrays import run_offsets, run_ids, positions_in_runs, text_batches
from forecourt.llm.columns import sanitized_text
from forecourt.llm.token_ids import ID_TYPE, Encoder, encoder_for
from forecourt.llm.workers import configure_workers
from forecourt.sources.scratch import ScratchSpace

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACED_SCHEMA = f"{_PIECES_SCHEMA}, bin long, offset long, fill long"
_MERGED_SCHEMA = "bin long, host long, shift long, fill long, carried boolean"
# A bin id is the partition id followed by a per-partition counter of this many bits.
_BIN_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and per-task size limits for packing."""

    capacity: int = 2048
    end_id: int = 0
    # A bin is final when at most this fraction of its capacity is free.
    slack: float = 0.005
    # Number of tokens a task buffers before packing them.
    window_tokens: int = 2**23
    # Children per merge tree node. Each node passes all its underfull bins to its parent.
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1 and fan_in at least 2")

    @property
    def nearly_full(self) -> int:
        return self.capacity - int(self.slack * self.capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    scratch: ScratchSpace,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id`, `offset`.

    Each document is encoded as its token ids followed by `end_id`, stored in `ids` as little-endian
    unsigned 32-bit integers. Only documents longer than a sequence are split: the first piece holds
    the remainder and the rest are full. `start` is a piece's position in its document and `offset`
    its position in the sequence, without gaps. The tokenizer file is only needed on the driver.

    A null or empty text encodes to just `end_id`. Null ids and duplicate rows are packed like any
    other row, and pieces of equal length are packed in input order. Other columns are ignored, and
    empty input produces empty output.
    """
    configure_workers(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    pack = partial(
        _pack_partition, docs.sparkSession.sparkContext.broadcast(definition), packing
    )
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    pieces = scratch.stage(texts.mapInArrow(pack, _PLACED_SCHEMA))

    is_underfull = col("fill") < packing.nearly_full
    residual = pieces.filter(is_underfull)
    moves = _tree_merge_bins(
        residual.filter("offset = 0").select("bin", "fill"), packing, scratch
    )
    repacked = residual.join(moves, "bin", "left").withColumns(
        {"bin": coalesce("host", "bin"), "offset": col("offset") + zeroifnull("shift")}
    )
    sequence_id = col("bin").alias("sequence_id")
    columns = "doc_id", "piece", "start", "length", "ids", sequence_id, "offset"
    return (
        pieces.filter(~is_underfull).select(*columns).union(repacked.select(*columns))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the fullest bin that has room for it.

    Returns, for each item, the index of its bin's first item, its offset, and the bin's fill.
    """
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(open_bins, (length, -1))
        free_space, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]


def _pack_partition(
    definition: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_bin_id = TaskContext.get().partitionId() << _BIN_BITS
    pieces = (
        _tokenize_and_split(batch, encoder_for(definition.value), packing)
        for batch in text_batches(batches)
    )
    for window in _buffer_windows(pieces, packing.window_tokens):
        bin_ids, offsets, fills = best_fit_decreasing(
            window["length"].to_numpy(), packing.capacity
        )
        for name, values in {
            "bin": base_bin_id + bin_ids,
            "offset": offsets,
            "fill": fills,
        }.items():
            window = window.append_column(name, [values])
        base_bin_id += len(window)
        yield from window.to_batches()


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: Encoder, packing: PackingConfig
) -> pa.RecordBatch:
    """Tokenize documents and split them into pieces that fit in a sequence."""
    encoded = list(encoder.encode(batch["text"]))
    end_token = np.array([packing.end_id], ID_TYPE)
    token_ids = np.concatenate(
        [part for doc in encoded for part in (doc, end_token)], dtype=ID_TYPE
    )
    sizes = np.array([len(doc) + 1 for doc in encoded])
    piece_counts = -(-sizes // packing.capacity)
    doc_indices = run_ids(piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    ends = (
        sizes[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * packing.capacity
    )
    starts = np.maximum(ends - packing.capacity, 0)
    byte_offsets = run_offsets(ends - starts) * ID_TYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _buffer_windows(
    pieces: Iterator[pa.RecordBatch], n_tokens: int
) -> Iterator[pa.Table]:
    buffer, buffered_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        buffered_tokens += batch["length"].sum().as_py()
        if buffered_tokens >= n_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tree_merge_bins(
    bins: DataFrame, packing: PackingConfig, scratch: ScratchSpace
) -> DataFrame:
    """Merge bins level by level; return each moved `bin` with its final `host` bin and `shift`."""
    partition_id = shiftright("bin", _BIN_BITS)
    max_partition_id = bins.agg(F.max(partition_id)).first()[0] or 0
    moves, partitions_per_node = None, 1
    while moves is None or partitions_per_node <= max_partition_id:
        partitions_per_node *= packing.fan_in
        nodes = bins.withColumn(
            "node", floor(partition_id / partitions_per_node)
        ).groupBy("node")
        merged = scratch.stage(
            nodes.applyInArrow(
                lambda rows: _merge_underfull_bins(rows, packing), _MERGED_SCHEMA
            )
        )
        new_moves = merged.filter("bin != host").select("bin", "host", "shift")
        moves = (
            new_moves
            if moves is None
            else _compose_moves(moves, new_moves).union(new_moves)
        )
        bins = merged.filter("carried").select("bin", "fill")
    return scratch.stage(moves)


def _merge_underfull_bins(node_bins: pa.Table, packing: PackingConfig) -> pa.Table:
    """Merge the underfull bins of one tree node using best-fit decreasing."""
    node_bins = node_bins.sort_by("bin")
    bin_ids = node_bins["bin"].to_numpy()
    host_indices, shifts, fills = best_fit_decreasing(
        node_bins["fill"].to_numpy(), packing.capacity
    )
    carry_to_parent = (shifts == 0) & (fills < packing.nearly_full)
    return pa.table(
        {
            "bin": bin_ids,
            "host": bin_ids[host_indices],
            "shift": shifts,
            "fill": fills,
            "carried": carry_to_parent,
        }
    )


def _compose_moves(moves: DataFrame, new_moves: DataFrame) -> DataFrame:
    """Update the `host` and `shift` of earlier moves whose host bin has since moved."""
    return moves.join(
        new_moves.toDF("host", "new_host", "further"), "host", "left"
    ).select(
        "bin",
        coalesce("new_host", "host").alias("host"),
        (col("shift") + zeroifnull("further")).alias("shift"),
    )
