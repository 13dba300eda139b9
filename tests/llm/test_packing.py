import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import jobs
from forecourt.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from forecourt.llm.token_ids import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_texts,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.tokenizer_file(jobs.PACKING_TOKENIZER)


def expected_pieces(docs, tokenizer_file, capacity):
    """Yield (doc id, piece index, start, length, token id bytes) for each expected piece."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_job_packs_all_tokens_near_optimally(spark, small_sample_dir, tokenizer_file):
    pieces = collect_rows(jobs.packed_pieces(spark, small_sample_dir))
    expected = expected_pieces(
        read_sample_texts(small_sample_dir).items(), tokenizer_file, 2048
    )
    assert sorted(p[:5] for p in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 2048)
    assert count_gapless_sequences(pieces, 2048) <= min_sequences + 1


def test_edge_cases_round_trip_through_packed_sequences(spark, scratch, tokenizer_file):
    config = PackingConfig(capacity=100, window_tokens=1)
    packed = pack_documents(
        documents(spark, EDGE_CASE_ROWS), tokenizer_file, scratch, config
    )
    pieces = collect_rows(packed)
    assert Counter(p[:5] for p in pieces) == Counter(
        expected_pieces(EDGE_CASE_ROWS, tokenizer_file, 100)
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert count_gapless_sequences(pieces, 100) == len(sequences)
    for *_, ids, sequence_id, offset in pieces:
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_tree_merge_fills_bins_across_partitions(
    spark, scratch, tokenizer_file, as_if_large
):
    docs = spark.range(0, 16, numPartitions=16).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    pieces = collect_rows(
        pack_documents(
            docs, tokenizer_file, scratch, PackingConfig(capacity=32, fan_in=2)
        )
    )
    assert (len(pieces), count_gapless_sequences(pieces, 32)) == (16, 2)


def test_tree_merge_propagates_all_underfilled_bins(spark, scratch, tokenizer_file):
    # The first node has thousands of underfilled bins; the second has the only piece that fits one.
    # Its best fit is the first node's fullest bin.
    text_expr = "CASE id WHEN 0 THEN 'a b c d e f g' WHEN 8999 THEN 'a' ELSE 'a b c d e' END AS text"
    ids_df = spark.range(0, 9000, numPartitions=3).filter("id < 3000 OR id = 8999")
    docs = ids_df.selectExpr("id AS doc_id", text_expr)
    pieces = collect_rows(
        pack_documents(
            docs, tokenizer_file, scratch, PackingConfig(capacity=10, fan_in=2)
        )
    )
    sequence_by_doc = {piece[0]: piece[5] for piece in pieces}
    assert (len(pieces), count_gapless_sequences(pieces, 10)) == (3001, 3000)
    assert sequence_by_doc[8999] == sequence_by_doc[0]


def test_best_fit_decreasing_picks_fullest_bin_that_fits():
    bin_ids, offsets, fill_levels = best_fit_decreasing(np.array([1, 7, 4, 5, 3]), 10)
    assert bin_ids.tolist() == [3, 1, 3, 3, 1]
    assert offsets.tolist() == [9, 0, 5, 0, 7] and set(fill_levels) == {10}


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(5)
    path = jobs.tokenizer_file(name)
    fragments = [*"  \n\r\t\x0b\x1c\x85 ᠎ 　'aeé1²٣.!中🚗", "'ll", "the", "ing", "0"]
    texts = [*EDGE_CASE_TEXTS[1:], " " * 5000 + "a", "  " * 2000]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    texts += [
        f"a{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0xE000, 0x20000, 97)
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = Encoder(Path(path).read_text(encoding="utf-8")).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_empty_input_returns_no_rows(spark, scratch, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, scratch).count() == 0
