import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from forecourt.llm import jobs
from forecourt.llm.token_counts import Trie, UnigramModel, count_tokens
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_texts
from tests.support import collect_rows

# Use integer scores so that many segmentations tie.
TOY_MODEL = UnigramModel(
    {
        "▁": -1,
        "a": -1,
        "b": -2,
        "ab": -3,
        "ba": -3,
        "▁a": -2,
        "abab": -4,
        "éa": -2,
        "xx": -1,
    }
)


def test_token_counts_job_matches_reference_unigram_tokenizer(spark, small_sample_dir):
    path = jobs.tokenizer_file(jobs.COUNTING_VOCABULARY)
    texts = read_sample_texts(small_sample_dir)
    reference_model = Unigram(
        list(UnigramModel.from_sentencepiece(path).scores.items())
    )
    expected = {
        doc_id: sum(
            len(reference_model.tokenize(f"▁{word}"))
            for word in brute_force.words(text)
        )
        for doc_id, text in texts.items()
    }
    result_df = jobs.unigram_token_counts(spark, small_sample_dir)
    assert dict(collect_rows(result_df.select("doc_id", "n_tokens"))) == expected
    bpe_token_ids = SentencePieceProcessor(model_file=path).encode(list(texts.values()))
    assert sum(expected.values()) == pytest.approx(
        sum(map(len, bpe_token_ids)), rel=0.03
    )


def test_edge_case_and_random_rows_match_brute_force_segmentation(spark):
    def expected_row(doc_id, text, *_):
        words = brute_force.words(text)
        segmentations = [
            brute_force.find_best_segmentation(
                f"▁{word}", TOY_MODEL.scores, TOY_MODEL.unknown_score
            )
            for word in words
        ]
        return (
            doc_id,
            len(words),
            sum(n for _, n in segmentations),
            sum(score for score, _ in segmentations),
        )

    rng = random.Random(6)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices("aaabb é🚗\n", k=n))) for n in range(200)),
    ]
    assert collect_rows(count_tokens(documents(spark, rows), TOY_MODEL)) == [
        expected_row(*row) for row in rows
    ]


def test_trie_stores_shared_prefixes_once():
    words = ["tea", "to", "ten", "t", "in", "inn", "été"]
    trie = Trie.of(pa.array(words))

    def decode_prefix(node):
        return decode_prefix(trie.parents[node]) + chr(trie.codes[node]) if node else ""

    assert [decode_prefix(node) for node in trie.terminals] == words
    assert len(trie.codes) == len({word[:end] for word in words for end in range(4)})


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(documents(spark, []), TOY_MODEL).count() == 0
    assert collect_rows(count_tokens(documents(spark, [(1, None)]), TOY_MODEL)) == [
        (1, 0, 0, 0.0)
    ]
