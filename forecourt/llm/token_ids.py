"""Encode text to token ids on executors, using a `tokenizers` JSON file."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE. The group lets the regex engine take its fast path
# for the alternatives without a lookahead.
BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Matches a very long word, or a very long run of bytes that could all be whitespace.
_LONG_RUN = r"[^\x20\x09-\x0D]{500}|[^\x21-\x7E]{500}"


class Encoder:
    """Produces the same token ids as `tokenizers` with `add_special_tokens=False`.

    Plain byte-level BPE uses `tiktoken`, which is about ten times as fast. Texts with very long
    runs fall back to `tokenizers`, whose running time and stack depth are not affected by them.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_ranks = _to_tiktoken_encoding(json.loads(definition))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        has_long_run = pc.match_substring_regex(
            texts.cast(pa.binary()), _LONG_RUN
        ).to_pylist()
        for text, needs_fallback in zip(texts.to_pylist(), has_long_run):
            if self._by_ranks is None or needs_fallback:
                yield np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
                )
            else:
                yield self._by_ranks.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached per worker process."""
    return Encoder(definition)


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer spec to an equivalent `tiktoken` encoding, or None if unsupported."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None

    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    merged_ids = [vocab[token] for token in merged]
    if merged_ids != sorted(set(merged_ids)) or not char_to_byte.keys() <= vocab.keys():
        return None
    return tiktoken.Encoding(
        "byte_level_bpe",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks={
            bytes(map(char_to_byte.get, t)): vocab[t] for t in (*char_to_byte, *merged)
        },
        special_tokens={token["content"]: token["id"] for token in added},
    )
