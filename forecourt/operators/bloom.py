"""Bloom filters built from DataFrame operations, used to prune most rows before a shuffle.

Each key sets a few bits in one 64-bit word, so a filter is a table of its non-zero words and a
probe is a single broadcast join. The table never exceeds `n_words` rows. Adding more keys raises
the false positive rate but never causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from forecourt.sources.files import unique_name
from forecourt.sources.scratch import ScratchSpace

PROBES = 3
N_WORDS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored as its non-zero words and its total word count."""

    words: DataFrame
    n_words: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column | str, n_words: int = N_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key in `df`."""
        key_hash = xxhash64(key)
        words = df.groupBy(_word_index(key_hash, n_words).alias("word"))
        return cls(words.agg(bit_or(_mask(key_hash)).alias("bits")), n_words)

    @classmethod
    def of_repeated_keys(
        cls,
        df: DataFrame,
        key: Column | str,
        scratch: ScratchSpace,
        n_words: int = N_WORDS,
    ) -> BloomFilter:
        """Build a filter containing every duplicate key in `df`.

        All keys are inserted into a distributed counting filter with at least one word per row.
        Only the few bits that may have been set more than once are kept and folded into `n_words`
        words.
        """
        n_counting_words = n_words * (df.count() // n_words + 1)
        key_hash = col("hashed")
        repeated_bits = (
            df.select(xxhash64(key).alias("hashed"))
            .groupBy(_word_index(key_hash, n_counting_words).alias("word"))
            .agg(_repeated_bits_mask(_mask(key_hash)).alias("bits"))
            .filter("bits != 0")
        )
        folded = repeated_bits.groupBy((col("word") % n_words).alias("word"))
        return cls(scratch.stage(folded.agg(bit_or("bits").alias("bits"))), n_words)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches without shuffling it."""
        hash_col, word_col, bits_col = (
            unique_name(label) for label in ("hashed", "word", "bits")
        )
        probed = df.withColumn(hash_col, xxhash64(key)).join(
            broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(col(hash_col), self.n_words) == col(word_col),
            "left",
        )
        mask = _mask(col(hash_col))
        might_contain = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        matched = probed.filter(might_contain)
        unmatched = probed.filter(~might_contain)
        return matched.drop(hash_col, word_col, bits_col), unmatched.drop(
            hash_col, word_col, bits_col
        )


def _word_index(key_hash: Column, n_words: int) -> Column:
    return shiftrightunsigned(key_hash, 6 * PROBES) % n_words


def _probe_bits(key_hash: Column) -> list[Column]:
    positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63) for i in range(PROBES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]


def _mask(key_hash: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _probe_bits(key_hash))


def _repeated_bits_mask(mask: Column) -> Column:
    """Aggregate masks into one that includes every bit set in more than one of them.

    The repeated bits are exactly those set an even number of times, unless some bit was set three
    or more times. That case is detected from the total bit count and falls back to all set bits.
    """
    set_bits = bit_or(mask)
    even_bits = set_bits.bitwiseXOR(bit_xor(mask))
    at_most_twice = F.sum(bit_count(mask)) == bit_count(set_bits) + bit_count(even_bits)
    return when(at_most_twice, even_bits).otherwise(set_bits)
