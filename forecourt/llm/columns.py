"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    split,
    struct,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of words, preserving their order."""
    return array_remove(split(text, SPACES), "")


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even when referenced inside a lambda.

    Spark may inline a regular column's expression into a higher-order function, which re-evaluates
    it for each array element. Expressions are never inlined across a generator.
    """
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*aliased))))
