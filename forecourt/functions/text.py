"""String expressions for ids and names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
)


def make_code(model_id: Column | str) -> Column:
    """Extract the car make code: the text before the first dash, or the whole id if it has none."""
    return substring_index(model_id, "-", 1)


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, trim and collapse spaces, and return null if the result is empty.

    Non-ASCII letters are unchanged because their case folding is locale-dependent.
    """
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return nullif(regexp_replace(trim(lowercased), " +", " "), lit(""))
