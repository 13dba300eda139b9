"""Helpers for building small test corpora. All texts in this package's tests are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "blob bin bits count digest found hashed key kept lines n_lines row SCORE shard size word a.b"
).split()

_SYLLABLES = {
    "en": "th he an in er ou ing ly wh sh".split(),
    "fr": "eau oi é è que ç eux ai ment tre".split(),
    "de": "sch ung ei ü ö keit pf tz ß ach".split(),
}
_COMMON_WORDS = {
    "en": "the of and to a",
    "fr": "le de la et les",
    "de": "der die und von zu",
}


def generate_prose(seed, n_words=120, lang="en"):
    """Generate synthetic sentences resembling `lang`. About a third of the words are stop words."""
    rng, words = random.Random(f"{seed} {lang}"), []
    for i in range(n_words):
        rare_word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        word = (
            rng.choice(_COMMON_WORDS[lang].split())
            if rng.random() < 0.33
            else rare_word
        )
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    " Two  words\n",
    "12 345 #$%",
    "no break space\x85and\x00nul \x1c 🚗 é İß",
    "<|endoftext|> it's  a\n\n <|endoftext|>",
    "again " * 40,
    "x" * 3000,
    generate_prose("long", 12_000),
]
# Edge-case texts, then a null in each remaining column, then a duplicate row.
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)),
    (None, generate_prose("no id"), "en", "web"),
    (2000, generate_prose("no lang"), None, "web"),
    (2001, generate_prose("no source"), "en", None),
    *[(2002, generate_prose("twice"), "en", "web")] * 2,
]


def documents(spark, rows):
    """Build a DataFrame, defaulting omitted trailing values and adding the conflicting columns."""
    defaults = (None, None, "en", "web")
    padded_rows = [
        (*row, *defaults[len(row) :], *CONFLICTING_COLUMN_NAMES) for row in rows
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return make_df(spark, f"{DOCUMENTS}, {extra_schema}", padded_rows)


def read_sample_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_table(data_dir, "documents")
    }
