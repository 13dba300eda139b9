"""Column expressions that extract the host and visible text of raw web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

# HTML elements that begin a new line.
BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main nav ol p pre section table td th title tr ul"
).split()
# Common HTML entities. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
_HIDDEN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_BLOCK_TAG = rf"(?i)</?(?:{'|'.join(BLOCK_TAGS)})\b[^<>]*>"
_OTHER_TAG = r"<[A-Za-z/!?][^<>]*>"


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST, 1)), lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Return the visible text, one line per block with no blank lines, or null for null input."""
    text = regexp_replace(html, _HIDDEN, "")
    text = regexp_replace(regexp_replace(text, _BLOCK_TAG, "\n"), _OTHER_TAG, "")
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(regexp_replace(text, r"\n\s+", "\n"), lit(" \n"))
