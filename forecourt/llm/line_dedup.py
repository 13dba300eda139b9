"""Boilerplate removal based on per-host line frequency.

A line is boilerplate for a host if it appears on a large fraction of that host's pages. The same
line is kept as content on hosts where it is rare.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    array_union,
    btrim,
    ceil,
    coalesce,
    collect_list,
    count,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.columns import with_computed_once
from forecourt.operators.skew import lookup_join
from forecourt.sources.files import unique_name
from forecourt.sources.scratch import ScratchSpace

_TRIM_CHARS = " \t\v\f\r"
_SEARCH_STEPS = [2**power for power in range(29, -1, -1)]


@dataclass(frozen=True)
class BoilerplateRule:
    """Flags lines found on more than `max_ratio` of a host's pages and on at least `min_pages`.

    Sites rotate many menus, adverts and footers, so each appears on only 1-2% of pages and the
    ratio must be lower than that. On a small host every line exceeds the ratio, so `min_pages`
    protects real content, even if it was posted twice.

    If `count_copies` is false, a host's pages with the same lines are deduplicated before counting,
    so that a frequently duplicated page is not classified as boilerplate.
    """

    max_ratio: float = 0.01
    min_pages: int = 3
    count_copies: bool = True


def text_key() -> Column:
    """Return the 64-bit hash of a page's `text`, used as the join key for `groups`."""
    return xxhash64("text")


def find_boilerplate(
    pages: DataFrame,
    scratch: ScratchSpace,
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    host: str = "host",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Find the boilerplate lines for each host.

    Returns `host`, the 64-bit `line_hash`, `line_pages` and `host_pages`. The number of rows per
    host is bounded by its mean number of lines per page divided by `rule.max_ratio`.

    The optional `groups` has two columns: a unique `text_key` and the key of its group's canonical
    text. Unlisted texts use their own key. A host's pages in the same group count as a single page
    containing the union of their lines.
    """
    hashes = transform(split(coalesce("text", lit("")), "\n"), _line_hash)
    hashed = pages.select(host, hashes, text_key()).toDF("host", "hashes", "key")
    hashed = hashed.dropna(subset="host")
    # Add one null sentinel hash per page to compute the host totals in the same aggregation.
    exploded_hash = explode(array_union("hashes", array(lit(None).cast("long"))))
    if groups is None:
        hashed = hashed if rule.count_copies else hashed.drop("key").distinct()
        occurrences = hashed.select("host", exploded_hash.alias("line_hash"))
    else:
        grouped = lookup_join(
            scratch.stage(hashed), groups.toDF("key", "group"), ["key"]
        )
        page_key = coalesce("group", "key").alias("page")
        occurrences = grouped.select(
            "host", page_key, exploded_hash.alias("line_hash")
        ).distinct()
    counts = scratch.stage(
        occurrences.groupBy("host", "line_hash")
        .agg(count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= rule.min_pages)
    )
    totals = counts.filter(isnull("line_hash")).select("host", "line_pages")
    totals = scratch.stage(totals.toDF("host", "host_pages"))
    lines = lookup_join(
        counts.filter(isnotnull("line_hash")), totals, ["host"], "inner"
    )
    return lines.filter(F.col("line_pages") / F.col("host_pages") > rule.max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    scratch: ScratchSpace,
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    host: str = "host",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Remove boilerplate lines from the `text` of every row.

    Adds or replaces `n_lines` (original line count) and `n_dropped` (lines removed); other columns
    are preserved. Lines are split on `\\n` and trimmed for comparison. Blank lines and lines whose
    frequency is exactly `rule.max_ratio` are kept.

    Null text stays null and has no lines, but counts as a page. Duplicate rows count as copies and
    are all returned. Rows with a null host belong to no site and are unchanged. Texts may be of any
    length, and empty input gives empty output. See `find_boilerplate` for `groups`.
    """
    boilerplate = find_boilerplate(pages, scratch, rule, host=host, groups=groups)
    sorted_hashes = sort_array(collect_list("line_hash"))
    join_key, hashes_col, content_col = map(
        unique_name, ("host", "boilerplate", "content")
    )
    host_hashes = scratch.stage(boilerplate.groupBy("host").agg(sorted_hashes)).toDF(
        join_key, hashes_col
    )

    def is_content(line: Column) -> Column:
        return ~exists(
            array(_line_hash(line)),
            lambda line_hash: _sorted_array_contains(hashes_col, line_hash),
        )

    lines = split("text", "\n")
    joined = lookup_join(
        pages.withColumn(join_key, F.col(host)), host_hashes, [join_key]
    )
    joined = with_computed_once(joined, **{content_col: F.filter(lines, is_content)})
    n_lines, n_kept = (
        zeroifnull(array_size(col)).cast("long") for col in (lines, content_col)
    )
    return joined.withColumns(
        {
            "text": array_join(content_col, "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        }
    ).drop(join_key, hashes_col, content_col)


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _sorted_array_contains(array_col: str, key: Column) -> Column:
    """Binary search for `key`, avoiding quadratic time on long pages with a lot of boilerplate."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(array_col, index + step) <= key, index + step).otherwise(index)

    n_steps = ceil(log2(array_size(array_col) + 1)).cast("int")
    index = aggregate(F.slice(lit(_SEARCH_STEPS), -n_steps, n_steps), lit(0), advance)
    return coalesce(get(array_col, index) == key, lit(False))
