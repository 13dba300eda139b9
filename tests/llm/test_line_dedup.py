import random
from collections import Counter

import pytest
from pyspark.sql.functions import regexp_extract

from forecourt.llm import jobs
from forecourt.llm.line_dedup import BoilerplateRule, drop_boilerplate
from forecourt.llm.web_pages import extract_host, extract_visible_text
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_multiset, make_df, collect_rows


def test_job_matches_brute_force(spark, sample_dir):
    pages = jobs.read_table(spark, sample_dir, "pages")
    extracted = collect_rows(
        pages.select("page_id", extract_host("url"), extract_visible_text("html"))
    )
    cleaned = brute_force.remove_boilerplate([row[1:] for row in extracted], 0.01, 3)
    actual = collect_rows(jobs.pages_without_boilerplate(spark, sample_dir))
    assert {row[0]: row[2] for row in actual} == {
        row[0]: text for row, text in zip(extracted, cleaned)
    }
    assert any(n_dropped for *_, n_dropped in actual)


def test_removes_boilerplate_and_keeps_articles_on_large_host(spark, samples):
    data_dir = str(samples / "sf0.1")
    actual = collect_rows(jobs.pages_without_boilerplate(spark, data_dir))
    [(largest_host, _)] = Counter(row[1] for row in actual).most_common(1)
    retained_lines = {
        row[0]: set(row[2].split("\n")) for row in actual if row[1] == largest_host
    }
    pages = jobs.read_table(spark, data_dir, "pages").filter(
        extract_host("url") == largest_host
    )

    def extract_lines(pattern):
        texts = pages.select(
            "page_id", extract_visible_text(regexp_extract("html", f"(?s){pattern}", 0))
        )
        return [
            (page_id, line)
            for page_id, text in collect_rows(texts)
            for line in text.split("\n")
            if line
        ]

    def retention_rate(lines):
        return sum(line in retained_lines[page_id] for page_id, line in lines) / len(
            lines
        )

    patterns = ["<nav>.*?</nav>", '<div class="ad">.*?</div>', "<footer>.*?</footer>"]
    templates = [extract_lines(pattern) for pattern in patterns]
    assert max(map(retention_rate, templates)) < 0.15
    template_lines = {line for lines in templates for _, line in lines}
    article_lines = [
        row
        for row in extract_lines("<article>.*</article>")
        if row[1] not in template_lines
    ]
    assert retention_rate(article_lines) > 0.98


def test_keeps_article_posted_twice_on_small_host(spark, scratch):
    pages = [("a", f"menu\n{article}") for article in ("once", "twice", "twice")]
    actual = drop_boilerplate(
        make_df(spark, "host string, text string", pages), scratch
    )
    assert collect_multiset(actual.select("text")) == {("once",): 1, ("twice",): 2}


@pytest.mark.parametrize("ratio", [0.01, 0.1])
def test_edge_case_and_random_pages_match_brute_force(
    spark, scratch, as_if_large, ratio
):
    rng = random.Random(4)
    lines = ["", " ", "menu", " menu\r", *map(str, range(120))]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    long_text = "\n".join(map(str, range(20_000)))
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"{long_text}\nown {n}", "en", "lists") for n in range(3)),
    ]
    for n in range(200):
        text = "\n".join(rng.choices(lines, weights, k=rng.randint(1, 20)))
        rows.append((n, text, "en", rng.choice(["web", "web", "news", "", None])))

    docs = documents(spark, rows)
    actual = drop_boilerplate(docs, scratch, BoilerplateRule(ratio), host="source")
    assert actual.columns == [*docs.columns, "n_dropped"]
    cleaned = brute_force.remove_boilerplate(
        [(row[3], row[1]) for row in rows], ratio, 3
    )
    expected = Counter((row[0], text, "a.b") for row, text in zip(rows, cleaned))
    assert collect_multiset(actual.select("doc_id", "text", "`a.b`")) == expected


def test_drops_line_only_on_hosts_where_it_exceeds_ratio(spark, scratch):
    pages = [
        ("a", "often\nhalf\noften"),
        ("a", "often\nhalf"),
        ("a", "often"),
        ("a", None),
    ]
    pages = make_df(
        spark, "host string, text string", [*pages, ("b", "often"), ("b", "x")]
    )
    assert collect_multiset(
        drop_boilerplate(pages, scratch, BoilerplateRule(0.5, min_pages=1))
    ).keys() == {
        *[("a", "half", 3, 2), ("a", "half", 2, 1), ("a", "", 1, 1), ("a", None, 0, 0)],
        *[("b", "often", 1, 0), ("b", "x", 1, 0)],
    }


def test_extracts_host_and_visible_text_from_raw_pages(spark):
    html = (
        "<!DOCTYPE html><title>T</title><style>p{}</style><SCRIPT>'</p>'</SCRIPT><!-- <p> -->"
        "<ul><li><a href='/'>Home</a></ul><p>a <b>b</b> &amp;lt; 1 < 2<br/>c<script>cut off"
    )
    urls = ["https://me@WWW.Example.org:8080/a b", "//example.org?x", "no url", None]
    pages = make_df(
        spark, "url string, html string", list(zip(urls, [html, "", "plain", None]))
    )
    assert collect_rows(
        pages.select(extract_host("url"), extract_visible_text("html"))
    ) == [
        ("www.example.org", "T\nHome\na b &lt; 1 < 2\nc"),
        ("example.org", ""),
        (None, "plain"),
        (None, None),
    ]


def test_empty_input_returns_no_rows(spark, scratch):
    assert drop_boilerplate(documents(spark, []), scratch, host="source").count() == 0
