from collections import Counter

import corpus_pipeline
from forecourt.llm import jobs
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_prose,
)
from tests.support import collect_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stage_outputs_propagate_downstream(spark, scratch, tmp_path):
    footer = generate_prose("footer", 8)
    clean_rows = [
        (n, f"{generate_prose(n)}\n{footer}", "en", "news") for n in range(40)
    ]
    dirty_rows = [
        (100, apply_random_edits(generate_prose(0), 1, 1), "en", "web"),
        (101, generate_prose(1).upper(), "en", "web"),
        (102, footer, "en", "news"),
        (103, "Ωψ ψφ λξ", None, "web"),
        *((n, generate_prose("much copied"), "en", "news") for n in range(200, 230)),
    ]
    docs = documents(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == COLUMNS
        docs = scratch.stage(stage(spark, docs, str(tmp_path)))
        results.append(collect_rows(docs))
    lang_filtered, stripped, deduplicated, mixed, pieces = results

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(clean_rows) <= count_ids(lang_filtered) and not count_ids(
        lang_filtered
    ).keys() & {103, 1000, 1001, 1002, 1005}
    assert {row[2] for row in lang_filtered} == {"en"}
    assert count_ids(lang_filtered) - count_ids(stripped) == {102: 1}
    assert (7, generate_prose(7), "en", "news", len(generate_prose(7))) in stripped
    assert count_ids(stripped) - count_ids(deduplicated) == Counter(
        [100, 101, 2002, *range(201, 230)]
    )

    source_sizes, sampled_words = Counter(), Counter()
    for rows, word_counts in ((deduplicated, source_sizes), (mixed, sampled_words)):
        for _, text, _, source, _ in rows:
            word_counts[source] += len(brute_force.words(text))
    targets = brute_force.compute_source_targets(
        source_sizes, {"news": 3, "web": 1, None: 2}, 1.5, 2
    )
    assert all(
        abs(sampled_words[source] - target) <= 0.51
        for source, target in targets.items()
    )
    assert count_ids(piece for piece in pieces if piece[1] == 0) == count_ids(mixed)


def test_strip_boilerplate_removes_most_repeated_lines_and_keeps_rare_lines(
    spark, samples
):
    def count_lines(docs):
        texts = (text or "" for (text,) in collect_rows(docs.select("text")))
        return Counter(
            line for text in texts for line in set(map(str.strip, text.split("\n")))
        )

    data_dir = str(samples / "sf0.1")
    docs = jobs.read_table(spark, data_dir, "documents")
    before = count_lines(docs)
    after = count_lines(corpus_pipeline.strip_boilerplate(spark, docs, data_dir))
    repeated = [
        line for line, n in before.items() if n >= 50 and len(line.split()) >= 5
    ]
    assert sum(after[line] for line in repeated) < 0.05 * sum(
        before[line] for line in repeated
    )
    assert all(after[line] == n for line, n in before.items() if line and n < 3)


def test_strip_boilerplate_removes_only_footer_from_near_duplicates(spark, tmp_path):
    footer = generate_prose("footer", 8)
    body = "\n".join(generate_prose(f"part {n}", 60) for n in range(4))
    expected = [(n, generate_prose(n)) for n in range(20)]
    for n, doc_id in enumerate([*range(100, 110), *[None] * 4, *[0] * 4]):
        expected.append((doc_id, f"{body}\n{generate_prose(f'ending {n}', 6)}"))
    docs = documents(
        spark, [(doc_id, f"{text}\n{footer}") for doc_id, text in expected]
    )
    stripped = corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path))
    assert Counter(collect_rows(stripped.select("doc_id", "text"))) == Counter(expected)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces.columns and pieces.count() == 0
