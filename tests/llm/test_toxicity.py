import random

import numpy as np

from forecourt.llm import jobs
from forecourt.llm.toxicity import score_toxicity, train_chain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_table,
)
from tests.support import make_df, collect_rows

LABELS = "doc_id bigint, insult int, threat int, toxic int"


def test_high_recall_and_low_false_positive_rate_on_holdout_set(
    spark, scratch, samples
):
    docs_df, labels_df = (
        jobs.read_table(spark, samples / "sf0.1", t) for t in ("documents", "labels")
    )
    chain = train_chain(
        docs_df, labels_df.filter("doc_id % 4 > 0"), ["quality", "toxic"], scratch
    )
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    true_labels, probabilities = np.array(
        collect_rows(scored_df.select("toxic", "p_toxic"))
    ).T
    assert np.mean(probabilities[true_labels == 1] >= 0.5) > 0.85
    assert np.mean(probabilities[true_labels == 0] >= 0.5) < 0.01


def test_toxicity_job_scores_every_document(spark, small_sample_dir):
    predictions = dict(
        collect_rows(
            jobs.toxicity_scores(spark, small_sample_dir).select("doc_id", "toxic")
        )
    )
    assert len(predictions) == len(read_sample_table(small_sample_dir, "documents"))
    labels = read_sample_table(small_sample_dir, "labels")
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) > 0.95
    )


def test_chain_uses_upstream_predictions_and_scores_edge_case_rows(spark, scratch):
    # Nonsense words stand in for real insults and threats.
    cases = [(n, int(n % 4 == 0), int(n % 5 == 0)) for n in range(400)]
    rows = [
        (n, generate_prose(n, 30) + " Blorp!" * insult + " zarg" * threat)
        for n, insult, threat in cases
    ]
    labels = [(n, insult, threat, insult | threat) for n, insult, threat in cases[:300]]
    edge_case_labels = [
        (None, 1, 1, 1),
        (1000, 0, None, 0),
        (2002, None, None, None),
        (5000, 1, 1, 1),
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    labels_df = make_df(spark, LABELS, [*labels, labels[0], *edge_case_labels])
    chain = train_chain(docs_df, labels_df, ["insult", "threat", "toxic"], scratch)
    assert all(chain.weights[2][-2:] > 1)

    scored_df = score_toxicity(docs_df, chain).select("p_insult", "p_threat", "p_toxic")
    probabilities = np.array(collect_rows(scored_df))
    assert probabilities.shape == (len(rows) + len(EDGE_CASE_ROWS), 3)
    assert (probabilities[300:400] > 0.5).tolist() == [
        [i, t, i | t] for _, i, t in cases[300:]
    ]
    assert (probabilities[400:] < 0.5).all()


def test_overfitted_upstream_model_gets_low_weight(spark, scratch):
    rng = random.Random(2)
    random_labels = [(n, *[rng.randrange(2)] * 3) for n in range(300)]
    docs_df = documents(spark, [(n, generate_prose(n, 40)) for n in range(300)])
    chain = train_chain(
        docs_df, make_df(spark, LABELS, random_labels), ["insult", "toxic"], scratch
    )
    assert chain.weights[1][-1] < 1


def test_predicts_non_toxic_without_training_data(spark, scratch):
    empty_df = documents(spark, [])
    chain = train_chain(
        empty_df, make_df(spark, LABELS, []), ["insult", "toxic"], scratch
    )
    assert (
        score_toxicity(documents(spark, [(1, "text")]), chain).first().p_toxic < 0.001
    )
    assert score_toxicity(empty_df, chain).count() == 0
