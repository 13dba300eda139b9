"""Tests for secret scanning. All credentials in this file are fake."""

from collections import Counter
from hashlib import sha256

import pytest

from forecourt.llm import jobs
from forecourt.llm.secret_scan import BASE_RULES, BlobLedger, Rule, scan_secrets
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_texts
from tests.support import collect_multiset, make_df, collect_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP123456"
EDGE_CASE_SECRETS = [
    f'🚗é token = "{HEX}" and {ACCESS}',
    f"{HEX[1:]} {ACCESS[:-1]} {HEX.upper()} password=1234567",
    "API_KEY':  'madeup/+=.-_ apikey:madeup12 toKen=madeup12",
    "token=secret:madeup12 passwd\t= madeup12",
    "x " * 50_000 + ACCESS + HEX,
]


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def collect_findings(scanned_df):
    return Counter(
        (*row[:-2], tuple(tuple(finding.values()) for finding in row[-1]))
        for row in collect_rows(scanned_df)
    )


def test_secret_findings_job_returns_counts_digest_and_spans(spark, sample_dir):
    def expected_row(doc_id, text):
        findings = brute_force.find_secrets(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == rule.kind for finding in findings) for rule in BASE_RULES
        ]
        return (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)

    expected = Counter(
        expected_row(*doc) for doc in read_sample_texts(sample_dir).items()
    )
    assert collect_multiset(jobs.secret_findings(spark, sample_dir)) == expected


def test_spans_match_reference_for_edge_case_and_duplicate_rows(
    spark, scratch, ledger, as_if_large
):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_SECRETS),
        *((n, EDGE_CASE_SECRETS[0]) for n in range(10, 70)),
        (None, HEX),
    ]
    scanned_df = scan_secrets(documents(spark, rows), ledger, scratch)
    assert collect_findings(scanned_df) == Counter(
        (r[0], tuple(brute_force.find_secrets(r[1]))) for r in rows
    )
    assert ledger.scans().count() == len({row[1] or "" for row in rows})


def test_detects_credentials_by_format(spark, scratch, ledger):
    texts = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n",
        "web_token": "eyJtYWRldXAx.eyJtYWRldXAy.bWFkZXVwMw",
        "url_password": "://someone:madeup@",
        "bearer": "Bearer made-up-for-this-test-only",
    }
    files_df = make_df(spark, "kind string, text string", list(texts.items()))
    findings = collect_findings(scan_secrets(files_df, ledger, scratch, path=["kind"]))
    assert findings.keys() == {
        (kind, ((kind, 0, len(text)),)) for kind, text in texts.items()
    }


def test_scans_only_new_blob_and_rule_version_pairs(spark, scratch, ledger):
    def scan(history, *rules):
        versions_df = make_df(spark, "file string, commit int, text string", history)
        scanned_df = scan_secrets(
            versions_df, ledger, scratch, path=["file", "commit"], rules=rules
        )
        scan_counts = collect_multiset(
            ledger.scans().selectExpr("blob", "explode(rules)")
        )
        assert set(scan_counts.values()) == {1}
        return len(scan_counts), {
            row[:2]: row[2] for row in collect_findings(scanned_df) if row[2]
        }

    pin_rule = Rule("pin", "[0-9]{4}")
    pin_rule_v2 = Rule("pin", "[0-9]{5}")
    key_rule = Rule("key", "KEY")
    initial_history = [("a", 1, "12345"), ("b", 1, "12345"), ("c", 1, "KEY")]
    full_history = [*initial_history, ("a", 2, "gone"), ("moved", 2, "12345")]
    pin_spans = dict.fromkeys([("a", 1), ("b", 1)], (("pin", 0, 4),))
    key_spans = {("c", 1): (("key", 0, 3),)}
    assert scan(initial_history, pin_rule, key_rule) == (4, pin_spans | key_spans)
    pin_spans["moved", 2] = pin_spans["a", 1]
    assert scan(full_history, pin_rule, key_rule) == (6, pin_spans | key_spans)
    assert scan(full_history, pin_rule_v2, key_rule) == (
        9,
        dict.fromkeys(pin_spans, (("pin", 0, 5),)) | key_spans,
    )


def test_empty_input_returns_no_rows(spark, scratch, ledger):
    assert scan_secrets(documents(spark, []), ledger, scratch).count() == 0
