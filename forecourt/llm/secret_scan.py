"""Incremental secret scanning backed by a ledger of content-addressed blobs.

Each file version is identified by the SHA-256 of its text. A ledger records which rule versions
have been applied to each blob and what they found. A run scans only the (blob, rule) pairs missing
from the ledger, then joins the findings back to every path that holds the blob. The ledger and the
result store only the location of a secret, never its value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.columns import sanitized_text
from forecourt.llm.workers import configure_workers
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.skew import lookup_join
from forecourt.operators.stacking import union_by_name
from forecourt.sources.files import FileStore
from forecourt.sources.scratch import ScratchSpace

_FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
# Each row is one scan of one blob, so an interrupted write leaves only complete scans.
LEDGER_SCHEMA = from_arrow_schema(
    pa.schema(
        {
            "blob": pa.string(),
            "rules": pa.list_(pa.string()),
            "found": pa.list_(_FINDING_TYPE),
        }
    )
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. The pattern must behave the same in Python's `re` and in RE2.

    Matching is leftmost and non-overlapping. Matches whose `secret_group` is shorter than
    `min_length` are then dropped. A finding spans the whole match.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule's findings could change."""
        definition = f"{self.secret_group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span()
            for m in matches
            if len(m[self.secret_group] or "") >= self.min_length
        ]


# Values assigned to secret-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials detected by their format: PEM keys, JWTs, passwords in URLs and bearer tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("url_password", r"://[^\x20\x09-\x0D/:@]+:[^\x20\x09-\x0D/@]{3,}@"),
    Rule("bearer", r"\bBearer\x20[A-Za-z0-9+/_.~=-]{20,}"),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet dataset of scans. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def scans(self) -> DataFrame:
        """Return one row per scan: the `blob`, the versions of the `rules` and what they `found`."""
        if not FileStore(self.spark).exists(self.folder):
            return self.spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def record(self, scans: DataFrame) -> None:
        scans.write.mode("append").parquet(self.folder)


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    scratch: ScratchSpace,
    *,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan for secrets and return each row's `path` columns, `blob` and array of `findings`.

    A finding has a `kind`, a `start` and an exclusive `end` in code points. Findings are sorted by
    start, then by rule order. Findings from rules that are no longer in use are excluded.

    A null text is treated as the empty blob, which has no findings. Texts are never truncated.
    Null paths and duplicate rows each get a result, other columns are ignored, and empty input
    produces empty output. A failed run is safe to retry.
    """
    configure_workers(file_versions.sparkSession)
    paths = scratch.stage(
        file_versions.select(struct(*path).alias("path"), _blob_hash().alias("blob"))
    )
    pending = scratch.stage(_pending_rules(paths, ledger.scans(), rules))
    pending_blobs = _get_pending_blobs(file_versions, pending)
    ledger.record(pending_blobs.mapInArrow(partial(_scan, rules), LEDGER_SCHEMA))

    findings = scratch.stage(_findings_by_blob(ledger.scans(), rules))
    return lookup_join(paths, findings, ["blob"]).select(
        "path.*", "blob", coalesce("findings", array()).alias("findings")
    )


def _blob_hash() -> Column:
    return sha2(sanitized_text(), 256)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _pending_rules(
    paths: DataFrame, scans: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each input blob with its number of `copies` and the `rules` not yet applied to it."""
    unapplied_rules = array_except(_rule_versions(rules), flatten(collect_set("rules")))
    return (
        union_by_name(
            paths.select("blob", lit(1).alias("copies")), scans.select("blob", "rules")
        )
        .groupBy("blob")
        .agg(F.sum("copies").alias("copies"), unapplied_rules.alias("rules"))
        .where("copies > 0")
    )


def _get_pending_blobs(file_versions: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the deduplicated blobs that have pending rules, with their text.

    Most blobs occur once and have the same pending rules: all on a first run, none on a rerun, or
    the new rule after a change. Their texts bypass the shuffle; only the exceptions are shuffled.
    """
    most_common = (
        pending.groupBy("rules").count().orderBy(desc("count"), "rules").first()
    )
    default_rules = lit(most_common.rules if most_common else []).cast("array<string>")
    is_exception = (col("rules") != default_rules) | (
        (col("copies") > 1) & (size("rules") > 0)
    )
    exceptions = pending.where(is_exception).select("blob", "rules")

    blobs = file_versions.select(_blob_hash().alias("blob"), sanitized_text())
    candidates, passthrough = BloomFilter.of_keys(exceptions, "blob").split(
        blobs, "blob"
    )
    joined = candidates.dropDuplicates(["blob"]).join(exceptions, "blob", "left")
    blobs_with_rules = union_by_name(joined, passthrough).withColumn(
        "rules", coalesce("rules", default_rules)
    )
    return blobs_with_rules.where(size("rules") > 0)


def _scan(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in batches:
        # Prefilter with one linear-time RE2 pass, so Python only searches the few matching texts.
        pending_versions = pc.list_flatten(batch["rules"]).unique().to_pylist()
        combined_pattern = "|".join(
            f"(?:{rules_by_version[version].pattern})" for version in pending_versions
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], combined_pattern)
        )
        findings = [[] for _ in range(len(batch))]
        for row in candidate_rows.to_pylist():
            text = batch["text"][row].as_py()
            for version in batch["rules"][row].as_py():
                findings[row] += [
                    (version, *span) for span in rules_by_version[version].spans(text)
                ]
        yield batch.select(["blob", "rules"]).append_column(
            "found", pa.array(findings, pa.list_(_FINDING_TYPE))
        )


def _findings_by_blob(scans: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    sorted_findings = sort_array(collect_set(struct("start", "number", "end")))

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["number"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    return (
        scans.select("blob", inline("found"))
        .withColumn(
            "number", array_position(_rule_versions(rules), col("rule")).cast("int")
        )
        .where("number > 0")
        .groupBy("blob")
        .agg(transform(sorted_findings, resolve_kind).alias("findings"))
    )
