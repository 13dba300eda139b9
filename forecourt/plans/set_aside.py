"""Merge side outputs and resolution of ambiguous matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when

from forecourt.operators.merge import MergeResult, update_by_key
from forecourt.operators.skew import lookup_join
from forecourt.plans.options import LoadOptions
from forecourt.schema import DELIVERY_SCHEMA, FACT_KEYS, FACT_TABLE, MEASURES
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse, with_load_id

AMBIGUOUS = "ambiguous"
RESOLVED = "resolved"
COUNTS = "counts"
ARRIVAL_COLUMNS = ("batch_no", "landed_at")


def build_merge_side_outputs(
    merge_result: MergeResult, options: LoadOptions, load_ids: Sequence[str]
) -> dict[str, DataFrame]:
    """Return a merge's side outputs. In strict mode, ambiguous matches raise AmbiguousMergeError.

    Ambiguous rows are tagged with `load_id`, plus `batch_no` and `landed_at` where available.
    """
    if options.strict:
        merge_result.require_unambiguous()
    ambiguous = merge_result.ambiguous
    missing_fields = [
        DELIVERY_SCHEMA[name]
        for name in ARRIVAL_COLUMNS
        if name not in ambiguous.columns
    ]
    ambiguous = ambiguous.select(
        "*", *(lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
    )
    counts = {COUNTS: merge_result.counts()} if options.counted else {}
    return {AMBIGUOUS: with_load_id(ambiguous, load_ids)} | counts


def resolve_ambiguous_matches(warehouse: Warehouse) -> DataFrame:
    """Update each ambiguously matched fact from its best candidate and return the fact table.

    Candidates are ranked by `landed_at`, then revenue, then units sold, descending with nulls last.
    In the same step as the fact update, all candidates move to the side output 'resolved', with
    an `outcome` of 'won' or 'lost'. Nothing is written if there are no unresolved rows.
    """
    fact = warehouse.read(FACT_TABLE)
    if AMBIGUOUS not in warehouse.version(FACT_TABLE).side_outputs:
        return fact
    with ScratchSpace(warehouse.spark) as scratch:
        # A unique row id breaks ties between identical candidates, so only one is marked 'won'.
        unresolved = warehouse.side_output(FACT_TABLE, AMBIGUOUS)
        candidates = scratch.stage(
            unresolved.withColumn("offer_no", monotonically_increasing_id())
        )
        if candidates.isEmpty():
            return fact
        best_candidate = F.max(
            struct("landed_at", *MEASURES, col("offer_no").alias("winner_no"))
        )
        winners = candidates.groupBy(*FACT_KEYS).agg(best_candidate.alias("best"))
        winners = scratch.stage(winners.select(*FACT_KEYS, "best.*"))
        outcome = when(col("offer_no") == col("winner_no"), "won").otherwise("lost")
        resolved = lookup_join(
            candidates, winners.select(*FACT_KEYS, "winner_no"), FACT_KEYS
        )
        return warehouse.publish(
            FACT_TABLE,
            update_by_key(fact, winners.select(*FACT_KEYS, *MEASURES), FACT_KEYS),
            side_outputs={
                RESOLVED: resolved.select(*unresolved.columns, outcome.alias("outcome"))
            },
            settled=[AMBIGUOUS],
        )
