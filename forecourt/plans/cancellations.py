"""Delete sales cancelled at the source from the fact table, since upserts never delete rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.functions.logic import any_null
from forecourt.functions.text import normalize_name
from forecourt.operators.skew import join_on, lookup_join
from forecourt.operators.star import with_dimension_attributes
from forecourt.schema import DATE, FACT_TABLE, SALE_IDS
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse

MIN_COVERAGE = 0.5

_SALE_COLUMNS = [*SALE_IDS, "revenue", "units_sold"]


def drop_cancelled_facts(
    extract: DataFrame, warehouse: Warehouse, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Move facts with no possible match in a full extract to the 'cancelled' side output.

    The extract's ids are dirty, so matching ignores case and spaces and treats a missing id as a
    wildcard. A row with multiple missing ids must also match the fact's measures.

    Facts with an unknown id are always retained. So are all facts for a date where the fraction
    matched on all four ids is below `min_coverage`: this indicates missing data, not cancellations.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    facts = warehouse.read(FACT_TABLE)
    normalized_ids = {name: normalize_name(name) for name in SALE_IDS}
    sales = extract.select(*_SALE_COLUMNS).withColumns(normalized_ids)
    with ScratchSpace(warehouse.spark) as scratch:
        complete_ids, partial_signatures = scratch.stage_all(
            sales.select(*SALE_IDS).dropna().distinct().withColumn("_held", lit(True)),
            sales.filter(any_null(SALE_IDS))
            .select(_match_signature().alias("outline"))
            .distinct(),
        )
        enriched = with_dimension_attributes(
            facts, warehouse.dimensions(), *facts.columns, *SALE_IDS
        )
        enriched = scratch.stage(enriched.withColumns(normalized_ids))
        joined = scratch.stage(lookup_join(enriched, complete_ids, SALE_IDS))

        is_unmatched = isnull("_held") & ~any_null(SALE_IDS)
        unmatched = joined.filter(is_unmatched)
        coverage = count("_held") / count("*")
        date_coverage = (
            joined.dropna(subset=SALE_IDS)
            .groupBy(DATE.id)
            .agg(coverage.alias("coverage"))
        )
        covered_dates = scratch.stage(
            date_coverage.filter(col("coverage") >= min_coverage)
        )
        candidates = (
            lookup_join(unmatched, covered_dates, [DATE.id], "left_semi")
            .select(*_SALE_COLUMNS)
            .distinct()
        )
        missing_sales = scratch.stage(
            _find_unmatched_sales(scratch.stage(candidates), partial_signatures)
        )

        flagged = missing_sales.withColumn("_absent", lit(True))
        classified = scratch.stage(
            lookup_join(unmatched, flagged, _SALE_COLUMNS, null_safe=True)
        )
        cancelled = classified.filter("_absent").select(*facts.columns)
        if cancelled.isEmpty():
            return facts
        retained_dfs = joined.filter(~is_unmatched), classified.filter(
            "_absent IS NULL"
        )
        retained = DataFrame.union(*(df.select(*facts.columns) for df in retained_dfs))
        return warehouse.publish(
            FACT_TABLE, retained, side_outputs={"cancelled": cancelled}
        )


def _find_unmatched_sales(sales: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the sales that match no signature under any combination of masked ids."""
    id_masks = [ids for size in range(1, 5) for ids in combinations(SALE_IDS, size)]
    masked = sales.withColumn(
        "outline", explode(array(*(_match_signature(*ids) for ids in id_masks)))
    )
    matched = lookup_join(masked, signatures, ["outline"], "left_semi").drop("outline")
    return join_on(sales, matched, _SALE_COLUMNS, "left_anti", null_safe=True)


def _match_signature(*masked_ids: str) -> Column:
    """Build a struct of a sale's unmasked ids, plus its measures if multiple ids are missing."""
    ids = [when(lit(name not in masked_ids), col(name)) for name in SALE_IDS]
    multiple_ids_missing = F.size(array_compact(array(*ids))) < len(ids) - 1
    measures = [
        when(multiple_ids_missing, col(name).cast("bigint"))
        for name in _SALE_COLUMNS[len(ids) :]
    ]
    return struct(
        *(value.alias(name) for value, name in zip(ids + measures, _SALE_COLUMNS))
    )
