"""Entity resolution for dealer ids that belong to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from forecourt.functions.measures import or_zero
from forecourt.functions.text import normalize_name
from forecourt.operators.components import connected_components
from forecourt.operators.skew import lookup_join
from forecourt.operators.stacking import union_by_name
from forecourt.schema import DEALER
from forecourt.sources.scratch import ScratchSpace


def group_dealers(*dfs: DataFrame) -> DataFrame:
    """Group dealer ids linked by shared names; return each with its group's smallest id and size.

    Accepts any DataFrames with `dealer_id` and `dealer_name`. Ids sharing a name are linked to the
    smallest of them rather than pairwise, so even a placeholder name adds only one edge per id.
    """
    dealer_records = union_by_name(*(df.select(*DEALER.member_columns) for df in dfs))
    scratch = ScratchSpace(dealer_records.sparkSession)
    names = scratch.stage(
        dealer_records.filter(col("dealer_id") != "")
        .distinct()
        .select("dealer_id", normalize_name("dealer_name").alias("name"))
    )
    min_id_by_name = (
        names.groupBy("name")
        .agg(F.min("dealer_id").alias("hub"), count("*").alias("sightings"))
        .filter("sightings > 1")
    )
    edges = lookup_join(names, min_id_by_name, ["name"], "inner").select(
        "dealer_id", "hub"
    )
    components = connected_components(edges, scratch).toDF("dealer_id", "group_id")
    grouped = (
        names.select("dealer_id")
        .distinct()
        .join(components, "dealer_id", "left")
        .withColumn("group_id", coalesce("group_id", "dealer_id"))
    )
    with_counts = lookup_join(
        grouped,
        components.groupBy("group_id").count(),
        ["group_id"],
        skewed_like=components,
    )
    return with_counts.select(
        "dealer_id", "group_id", (or_zero("count") + 1).alias("group_size")
    )
