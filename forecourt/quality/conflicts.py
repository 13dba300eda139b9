"""Checks for raw sales that violate the star schema's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.functions.measures import most_frequent
from forecourt.functions.text import normalize_name
from forecourt.operators.skew import lookup_join
from forecourt.operators.star import union_across_dimensions
from forecourt.plans.date_calendar import reported_dates
from forecourt.schema import BRANCH, DEALER, SALE_IDS
from forecourt.sources.scratch import ScratchSpace


def find_name_conflicts(sales: DataFrame) -> DataFrame:
    """Return branch and dealer ids with multiple names (including null) and the most frequent."""
    name_counts = union_across_dimensions(
        lambda dim: sales.groupBy(*dim.member_columns)
        .count()
        .toDF("member_id", "name", "count"),
        [BRANCH, DEALER],
    )
    top_name, top_count = most_frequent("name")
    return (
        name_counts.dropna(subset="member_id")
        .groupBy("dimension", "member_id")
        .agg(
            count("*").alias("name_count"),
            F.sum("count").alias("sale_rows"),
            top_name.alias("usual_name"),
            top_count.alias("usual_rows"),
        )
        .filter("name_count > 1")
    )


def find_id_variants(sales: DataFrame) -> DataFrame:
    """Return case or whitespace variants of a more frequent id, which create duplicate members."""
    id_counts = union_across_dimensions(
        lambda dim: sales.groupBy(dim.id).count().toDF("member_id", "sale_rows")
    )
    normalized = id_counts.withColumn("plain_id", normalize_name("member_id"))
    variants = (
        ScratchSpace(sales.sparkSession).stage(normalized).dropna(subset="plain_id")
    )
    join_keys = ["dimension", "plain_id"]
    top_id, top_count = most_frequent("member_id", "sale_rows")
    canonical_ids = (
        variants.groupBy(*join_keys)
        .agg(
            count("*").alias("ids"),
            top_id.alias("usual_id"),
            top_count.alias("usual_rows"),
        )
        .filter("ids > 1")
    )
    return (
        lookup_join(variants, canonical_ids, join_keys, "inner")
        .filter("member_id != usual_id")
        .select("dimension", "member_id", "sale_rows", "usual_id", "usual_rows")
    )


def find_duplicate_grains(sales: DataFrame) -> DataFrame:
    """Return duplicate combinations of the four ids and the number of distinct measure pairs."""
    return (
        sales.dropna(subset=SALE_IDS)
        .groupBy(*SALE_IDS, "revenue", "units_sold")
        .count()
        .groupBy(*SALE_IDS)
        .agg(
            F.sum("count").alias("sale_rows"),
            count("*").alias("versions"),
            F.sum(col("revenue") * col("count")).alias("revenue"),
        )
        .filter("sale_rows > 1")
    )


def find_calendar_conflicts(sales: DataFrame) -> DataFrame:
    """Return date ids that map to multiple valid dates, with the most frequent date."""
    return reported_dates(sales).filter("date_count > 1").drop("usual_rows")
