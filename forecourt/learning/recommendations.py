"""Recommend car models that a dealer has not sold yet.

Candidates come from three kinds of ranked list: each make's models by dealer count ("make"), the
models sold by dealers with the same top make ("peers"), and all models by dealer count ("general").
A dealer's interest in a make list is that make's share of its sales. Its peer list gets a small
fixed interest, and the general list is a fallback. A model's score is the maximum over all lists of
its weight on the list times the dealer's interest in that list.

Each of a dealer's top n new models must be among the first n it has not sold on some list. Reading
each list only to that depth gives the exact top n without a cross join of dealers and models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from forecourt.functions.text import normalize_name
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import ScratchSpace

PEER_INTEREST = 0.3
GENERAL_INTEREST = 0.001

_DEALER_MODEL_KEYS = ["dealer_id", "model_id"]
_LIST_KEYS = ["kind", "make"]


def recommend_models(sales_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top-scoring models that each dealer has not sold, ranked by `place` from 1."""
    scratch = ScratchSpace(sales_df.sparkSession)
    dealer_models_df = scratch.stage(_aggregate_dealer_model_sales(sales_df, scratch))
    dealer_makes_df = scratch.stage(_aggregate_dealer_makes(dealer_models_df))
    ranked_lists_df = scratch.stage(
        _rank_candidate_lists(dealer_models_df, dealer_makes_df)
    )

    ranks = explode(sequence(lit(1), col("sold_on_list").cast("int") + top_n))
    candidate_ranks_df = _compute_dealer_interests(dealer_makes_df).withColumn(
        "rank", ranks
    )
    candidates_df = lookup_join(
        candidate_ranks_df, ranked_lists_df, [*_LIST_KEYS, "rank"], "inner"
    ).select(*_DEALER_MODEL_KEYS, (col("interest") * col("weight")).alias("score"))
    score_window = Window.partitionBy("dealer_id").orderBy(desc("score"), "model_id")
    return (
        candidates_df.groupBy(*_DEALER_MODEL_KEYS)
        .agg(F.max("score").alias("score"))
        .join(dealer_models_df, _DEALER_MODEL_KEYS, "left_anti")
        .select("dealer_id", row_number().over(score_window).alias("place"), "model_id")
        .filter(col("place") <= top_n)
    )


def with_sold_later(
    recommendations_df: DataFrame, later_sales_df: DataFrame
) -> DataFrame:
    """Add a `sold_later` flag for whether the dealer later sold the recommended model."""
    sold_pairs_df = (
        later_sales_df.select(*_DEALER_MODEL_KEYS)
        .distinct()
        .withColumn("sold_later", lit(True))
    )
    joined_df = recommendations_df.join(sold_pairs_df, _DEALER_MODEL_KEYS, "left")
    return joined_df.select(
        *recommendations_df.columns, isnotnull("sold_later").alias("sold_later")
    )


def _aggregate_dealer_model_sales(
    sales_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Count sales per dealer and model, and attach each model's most frequently reported make."""
    counts_df = scratch.stage(
        sales_df.dropna(subset=_DEALER_MODEL_KEYS)
        .groupBy(*_DEALER_MODEL_KEYS, "product_name")
        .count()
    )
    most_frequent_make = F.max(when(isnotnull("make"), struct("sales", "make")))["make"]
    model_makes_df = (
        counts_df.groupBy("model_id", normalize_name("product_name").alias("make"))
        .agg(F.sum("count").alias("sales"))
        .groupBy("model_id")
        .agg(coalesce(most_frequent_make, "model_id").alias("make"))
    )
    dealer_models_df = counts_df.groupBy(*_DEALER_MODEL_KEYS).agg(
        F.sum("count").alias("sales")
    )
    return lookup_join(
        dealer_models_df, model_makes_df, ["model_id"], skewed_like=counts_df
    )


def _aggregate_dealer_makes(dealer_models_df: DataFrame) -> DataFrame:
    """Count models and sales per dealer and make, with dealer totals and a top-make flag."""
    dealer_window = Window.partitionBy("dealer_id")
    return (
        dealer_models_df.groupBy("dealer_id", "make")
        .agg(count("*").alias("make_models"), F.sum("sales").alias("make_sales"))
        .withColumns(
            {
                "dealer_models": F.sum("make_models").over(dealer_window),
                "dealer_sales": F.sum("make_sales").over(dealer_window),
                "leads": row_number().over(
                    dealer_window.orderBy(desc("make_sales"), "make")
                )
                == 1,
            }
        )
    )


def _rank_candidate_lists(
    dealer_models_df: DataFrame, dealer_makes_df: DataFrame
) -> DataFrame:
    """Compute each model's `rank` and `weight` per list. List size is bounded by the model count."""

    def select_votes(
        df: DataFrame, kind: str, make: Column | str, vote: Column
    ) -> DataFrame:
        return df.select(lit(kind), make, "model_id", vote).toDF(
            *_LIST_KEYS, "model_id", "vote"
        )

    top_makes_df = dealer_makes_df.filter("leads").select(
        "dealer_id", "make", "dealer_sales"
    )
    peer_sales_df = dealer_models_df.drop("make").join(top_makes_df, "dealer_id")
    list_window = Window.partitionBy(*_LIST_KEYS)
    return (
        select_votes(dealer_models_df, "make", "make", lit(1.0))
        .union(
            select_votes(
                peer_sales_df, "peers", "make", col("sales") / col("dealer_sales")
            )
        )
        .union(select_votes(dealer_models_df, "general", lit(""), lit(1.0)))
        .groupBy(*_LIST_KEYS, "model_id")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("weight", col("votes") / F.sum("votes").over(list_window))
        .withColumn(
            "rank", row_number().over(list_window.orderBy(desc("votes"), "model_id"))
        )
    )


def _compute_dealer_interests(dealer_makes_df: DataFrame) -> DataFrame:
    """Return each dealer's interest per list and an upper bound on the listed models it has sold."""

    def select_interests(
        df: DataFrame,
        kind: str,
        make: Column | str,
        interest: Column,
        sold_count_col: str,
    ):
        selected_df = df.select("dealer_id", lit(kind), make, interest, sold_count_col)
        return selected_df.toDF("dealer_id", *_LIST_KEYS, "interest", "sold_on_list")

    make_share = col("make_sales") / col("dealer_sales")
    top_makes_df = dealer_makes_df.filter("leads")
    return (
        select_interests(dealer_makes_df, "make", "make", make_share, "make_models")
        .union(
            select_interests(
                top_makes_df, "peers", "make", lit(PEER_INTEREST), "dealer_models"
            )
        )
        .union(
            select_interests(
                top_makes_df, "general", lit(""), lit(GENERAL_INTEREST), "dealer_models"
            )
        )
    )
