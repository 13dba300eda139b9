"""Unit price model for validating or imputing the revenue of new sales.

The baseline is each car model's median price. Trend, order size, dealer and seasonal effects are
estimated as medians of the residuals, so outliers such as discounts and typos need no filtering. An
effect is kept only if it reduces the error on a holdout set.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.dates import FIRST_YEAR, LAST_YEAR, has_valid_month
from forecourt.functions.measures import is_priced, or_zero, rev_per_unit
from forecourt.operators.skew import lookup_join_all
from forecourt.session import run_in_parallel
from forecourt.sources.scratch import ScratchSpace

SLOPES = ("month", "size")
OFFSETS = ("dealer_id", "sale_month")
# Shrink each offset toward zero with this many pseudo-observations.
PRIOR_SALES = 2
# One in HOLD_OUT sales is held out. An effect must cut the holdout error by the fraction MIN_GAIN.
HOLD_OUT = 5
MIN_GAIN = 0.01
# Clamping to this magnitude guarantees that `exp` returns a positive, finite double.
_MAX_ABS_LOG = 300.0


@dataclass(frozen=True)
class PriceModel:
    """Log-linear model: price = car model base price * exp(trend + order size + dealer + season)."""

    levels: DataFrame
    default_level: float
    slopes: dict[str, float]
    offsets: dict[str, DataFrame]

    def predict(self, sales_df: DataFrame) -> DataFrame:
        """Add a positive `predicted_price` to every sale. Revenue is not used as an input."""
        price = coalesce("level", lit(self.default_level)) * self.factor()
        return self.looked_up(sales_df).select(
            *sales_df.columns, price.alias("predicted_price")
        )

    def looked_up(self, sales_df: DataFrame) -> DataFrame:
        return lookup_join_all(sales_df, {"model_id": self.levels, **self.offsets})

    def factor(self) -> Column:
        """Return the multiplier on the base price. Requires the columns joined by `looked_up`."""
        effects = [
            slope * _centered_feature(name) for name, slope in self.slopes.items()
        ]
        effects += [or_zero(f"{name}_offset") for name in self.offsets]
        total_effect = sum(effects, lit(0.0))
        return exp(least(greatest(total_effect, lit(-_MAX_ABS_LOG)), lit(_MAX_ABS_LOG)))

    def only(self, terms: list[str]) -> PriceModel:
        slopes = {name: self.slopes[name] for name in self.slopes if name in terms}
        offsets = {name: self.offsets[name] for name in self.offsets if name in terms}
        return replace(self, slopes=slopes, offsets=offsets)


def fit_price_model(sales_df: DataFrame) -> PriceModel:
    """Fit on all priced sales. Approximate medians avoid shuffling a whole group to one task."""
    scratch = ScratchSpace(sales_df.sparkSession)
    input_cols = ["model_id", "dealer_id", "sale_year", "sale_month", "units_sold"]
    is_held_out = pmod(xxhash64(*input_cols, "revenue"), lit(HOLD_OUT)) == 0
    priced_df = sales_df.filter(is_priced()).select(
        *input_cols, rev_per_unit().alias("price"), is_held_out.alias("held_out")
    )
    feature_medians = [
        _median(feature).alias(f"usual_{name}")
        for name, feature in _slope_features().items()
    ]
    medians_df = priced_df.groupBy("model_id").agg(
        _median("price").alias("level"), *feature_medians
    )
    levels_df, (default_level,) = run_in_parallel(
        scratch.spark,
        [lambda: scratch.stage(medians_df), priced_df.agg(_median("price")).first],
    )
    baseline_model = PriceModel(levels_df, default_level or 1.0, {}, {})

    def select_terms_on_holdout() -> list[str]:
        candidate_model = _fit_effects(
            baseline_model, priced_df.filter("NOT held_out"), scratch
        )
        return _select_terms(candidate_model, priced_df.filter("held_out"))

    selected_terms, full_model = run_in_parallel(
        scratch.spark,
        [
            select_terms_on_holdout,
            lambda: _fit_effects(baseline_model, priced_df, scratch),
        ],
    )
    model = full_model.only(selected_terms)
    level = _median(col("price") / model.factor()).alias("level")
    levels_df = (
        model.looked_up(priced_df).groupBy(*levels_df.drop("level").columns).agg(level)
    )
    return replace(model, levels=scratch.stage(levels_df))


def _fit_effects(
    baseline_model: PriceModel, priced_df: DataFrame, scratch: ScratchSpace
) -> PriceModel:
    """Fit each slope as the median of per-sale slopes, then fit the offsets on the residuals."""
    joined_df = baseline_model.looked_up(priced_df)
    log_ratio = log(col("price") / col("level"))
    slopes_df = joined_df.agg(
        *(_median(try_divide(log_ratio, _centered_feature(name))) for name in SLOPES)
    )
    slope_model = replace(
        baseline_model,
        slopes={name: slope or 0.0 for name, slope in zip(SLOPES, slopes_df.first())},
    )

    residual = log_ratio - log(slope_model.factor())
    offset = _median(residual) * count(residual) / (count(residual) + PRIOR_SALES)
    offset_dfs = [
        joined_df.groupBy(name).agg(offset.alias(f"{name}_offset")) for name in OFFSETS
    ]
    return replace(
        slope_model, offsets=dict(zip(OFFSETS, scratch.stage_all(*offset_dfs)))
    )


def _select_terms(candidate_model: PriceModel, holdout_df: DataFrame) -> list[str]:
    """Return the terms that reduce the median relative error when added sequentially.

    The error is computed per car model and then averaged, so duplicates of a sale cannot dominate.
    """
    terms = [*SLOPES, *OFFSETS]
    factors = [
        candidate_model.only(terms[:n_terms]).factor()
        for n_terms in range(len(terms) + 1)
    ]
    errors = [
        _median(F.abs(col("level") * factor / col("price") - 1)) for factor in factors
    ]
    weight = log1p("count")
    mean_errors = (
        F.sum(weight * col("errors")[i]) / F.sum(weight) for i in range(len(errors))
    )
    scores = (
        candidate_model.looked_up(holdout_df.dropna(subset="model_id"))
        .groupBy("model_id")
        .agg(array(*errors).alias("errors"), count("*").alias("count"))
        .agg(*map(or_zero, mean_errors))
        .first()
    )
    thresholds = [(1 - MIN_GAIN) * min(score, scores[0]) for score in scores]
    return [
        term
        for term, threshold, score in zip(terms, thresholds, scores[1:])
        if score < threshold
    ]


def _median(value: Column | str) -> Column:
    """Average the two middle values: exact for thousands of rows, else within 0.01% rank error."""
    middle_values = percentile_approx(value, [0.5, 0.5 + 1e-9])
    return (middle_values[0] + middle_values[1]) / 2


def _slope_features() -> dict[str, Column]:
    """Return the feature for each slope. `month` is null if the sale's year or month is invalid."""
    has_valid_period = has_valid_month() & col("sale_year").between(
        FIRST_YEAR, LAST_YEAR
    )
    return {
        "month": when(has_valid_period, col("sale_year") * 12.0 + col("sale_month")),
        "size": log(F.abs(col("units_sold").cast("double"))),
    }


def _centered_feature(name: str) -> Column:
    """Center a feature on its median for the car model, returning 0 if either is null."""
    return or_zero(_slope_features()[name] - col(f"usual_{name}"))
