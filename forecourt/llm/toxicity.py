"""Toxicity scoring with a chain of linear classifiers.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Categories are
predicted in sequence, and each model also takes the preceding models' probabilities as features.
Training uses out-of-fold probabilities, so later models learn how reliable they are on unseen text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from forecourt.llm.arrays import (
    Words,
    chunk_slices,
    distinct,
    flatten_list_array,
    run_ids,
    to_list_array,
)
from forecourt.llm.columns import sanitized_text
from forecourt.llm.workers import configure_workers
from forecourt.sources.files import unique_name
from forecourt.sources.scratch import ScratchSpace

FEATURE_BITS = 20
# Byte lengths of the word prefixes used as features in addition to whole words.
STEM_BYTES = (5, 7)

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
_LBFGS_MEMORY = 5
# The intercept and the preceding models' probabilities are scaled up, like discriminative words.
_INPUT_SCALE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the models on a sample of the labelled rows, selected by id hash.

    Toxic rows are rare, so the sample is stratified, with equal counts per label combination where
    enough rows exist. Class weights are balanced, so the decision threshold is 0.5.
    """

    # The sample is capped at whichever of these two limits it reaches first. It must fit in a task.
    max_rows: int = 6000
    max_features: int = 4_000_000
    folds: int = 3
    penalty: float = 0.05
    max_steps: int = 40


@dataclass(frozen=True)
class Features:
    """Sparse matrix of hashed word and stem indicators, with one L2-normalized row per text."""

    indexes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Features:
        indexes, feature_counts = [], []
        for chunk in chunk_slices(texts):
            cleaned = pc.replace_substring_regex(
                pc.utf8_lower(texts[chunk]), _OTHER_SEPARATORS, " "
            )
            words = Words.of(cleaned, _IS_WORD_BYTE)
            hashes = np.stack([words.hashes(), *map(words.stem_hashes, STEM_BYTES)])
            buckets = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            entries = distinct(
                (run_ids(words.per_text) << FEATURE_BITS | buckets).ravel()
            )
            indexes.append((entries & (2**FEATURE_BITS - 1)).astype(np.int32))
            feature_counts.append(
                np.bincount(entries >> FEATURE_BITS, minlength=len(cleaned))
            )
        return cls(np.concatenate(indexes), np.concatenate(feature_counts))

    @cached_property
    def owners(self) -> np.ndarray:
        return run_ids(self.per_text)

    @cached_property
    def values(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(self.per_text, 1))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.owners, weights[self.indexes], len(self.per_text))
            * self.values
        )

    def column_sums(self, row_values: np.ndarray, n_columns: int) -> np.ndarray:
        """Sum `row_values` over the texts that contain each feature."""
        return np.bincount(self.indexes, row_values[self.owners], n_columns)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the text features, the intercept and the preceding categories."""

    categories: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def probabilities(self, features: Features) -> np.ndarray:
        inputs = np.ones((len(features.per_text), 1))
        for weights in self.weights:
            logits = features.dot(weights) + inputs @ weights[2**FEATURE_BITS :]
            inputs = np.column_stack([inputs, _sigmoid(logits)])
        return inputs[:, 1:]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    scratch: ScratchSpace,
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model for each binary column of `labels` listed in `categories`, in that order.

    A row with a null label is excluded from that category only. Null ids and labels with no
    matching document are dropped, and null text is treated as empty. Rows with the same id are
    assigned to the same fold. A category without positive examples gets probabilities near 0.
    """
    if training.folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    configure_workers(docs.sparkSession)
    sample = scratch.stage(_sample_training_rows(docs, labels, categories, training))
    oof_probs = np.empty((sample.count(), 0))
    weights = []
    for category_index in range(len(categories)):
        # Run one task per held-out fold, plus one that fits on all rows.
        first_fit = 0 if category_index + 1 < len(categories) else training.folds
        fits = (
            sample.withColumn(
                "fit", explode(sequence(lit(first_fit), lit(training.folds)))
            )
            .repartitionById(training.folds + 1, "fit")
            .mapInArrow(
                partial(_fit_task, oof_probs, training), "fit int, values array<float>"
            )
            .toArrow()
        )
        results = {
            fit_id.as_py(): values.values.to_numpy()
            for fit_id, values in zip(*fits.columns)
        }
        weights.append(
            results.pop(training.folds, _always_negative_weights(category_index))
        )
        oof_probs = np.column_stack(
            [oof_probs, sum(results.values(), np.zeros(len(oof_probs)))]
        )
    return ClassifierChain(tuple(categories), tuple(weights))


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `p_<category>` probability column per category, replacing any with the same name.

    Texts are never truncated, and null or empty texts are scored from the intercepts alone.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    configure_workers(docs.sparkSession)
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)
    n_categories = len(chain.categories)

    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (Features.of_texts(texts[chunk]) for chunk in chunk_slices(texts))
        probs = np.concatenate(
            [chain_bc.value.probabilities(features) for features in chunks]
        )
        return to_list_array(probs.ravel(), np.full(len(texts), n_categories))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    probs_col = unique_name("found")
    predict_udf = predict.asNondeterministic()
    columns = {
        f"p_{name}": col(probs_col)[i] for i, name in enumerate(chain.categories)
    }
    return (
        docs.withColumn(probs_col, predict_udf(sanitized_text()))
        .withColumns(columns)
        .drop(probs_col)
    )


def _sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Return the training sample, with each row's `row` number, `fold`, `labels` and `features`."""

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = Features.of_texts(texts)
        return to_list_array(features.indexes, features.per_text)

    label_values = array(
        *(col(name).cast("boolean").cast("double") for name in categories)
    )
    labelled = labels.filter(isnotnull("doc_id")).select(
        "doc_id", label_values.alias("labels")
    )
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labelled.join(broadcast(labelled.groupBy("labels").count()), "labels")
        .withColumn("draw", (id_hash / 2.0**64 + 0.5) * col("count"))
        .orderBy("draw", "labels")
        .limit(training.max_rows)
    )
    fold = pmod(id_hash, lit(training.folds)).alias("fold")
    # The unpartitioned window covers at most `max_rows` rows, and the broadcast counts have only
    # one row per label combination.
    window = Window.orderBy("draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        docs.select("doc_id", sanitized_text())
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", fold, "labels", extract_features("text").alias("features"))
        .orderBy("draw", "labels", "features")
        .limit(training.max_rows)
        .withColumn("row", row_number().over(window))
        .withColumn("before", F.sum(size("features")).over(window) - size("features"))
        .filter(col("before") < training.max_features)
        .select("row", "fold", "labels", "features")
    )


def _fit_task(
    earlier: np.ndarray, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit one model and yield its out-of-fold probabilities, or its weights if fit on all rows."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches).sort_by("row")
    fit_id = table["fit"][0].as_py()
    category_index = earlier.shape[1]
    labels = pc.list_element(table["labels"], category_index).to_numpy()
    is_held_out = table["fold"].to_numpy() == fit_id

    indexes, feature_counts = flatten_list_array(table["features"])
    is_used = np.bincount(indexes, minlength=2**FEATURE_BITS) > 0
    features = Features((np.cumsum(is_used) - 1)[indexes], feature_counts)
    inputs = np.column_stack([np.ones(len(table)), earlier])
    train_labels = np.where(is_held_out, np.nan, labels)
    text_weights, input_weights = _fit_logistic_regression(
        features, int(is_used.sum()), inputs, train_labels, training
    )

    if fit_id < training.folds:
        values = (
            _sigmoid(features.dot(text_weights) + inputs @ input_weights) * is_held_out
        )
    else:
        values = np.append(np.zeros(2**FEATURE_BITS), input_weights)
        values[np.flatnonzero(is_used)] = text_weights
    result = to_list_array(values.astype(np.float32), np.array([len(values)]))
    yield pa.record_batch({"fit": pa.array([fit_id], pa.int32()), "values": result})


def _fit_logistic_regression(
    features: Features,
    n_columns: int,
    inputs: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on the rows whose label is not NaN.

    Each text feature is scaled by its log-count ratio, following Wang and Manning, "Baselines and
    Bigrams" (2012). The ratio is cubed so that a few discriminative words outweigh the many rare
    ones that correlate with a class by chance.
    """
    is_labelled = ~np.isnan(labels)
    is_positive = labels == 1
    if not is_positive.any():
        return (
            np.zeros(n_columns),
            _always_negative_weights(inputs.shape[1] - 1)[2**FEATURE_BITS :],
        )
    counts = [
        features.column_sums(mask * 1.0, n_columns)
        for mask in (is_positive, labels == 0)
    ]
    # Both rates are smoothed towards the pooled rate, so a rare feature's ratio stays near 1.
    pos_fraction = (counts[0].sum() + 1) / (counts[0].sum() + counts[1].sum() + 2)
    prior = 1 / min(pos_fraction, 1 - pos_fraction)
    log_ratios = np.log(
        (counts[0] / pos_fraction + prior) / (counts[1] / (1 - pos_fraction) + prior)
    )
    scales = np.append(log_ratios**3, np.full(inputs.shape[1], _INPUT_SCALE))
    sample_weights = np.where(
        is_positive, max((labels == 0).sum(), 1) / is_positive.sum(), is_labelled
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        text_weights, input_weights = np.split(params * scales, [n_columns])
        logits = features.dot(text_weights) + inputs @ input_weights
        loss = (np.logaddexp(0, logits) - is_positive * logits) @ sample_weights
        errors = (_sigmoid(logits) - is_positive) * sample_weights
        text_gradient = features.column_sums(errors * features.values, n_columns)
        gradient = (
            np.append(text_gradient, errors @ inputs) * scales
            + training.penalty * params
        )
        return loss + training.penalty * (params @ params) / 2, gradient

    weights = (
        _minimize_lbfgs(loss_and_gradient, np.zeros(len(scales)), training.max_steps)
        * scales
    )
    return weights[:n_columns], weights[n_columns:]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with backtracking line search.

    `objective` returns the loss and its gradient. The history holds pairs of parameter differences
    `s` and gradient differences `y`.
    """
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(np.linalg.norm(gradient), 1.0)
        for (s, y), alpha in zip(history, reversed(alphas)):
            step += (alpha - y @ step / (s @ y)) * s
        if -(gradient @ step) < 1e-5 * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_MEMORY:]
        params, (loss, gradient) = params + step, trial
    return params


def _always_negative_weights(n_preceding: int) -> np.ndarray:
    """Return the fallback weights for a category with no positive examples."""
    weights = np.zeros(2**FEATURE_BITS + 1 + n_preceding, np.float32)
    weights[2**FEATURE_BITS] = -10
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
