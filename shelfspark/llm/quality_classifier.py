"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative examples.

The unlabelled corpus mixes good (positive) and bad (negative) text. Given the class prior, the negative risk is the
loss on the whole corpus minus the prior-weighted loss on the trusted documents. A logistic model minimizes the
resulting unbiased risk, with the negative risk clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).

Training uses no sampling. Each step is one pass over a narrow feature table and collects only a few small aggregates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when, zip_with

from shelfspark.llm.columns import let, total
from shelfspark.llm.style_features import FEATURES, style_features
from shelfspark.operators.frames import skew_join, materialize

QUALITY_THRESHOLD = 0.3

_NUM_WEIGHTS = len(FEATURES) + 1
_NUM_BINS = 256
# Added to every feature's variance, so that a small deviation in a near-constant feature cannot get a text rejected.
_VARIANCE_SMOOTHING = 0.005
_MAX_PRIOR_DISCOUNT = 0.1


@dataclass(frozen=True)
class QualityModel:
    weights: list[float]
    bias: float
    prior: float
    """The estimated fraction of good documents in the corpus."""

    def score(self, features: Column) -> Column:
        """Return the probability that a text is good, given its `style_features`. Null or blank text scores 0."""

        def predict(values: Column) -> Column:
            margin = total(
                zip_with(
                    values, lit(self.weights), lambda value, weight: value * weight
                ),
                0.0,
            )
            return when(values[FEATURES.index("is_blank")] > 0, 0.0).otherwise(
                1 / (1 + exp(-margin - self.bias))
            )

        return let(features, predict)


def build_feature_table(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Materialize one row per document with `doc_id`, the `features` of its full text and an `is_trusted` flag.

    Null text is featurized as empty text. `trusted_ids` is deduplicated, and a null id is never trusted.
    """
    features = docs.select("doc_id", style_features("text").alias("features"))
    labels = trusted_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    return materialize(
        skew_join(features, labels, "doc_id").fillna(False, "is_trusted")
    )


def fit_quality_model(
    features_df: DataFrame,
    prior: float | None = None,
    penalty: float = 1e-3,
    max_steps: int = 20,
    tolerance: float = 1e-4,
) -> QualityModel:
    """Fit on the output of `build_feature_table`, treating all rows as unlabelled. `prior` is estimated if not given.

    Training takes Newton steps until the predicted improvement is below `tolerance`. With no trusted rows, training
    is skipped and every non-blank text scores 0.5.
    """
    (corpus_moments, trusted_moments), counts = _compute_means(
        features_df, lambda rows: rows.T @ rows
    )
    if not counts[1]:
        return QualityModel([0.0] * len(FEATURES), 0.0, 0.5)
    corpus_moments = corpus_moments.reshape(_NUM_WEIGHTS, _NUM_WEIGHTS)
    trusted_moments = trusted_moments.reshape(_NUM_WEIGHTS, _NUM_WEIGHTS)
    prior = (
        estimate_prior(features_df, corpus_moments, trusted_moments)
        if prior is None
        else prior
    )
    # Scale the L2 penalty by each feature's variance, and regularize more strongly when there are few trusted rows.
    ridge = (penalty + 1 / counts[1]) * np.diag(_smoothed_variances(corpus_moments))

    weights = np.zeros(_NUM_WEIGHTS)
    step = np.zeros(_NUM_WEIGHTS)
    best_risk = np.inf
    for _ in range(max_steps):
        branches = _risk_branches(features_df, weights + step, prior, ridge)
        if (risk := max(branch.value for branch in branches)) >= best_risk:
            step /= 2
            continue
        weights, best_risk = weights + step, risk
        step, predicted_risk = _newton_step(*branches)
        if risk - predicted_risk < tolerance:
            break
    return QualityModel(weights[:-1].tolist(), float(weights[-1]), prior)


def drop_rejected(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows whose `text` scores at least `threshold`, leaving their columns unchanged."""
    return docs.filter(model.score(style_features("text")) >= threshold)


def estimate_prior(
    features_df: DataFrame, corpus_moments: np.ndarray, trusted_moments: np.ndarray
) -> float:
    """Estimate the class prior with the best-bin method of Garg et al., "Mixture Proportion Estimation" (2021).

    Bad text is rare near the trusted centroid, so there the ratio of the corpus CDF to the trusted CDF approximates
    the prior. Select the radius with the smallest upper bound on that ratio and return its lower bound, because
    overestimating the prior lets bad text pass, while underestimating it only lowers all scores.
    """
    centroid = trusted_moments[-1]
    stddev = np.sqrt(_smoothed_variances(corpus_moments))

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        distance = np.linalg.norm((rows - centroid) / stddev, axis=1)
        return np.bincount(
            (_NUM_BINS * distance / (distance + 2)).astype(int), minlength=_NUM_BINS
        )

    frequencies, counts = _compute_means(features_df, compute_histogram)
    cdfs = np.cumsum(frequencies, axis=1).clip(max=1)
    corpus_cdf, trusted_cdf = cdfs[:, cdfs[1] > 0]
    std_error = (
        np.sqrt(
            corpus_cdf * (1 - corpus_cdf) / counts[0]
            + (1 - trusted_cdf + 1 / counts[1]) / counts[1]
        )
        / trusted_cdf
    )
    best_bin = np.argmin(corpus_cdf / trusted_cdf + 2 * std_error)
    ratio = corpus_cdf[best_bin] / trusted_cdf[best_bin]
    return float(
        min(ratio - min(2 * std_error[best_bin], _MAX_PRIOR_DISCOUNT * ratio), 0.99)
    )


def _smoothed_variances(moments: np.ndarray) -> np.ndarray:
    return np.diag(moments) - moments[-1] ** 2 + _VARIANCE_SMOOTHING


class _Quadratic(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def _risk_branches(
    features_df: DataFrame, weights: np.ndarray, prior: float, ridge: np.ndarray
) -> list[_Quadratic]:
    """Return quadratic approximations of the unbiased risk and its positive term.

    Both are convex, and the non-negative risk is their maximum.
    """

    def sum_loss_terms(rows: np.ndarray) -> np.ndarray:
        margin = rows @ weights
        neg_loss = np.logaddexp(0, margin)
        score = np.exp(margin - neg_loss)
        hessian = ((rows.T * (score * (1 - score))) @ rows).ravel()
        return np.hstack(
            [
                neg_loss.sum(),
                score @ rows,
                hessian,
                (neg_loss - margin).sum(),
                (score - 1) @ rows,
                hessian,
            ]
        )

    (corpus_neg_loss, _), (trusted_neg_loss, trusted_pos_loss) = _compute_means(
        features_df, sum_loss_terms
    )[0].reshape(2, 2, -1)
    positive_risk = prior * trusted_pos_loss + np.hstack(
        [weights @ ridge @ weights / 2, ridge @ weights, ridge.ravel()]
    )
    unbiased_risk = positive_risk + corpus_neg_loss - prior * trusted_neg_loss
    return [
        _Quadratic(
            x[0],
            x[1 : _NUM_WEIGHTS + 1],
            x[_NUM_WEIGHTS + 1 :].reshape(_NUM_WEIGHTS, _NUM_WEIGHTS),
        )
        for x in (unbiased_risk, positive_risk)
    ]


def _newton_step(first: _Quadratic, second: _Quadratic) -> tuple[np.ndarray, float]:
    """Return the step that minimizes the maximum of two quadratics, and the value at that step.

    Grid-searches their convex combinations for the one with the largest minimum.
    """

    def minimize_combination(alpha: float) -> tuple[np.ndarray, float]:
        value, gradient, hessian = (
            alpha * a + (1 - alpha) * b for a, b in zip(first, second)
        )
        step = -np.linalg.solve(hessian, gradient)
        return step, value + gradient @ step / 2

    return max(
        map(minimize_combination, np.linspace(0, 1, 501)), key=lambda result: result[1]
    )


def _compute_means(
    features_df: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means of a statistic over all rows and over trusted rows, along with both row counts.

    `sum_fn` takes a feature matrix with a trailing column of ones and returns the statistic summed over its rows.
    """

    def aggregate_batch(rows: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                np.append(sum_fn(subset), len(subset))
                for subset in (rows, rows[is_trusted])
            ]
        ).astype(float)

    zeros = aggregate_batch(np.empty((0, _NUM_WEIGHTS)), np.empty(0, bool))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = zeros.copy()
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            acc += aggregate_batch(
                np.c_[features, np.ones(len(batch))],
                batch["is_trusted"].to_numpy(zero_copy_only=False),
            )
        yield pa.record_batch([np.arange(len(acc)), acc], ["place", "value"])

    partial_sums = features_df.select("features", "is_trusted").mapInArrow(
        aggregate_partition, "place BIGINT, value DOUBLE"
    )
    sums_by_index = dict(partial_sums.groupBy("place").sum("value").collect())
    totals = np.array(
        [sums_by_index.get(index, 0.0) for index in range(len(zeros))]
    ).reshape(2, -1)
    return totals[:, :-1] / totals[:, -1:].clip(min=1), totals[:, -1]
