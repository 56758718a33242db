"""Calibration of classifier margins into probabilities, with per-language thresholds."""

from dataclasses import dataclass

import numpy as np

# Prior precisions for the slope, the global offset and the per-language offsets.
_SLOPE_PRECISION = 2.0
_OFFSET_PRECISION = 0.1
_LANGUAGE_PRECISION = 2.0
_MIN_SLOPE = 0.05

# Number of Newton iterations, and the step sizes tried in each line search.
_MAX_ITERATIONS = 40
_STEP_SIZES = 0.5 ** np.arange(16)


@dataclass(frozen=True)
class Calibration:
    """Per-language and default margin thresholds at which the probability of toxicity is 0.5."""

    thresholds: dict[str, float]
    default_threshold: float
    slope: float

    @classmethod
    def fit(
        cls,
        margins: np.ndarray,
        languages: np.ndarray,
        is_toxic: np.ndarray,
        weights: np.ndarray,
    ) -> "Calibration":
        """Fit Platt scaling with per-language offsets, which a prior shrinks for rare languages.

        `weights` gives the number of documents that each entry represents.
        """
        if len(set(is_toxic)) < 2:
            return cls({}, 0.0, 1.0)
        unique_langs, lang_indices = np.unique(languages, return_inverse=True)
        features = np.column_stack(
            [margins, np.ones(len(margins)), np.eye(len(unique_langs))[lang_indices]]
        )
        precision = np.array(
            [_SLOPE_PRECISION, _OFFSET_PRECISION]
            + [_LANGUAGE_PRECISION] * len(unique_langs)
        )
        coefficients = _fit_logistic_regression(
            features, is_toxic, weights, np.eye(len(precision))[0], precision
        )
        slope = max(coefficients[0], _MIN_SLOPE)
        offset = coefficients[1]
        return cls(
            dict(zip(unique_langs, -(offset + coefficients[2:]) / slope)),
            -offset / slope,
            slope,
        )

    def scores(self, margins: np.ndarray, languages: np.ndarray) -> np.ndarray:
        thresholds = [
            self.thresholds.get(lang, self.default_threshold) for lang in languages
        ]
        return _sigmoid(self.slope * (margins - thresholds))


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior_mean: np.ndarray,
    precision: np.ndarray,
) -> np.ndarray:
    """Return the MAP coefficients under a Gaussian prior, even for perfectly separable classes."""

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + precision @ (candidate - prior_mean) ** 2 / 2

    coefficients = prior_mean
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ coefficients)
        gradient = (weights * (probs - labels)) @ features + precision * (
            coefficients - prior_mean
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            precision
        )
        steps = np.outer(_STEP_SIZES, np.linalg.solve(hessian, gradient))
        coefficients = min(coefficients - steps, key=loss)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
