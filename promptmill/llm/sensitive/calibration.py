"""Calibrate model scores into probabilities and select decision thresholds for a target recall."""

from dataclasses import dataclass

import numpy as np

from promptmill.llm.fitting import sigmoid

_NEUTRAL_PROBABILITY = 0.5


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        kinds: np.ndarray,
        target_recall: float,
    ) -> "Calibration":
        """Fit the calibration on candidates held out from model training.

        Each kind's threshold starts at 0.5 and is lowered as needed to reach ``target_recall`` for that kind.
        """
        slope, intercept = _fit_platt_scaling(scores, labels)
        thresholds = {}
        for kind in np.unique(kinds[labels]).tolist():
            positive_probs = sigmoid(
                slope * scores[labels & (kinds == kind)] + intercept
            )
            thresholds[kind] = min(
                float(np.quantile(positive_probs, 1 - target_recall, method="lower")),
                _NEUTRAL_PROBABILITY,
            )
        return cls(slope, intercept, thresholds)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def accepts(self, kind: str, probability: float) -> bool:
        return probability >= self.thresholds.get(kind, _NEUTRAL_PROBABILITY)


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression by Newton's method. Label smoothing keeps it finite on separable classes."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(60):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, (probabilities - targets) @ inputs
        )
    return coefficients.tolist()
