"""Calibration of sentence-level margins into a document-level score, based on Platt scaling (Platt, 1999).

The maximum margin of a clean text grows with its sentence count, and real abuse usually spans several sentences.
A logistic model therefore combines a text's top-k margins with its sentence count, regularized toward a baseline
that uses only the maximum margin. A single sentence above the toxic margin is enough to flag a text, so padding
it with clean sentences cannot evade detection.
"""

from dataclasses import dataclass

import numpy as np

TOP_K_SENTENCES = 3
# Without calibration, a text scores 0.05 if its top sentence is at the clean margin and 0.95 at the toxic margin.
STEEPNESS = 3.0

_CLEAN_MARGIN, _TOXIC_MARGIN = -1.0, 1.0
_UNCALIBRATED_WEIGHTS = (STEEPNESS, *[0.0] * (TOP_K_SENTENCES + 1))
_MAX_ITERATIONS = 2000


def build_calibration_features(
    margins: np.ndarray, text_indices: np.ndarray, num_texts: int, no_sentence: float
) -> np.ndarray:
    """Return one feature row per text: its top-k margins in descending order and ``log1p`` of its sentence count.

    ``text_indices`` maps each sentence to its text and must be sorted ascending. Margins after the first are
    measured relative to the clean margin and clipped at zero.
    """
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    is_top_k = ranks < TOP_K_SENTENCES
    top_margins = np.full((num_texts, TOP_K_SENTENCES), _CLEAN_MARGIN)
    top_margins[:, 0] = no_sentence
    top_margins[text_indices[is_top_k], ranks[is_top_k]] = margins[
        np.lexsort((-margins, text_indices))
    ][is_top_k]
    excess_margins = np.maximum(top_margins[:, 1:] - _CLEAN_MARGIN, 0)
    return np.column_stack(
        [
            top_margins[:, 0],
            excess_margins,
            np.log1p(np.bincount(text_indices, minlength=num_texts)),
        ]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    """A logistic model with one weight per column of ``build_calibration_features``, plus an intercept.

    The length feature is clipped to ``lengths``, the range seen in training.
    """

    weights: tuple[float, ...] = _UNCALIBRATED_WEIGHTS
    lengths: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, features: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        """Fit MAP weights under a unit normal prior centered on the uncalibrated weights. Requires at least one text.

        Class weights are balanced, so toxic and clean texts contribute equally regardless of their counts.
        Every step uses a fixed upper bound on the Hessian, which prevents overshooting (Boehning and Lindsay, 1988).
        """
        design_matrix = np.column_stack([features, np.ones(len(features))])
        weights = np.array(_UNCALIBRATED_WEIGHTS)
        weighted_matrix = (
            design_matrix
            / (2 * np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean()))[:, None]
        )
        inv_hessian_bound = np.linalg.inv(
            weighted_matrix.T @ design_matrix / 4 + np.eye(len(weights))
        )
        for _ in range(_MAX_ITERATIONS):
            step = inv_hessian_bound @ (
                (is_toxic - _logistic(design_matrix @ weights)) @ weighted_matrix
                - (weights - _UNCALIBRATED_WEIGHTS)
            )
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(
            tuple(weights.tolist()),
            (float(features[:, -1].min()), float(features[:, -1].max())),
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each row. Columns are summed one at a time so results do not depend on a row's position in the batch."""
        columns = (*features.T[:-1], np.clip(features[:, -1], *self.lengths), 1)
        logits = sum(
            weight * column
            for weight, column in zip(self.weights, columns, strict=True)
        )
        return _logistic(
            np.maximum(logits, STEEPNESS * (features[:, 0] - _TOXIC_MARGIN))
        )
