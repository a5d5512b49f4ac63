"""Linear positive-unlabelled (PU) classifier using the non-negative risk estimator of Kiryo et al. (2017).

The unlabelled examples are a mixture with a known positive class prior. The risk on true negatives can therefore be
estimated as the unlabelled loss minus the prior-weighted positive loss, with both sets labelled as negative.
Overfitting drives this estimate below zero, which is impossible for a true loss, so training then reverses its gradient.
"""

from typing import NamedTuple, Protocol

import numpy as np

from matinee.llm.additive_model import sigmoid


class UnlabelledData(Protocol):
    """Storage-independent interface to the unlabelled training examples."""

    count: int

    def as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient, treating every example as negative."""


class SparseExamples(NamedTuple):
    """Sparse binary feature matrix in coordinate (COO) format: the row and feature index of each non-zero entry."""

    rows: np.ndarray
    features: np.ndarray
    count: int
    copies: np.ndarray | None = None
    """Number of examples each row represents (its sample weight). Defaults to one."""

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Return the logit of each row. The last weight is the intercept."""
        return np.bincount(self.rows, weights[self.features], self.count) + weights[-1]

    def mean_gradient(self, logit_grads: np.ndarray, width: int) -> np.ndarray:
        """Return the gradient of the mean loss, given each row's loss derivative with respect to its logit."""
        logit_grads = (
            logit_grads
            if self.copies is None
            else logit_grads * self.copies / self.copies.mean()
        )
        return (
            np.append(
                np.bincount(self.features, logit_grads[self.rows], width),
                logit_grads.sum(),
            )
            / self.count
        )

    def as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """See ``UnlabelledData.as_negatives``."""
        logits = self.log_odds(weights)
        loss = np.average(np.logaddexp(0, logits), weights=self.copies)
        return loss, self.mean_gradient(sigmoid(logits), len(weights) - 1)


def negative_risk(
    positive_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> float:
    """Estimate the logistic loss on true negatives from the logits of positive and unlabelled examples."""
    return _subtract_positive_loss(
        np.logaddexp(0, unlabelled_logits).mean(), positive_logits, prior
    )


def _subtract_positive_loss(
    unlabelled_loss: float, positive_logits: np.ndarray, prior: float
) -> float:
    return unlabelled_loss - prior * np.logaddexp(0, positive_logits).mean()


def fit_non_negative(
    positives: SparseExamples,
    unlabelled: UnlabelledData,
    width: int,
    prior: float,
    steps: int = 200,
    learning_rate: float = 0.1,
    lasso: float = 0.3,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit the classifier with Adam and return ``width`` feature weights followed by the intercept.

    ``prior`` is the fraction of positives in the unlabelled data. Feature weights are constrained to be non-negative,
    and a row with no active features has a probability of at most the prior. Penalties are in units of one positive
    example's loss. The lasso drops features that only correlate with stronger ones, as in duplicated documents.
    """
    prior_logit = np.log(prior / (1 - prior))
    weights = np.append(np.zeros(width), prior_logit)
    if not positives.count or not unlabelled.count:
        return weights
    first_moment = np.zeros(width + 1)
    second_moment = np.zeros(width + 1)
    for step in range(1, steps + 1):
        pos_logits = positives.log_odds(weights)
        unlabelled_loss, unlabelled_grad = unlabelled.as_negatives(weights)
        pos_grad = prior * positives.mean_gradient(sigmoid(pos_logits) - 1, width)
        pos_as_neg_grad = prior * positives.mean_gradient(sigmoid(pos_logits), width)
        neg_grad = unlabelled_grad - pos_as_neg_grad
        gradient = pos_grad + (
            neg_grad
            if _subtract_positive_loss(unlabelled_loss, pos_logits, prior) >= 0
            else -neg_grad
        )
        gradient[:-1] += (lasso + ridge * weights[:-1]) * prior / positives.count
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights = np.append(np.maximum(weights[:-1], 0), min(weights[-1], prior_logit))
    return weights
