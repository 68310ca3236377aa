"""Estimate the accuracy of heuristic labellers from their agreement alone, using expectation-maximisation.

A labeller votes 1 for good, -1 for junk, or 0 to abstain. Votes are conditionally independent given the true class,
and each is correct with its labeller's accuracy (Dawid and Skene, 1979; Ratner et al., 2016).
"""

from dataclasses import dataclass

import numpy as np

# Prior accuracy and its pseudo-count in documents. Smoothing stabilises the estimates for low-coverage labellers.
PRIOR_ACCURACY = 0.8
PRIOR_DOCUMENTS = 4.0

# Assume labellers are better than random, which prevents label switching between the two classes.
MIN_ACCURACY = 0.55

MAX_STEPS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents among those with a vote) and each labeller's accuracy when voting."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return 1 / (
            1 + np.exp(-_log_odds(self.good_share) - votes @ _log_odds(self.accuracies))
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, weighted by their document ``counts``."""
    counts = counts * votes.any(axis=1)
    model = LabelModel(0.5, np.full(votes.shape[1], PRIOR_ACCURACY))
    for _ in range(MAX_STEPS):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = (expected_correct + PRIOR_ACCURACY * PRIOR_DOCUMENTS) / (
            counts @ (votes != 0) + PRIOR_DOCUMENTS
        )
        good_share = (expected_good.sum() + PRIOR_DOCUMENTS / 2) / (
            counts.sum() + PRIOR_DOCUMENTS
        )
        previous = model
        model = LabelModel(float(good_share), np.maximum(accuracies, MIN_ACCURACY))
        if np.abs(model.accuracies - previous.accuracies).max() < TOLERANCE:
            break
    return model


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
