"""Estimate labeler reliabilities, soft labels and classifier weights from vote counts, without ground truth."""

import numpy as np

from cutline.llm.additive_model import sigmoid

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 50
# Assume every labeler is better than random; otherwise flipping all labels would fit the data equally well.
RELIABILITY_RANGE = (0.7, 0.99)
# Soft label for candidates on which all labelers abstain.
NO_VOTE_PRIOR = 0.1
EM_ITERATIONS = 200
NEWTON_ITERATIONS = 100
L2_PENALTY = 1.0


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one row per pattern of 1, 0 and -1, and ``counts`` holds each pattern's frequency. A single vote
    carries no information about reliability, so only patterns with at least two votes are used.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_ITERATIONS):
        pii_probs = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = weights @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimates = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            weights @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = np.clip(estimates, *RELIABILITY_RANGE)
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that a candidate is PII for each vote pattern."""
    return np.where(
        votes.any(axis=1), sigmoid(votes @ logit(reliabilities)), NO_VOTE_PRIOR
    )


def fit_span_weights(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression of the soft labels on an intercept, positive votes, negative votes and ``features``.

    Weights are regularised towards those that reproduce the label model, so it dominates where data is scarce.
    """
    inputs = np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, features])
    log_odds = logit(reliabilities)
    intercept = logit(NO_VOTE_PRIOR)
    weights = prior_weights = np.concatenate(
        [[intercept], log_odds - intercept, -log_odds, np.zeros(features.shape[1])]
    )
    targets = compute_soft_labels(votes, reliabilities)
    # With the Hessian fixed at its upper bound, every Newton step lowers the loss (Böhning and Lindsay, 1988).
    inverse_hessian = np.linalg.inv(
        (inputs.T * counts / 4) @ inputs + L2_PENALTY * np.eye(len(prior_weights))
    )
    for _ in range(NEWTON_ITERATIONS):
        gradient = inputs.T @ (
            counts * (targets - sigmoid(inputs @ weights))
        ) - L2_PENALTY * (weights - prior_weights)
        weights = weights + inverse_hessian @ gradient
    return weights
