"""Generative label model for weak supervision (Ratner et al., 2016), fitted to vote pattern counts.

Given the latent class, each labelling function (LF) fires with its own probability, which may
depend on one other LF. The dependencies form Chow-Liu trees (Chow and Liu, 1968) that capture the
strongest correlations, so redundant LFs are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 300
# Weaker correlations are attributed to the latent class, which would otherwise be unidentifiable.
_MIN_CORRELATION = 0.25
# Prior LF firing rate for each class, weighted as one pseudo-observation.
_PRIOR_RATES = np.array([0.01, 0.3])


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[y, j, v]`` is the probability that LF ``j`` fires given class ``y`` and parent vote
    ``v``. ``accuracies`` holds each LF's estimated precision, and ``correlations`` holds the
    correlations between LFs conditional on the class.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of binary ``votes``."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        neg_likelihood, pos_likelihood = np.where(votes, rates, 1 - rates).prod(axis=2)
        return (
            self.prior
            * pos_likelihood
            / (self.prior * pos_likelihood + (1 - self.prior) * neg_likelihood)
        )


def fit_label_model(
    votes: np.ndarray, pattern_counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximisation on ``votes``, weighted by ``pattern_counts``.

    Non-NaN ``labels`` are treated as ground truth. Unlabelled patterns are initialised from a vote
    count that downweights correlated LFs, so those that fire together share one vote.
    """
    vote_weights = 1 / np.maximum(
        (_correlations(votes, pattern_counts[None]) ** 2).sum(axis=1), 1
    )
    posteriors = np.minimum((votes @ vote_weights / 2) ** 2, 1)
    for _ in range(_ITERATIONS):
        model = _maximisation_step(
            votes, pattern_counts, np.where(np.isnan(labels), posteriors, labels)
        )
        posteriors = model.posterior(votes)
    return model


def _maximisation_step(
    votes: np.ndarray, pattern_counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    counts_by_class = np.stack([1 - posteriors, posteriors]) * pattern_counts
    correlations = _correlations(votes, counts_by_class)
    parents = _maximum_spanning_tree(np.abs(correlations))

    parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
    firing_counts = np.einsum("yp,pj,pjv->yjv", counts_by_class, votes, parent_one_hot)
    rates = (firing_counts + _PRIOR_RATES[:, None, None]) / (
        np.einsum("yp,pjv->yjv", counts_by_class, parent_one_hot) + 1
    )
    prior = (counts_by_class[1].sum() + 0.1) / (pattern_counts.sum() + 1)
    precisions = (counts_by_class[1] @ votes + 0.5) / (pattern_counts @ votes + 1)
    return LabelModel(prior, parents, rates, precisions, correlations)


def _correlations(votes: np.ndarray, counts_by_class: np.ndarray) -> np.ndarray:
    """Compute pooled within-class LF correlations from per-class pattern counts."""
    means = (
        counts_by_class
        @ votes
        / np.maximum(counts_by_class.sum(axis=1, keepdims=True), 1e-9)
    )
    covariances = sum(
        (votes - mean).T @ ((votes - mean) * weights[:, None])
        for mean, weights in zip(means, counts_by_class)
    )
    std_devs = np.sqrt(np.diag(covariances) + 1)
    return covariances / np.outer(std_devs, std_devs)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent (-1 for roots) in a maximum spanning tree, pruning weak edges."""
    parents = np.full(len(edge_weights), -1)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, edge_weights, -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = (
            parent if edge_weights[parent, child] >= _MIN_CORRELATION else -1
        )
        visited[child] = True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents]).astype(np.intp)
