"""A generative binary label model for noisy, correlated voters (labelling functions).

Given the latent class, each voter depends on at most one other. The dependency tree maximises
conditional mutual information (Chow and Liu, 1968), so correlated voters are not double-counted.
The model is fitted to vote pattern counts with expectation maximisation.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 30
_SMOOTHING = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A label model where `joint[y, i, j, a, b]` is P(voter i = a, voter j = b | class y)."""

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to rows of 0/1 `votes` seen `counts` times, with a label of 0, 1 or NaN (unknown).

        Labelled rows keep their class, and the total weight of unlabelled rows is capped at that of
        labelled rows. This anchors the latent class to the labels regardless of corpus size.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labelled.any() and not is_labelled.all():
            weights[~is_labelled] *= min(
                1, weights[is_labelled].sum() / weights[~is_labelled].sum()
            )
        posterior = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_ROUNDS):
            posterior = np.where(is_labelled, labels, posterior)
            model = cls._estimate(votes, weights * np.stack([1 - posterior, posterior]))
            posterior = model.posterior(votes)
        return model

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        one_hot = np.stack([1 - votes, votes], axis=-1).astype(float)
        rates = np.einsum("yn,nia->yia", weights, one_hot) + _SMOOTHING
        rates /= rates.sum(axis=2, keepdims=True)
        # Smooth towards independence for voter pairs with few joint observations.
        joint = np.einsum("yia,yjb->yijab", rates, rates)
        joint += np.einsum(
            "yn,nia,njb->yijab", weights, one_hot, one_hot, optimize=True
        )
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        prior = (weights.sum(axis=1) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij", prior, joint * np.log(joint / marginal_product)
        )
        return cls(prior, joint, _maximum_spanning_tree(mutual_info))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for voter, parent in enumerate(self.parents):
            pair_joint = self.joint[:, voter, parent]
            if parent == voter:
                likelihood = pair_joint.sum(axis=2)[:, votes[:, voter]]
            else:
                conditional = pair_joint / pair_joint.sum(axis=1, keepdims=True)
                likelihood = conditional[:, votes[:, voter], votes[:, parent]]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)

    def firing_rates(self) -> np.ndarray:
        """Return each voter's false positive rate (row 0) and recall (row 1)."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision."""
        positive_vote_probs = self.prior[:, None] * self.firing_rates()
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, conditional on the class."""
        rates = self.firing_rates()
        covariance = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        std = np.sqrt(self.prior @ (rates * (1 - rates)))
        return np.einsum("y,yij->ij", self.prior, covariance) / np.outer(std, std)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        frontier_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], visited[child] = parent, True
    return parents
