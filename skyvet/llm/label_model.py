"""Generative label model that infers a latent binary label from the votes of noisy labelling functions (LFs).

Given the label, each LF depends on at most one other. The dependencies form the tree that maximizes conditional
mutual information (Chow and Liu, 1968), which avoids double-counting correlated LFs. The tree and its probability
tables are estimated by expectation-maximization from vote pattern counts. Ground-truth labels anchor the estimate
but are optional.
"""

from dataclasses import dataclass

import numpy as np

from skyvet.llm.linear import log_softmax

_MAX_ITERATIONS = 50
# Prior probability that an LF fires given label 0 and given label 1, with a pseudocount of one document.
_PRIOR_RATE = np.array([0.02, 0.3])


def _pairwise_vote_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate P(vote i, vote j | label), indexed by [label, LF i, vote i, LF j, vote j]."""
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    joint_probs = []
    for weight, rate in zip(weights, _PRIOR_RATE):
        prior = np.tile([1 - rate, rate], n_lfs)
        joint_probs.append(
            ((one_hot.T * weight) @ one_hot + np.outer(prior, prior))
            / (weight.sum() + 1)
        )
    return np.reshape(joint_probs, (2, n_lfs, 2, n_lfs, 2))


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree rooted at LF 0, using Prim's algorithm."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Class priors and the class-conditional joint distribution of each pair of LFs."""

    prior: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to ``votes`` (one pattern per row) with their ``counts`` and ``labels`` (NaN if unlabelled)."""
        is_labelled = ~np.isnan(labels)

        def m_step(soft_labels: np.ndarray, sample_weight: np.ndarray) -> "LabelModel":
            positive_prob = np.where(is_labelled, labels, soft_labels)
            weights = sample_weight * np.stack([1 - positive_prob, positive_prob])
            return cls(
                (weights.sum(axis=1) + 1) / (sample_weight.sum() + 2),
                _pairwise_vote_probabilities(votes, weights),
            )

        # Without labelled examples of both classes, the model is not identifiable: LFs that agree could all be wrong.
        # In that case, average the posterior with a heuristic that assumes more votes mean label 1.
        has_both_classes = len(np.unique(labels[is_labelled])) > 1
        heuristic_prob = 1 - 0.4 ** votes.sum(axis=1)
        model = m_step(
            heuristic_prob, counts * is_labelled if has_both_classes else counts
        )
        for _ in range(_MAX_ITERATIONS):
            posterior = model.posterior(votes)
            model = m_step(
                posterior if has_both_classes else (posterior + heuristic_prob) / 2,
                counts,
            )
        return model

    @property
    def rates(self) -> np.ndarray:
        """P(vote | label), indexed by [label, LF, vote]."""
        return self.pairs[:, :, :, 0].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each LF: the probability of label 1 given that it fires."""
        fire_probs = self.prior[:, None] * self.rates[:, :, 1]
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LF votes, controlling for the label."""
        rate = self.rates[:, :, 1]
        covariance = np.tensordot(
            self.prior, self.pairs[:, :, 1, :, 1] - rate[:, :, None] * rate[:, None], 1
        )
        stddev = np.sqrt(self.prior @ (rate * (1 - rate)))
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates, lf_votes = self.rates, votes.astype(int).T
        pmi = np.log(self.pairs / (rates[:, :, :, None, None] * rates[:, None, None]))
        parents = _maximum_spanning_tree(
            np.einsum("y,yiajb->ij", self.prior, self.pairs * pmi)
        )
        log_joint = np.log(self.prior)[:, None] + np.log(rates[:, 0, lf_votes[0]])
        for lf, parent in enumerate(parents[1:], 1):
            log_joint += (
                np.log(rates[:, lf, lf_votes[lf]])
                + pmi[:, lf, lf_votes[lf], parent, lf_votes[parent]]
            )
        return np.exp(log_softmax(log_joint)[1])
