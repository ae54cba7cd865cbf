"""Estimate labeller reliability from agreement between labellers alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from assayline.llm.optimizer import sigmoid

JUNK, ABSTAIN, GOOD = 0, 1, 2

# Prior pseudo-counts for votes on junk and good documents. They assume that labellers are better than chance, which
# prevents label switching.
_PRIOR_VOTES = np.array([[2.0, 2.0, 0.5], [0.5, 2.0, 2.0]])


@dataclass(frozen=True)
class LabelModel:
    """Model of conditionally independent labellers. ``chances[labeller, is_good, vote]`` is P(vote | class)."""

    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        log_likelihood_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + log_likelihood_ratios.sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([[1 - self.good_share], [self.good_share]])
        return (joint[:, 0, JUNK] + joint[:, 1, GOOD]) / joint[:, :, [JUNK, GOOD]].sum(
            axis=(1, 2)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their counts.

    P(good) is initialised to 1 for patterns with no junk votes, 0.5 for one, and 0 for two or more.
    """
    one_hot_votes = np.eye(3)[votes]
    p_good = 1 - np.minimum((votes == JUNK).sum(axis=1), 2) / 2
    for _ in range(max_iter):
        weights = np.array([1 - p_good, p_good]) * counts
        vote_counts = np.einsum("cr,rlv->lcv", weights, one_hot_votes) + _PRIOR_VOTES
        model = LabelModel(
            (weights[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
            break
    return model
