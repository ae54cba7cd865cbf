"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from assayline.llm.arrays import offsets
from assayline.llm.optimizer import Adam


@dataclass(frozen=True)
class BinaryChainCRF:
    """CRF with emission score ``features @ weights`` for label 1 and transition score ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each of the concatenated sequences. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        bounds = offsets(lengths[lengths > 0]).tolist()
        labels = [False] * len(emissions)
        for start, end in zip(bounds, bounds[1:], strict=False):
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + emission,
                )
            labels[end - 1] = best_1 >= best_0
            for pos in range(end - 1, start, -1):
                labels[pos - 1] = backpointers.pop()[labels[pos]]
        return np.array(labels, bool)

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each item's probability of label 1 and the expected transition counts."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        starts = offsets(lengths)[:-1]
        indices_by_step = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        expected_counts = np.zeros((2, 2))
        for idx in indices_by_step:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + self.transitions, axis=1
            )
        for idx in reversed(indices_by_step):
            scores = self.transitions + (emissions[idx] + backward[idx])[:, None, :]
            backward[idx - 1] = np.logaddexp.reduce(scores, axis=2)
            expected_counts += (
                _softmax((forward[idx - 1, :, None] + scores).reshape(-1, 4))
                .sum(axis=0)
                .reshape(2, 2)
            )
        return _softmax(forward + backward)[:, 1], expected_counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_steps: int = 60,
    l2_penalty: float = 1.0,
) -> BinaryChainCRF:
    """Fit a CRF to concatenated sequences by L2-penalised maximum likelihood. Empty input gives all-zero scores."""
    parameters = np.zeros(features.shape[1] + 4)
    model = BinaryChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets(lengths))
    observed_counts = np.bincount(
        2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
    )
    optimizer = Adam(parameters, rate=0.15)
    for _ in range(n_steps if len(labels) else 0):
        probs, expected_counts = model.marginals(features, lengths)
        gradient = np.concatenate(
            [(probs - labels) @ features, expected_counts.ravel() - observed_counts]
        )
        optimizer.descend(gradient + l2_penalty * parameters)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
