"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

The score of a label sequence is the sum of the ``potentials`` at positions labelled 1, plus
``coupling`` for each adjacent pair with equal labels. With two labels this is as expressive as a
full transition matrix, provided that features mark the ends of each chain. Messages are log-odds,
so long chains cannot underflow.
"""

from typing import NamedTuple

import numpy as np

from spanlab.training.lbfgs import Lbfgs

PRIOR_PRECISION = 1.0
# Fitting stops when the relative improvement over SETTLING_STEPS accepted steps is within TOLERANCE.
SETTLING_STEPS, TOLERANCE = 5, 1e-4


class ChainCrf(NamedTuple):
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 per position. Chain ``c`` starts at ``offsets[c]``."""
        potentials = features @ self.weights
        forward, backward = forward_backward(potentials, self.coupling, offsets)
        return _sigmoid(forward + backward - potentials)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then coupling)."""
        potentials = features @ self.weights
        forward, backward = forward_backward(potentials, self.coupling, offsets)
        is_last = np.zeros(len(labels), bool)
        is_last[offsets[1:][np.diff(offsets) > 0] - 1] = True
        pair_starts = np.flatnonzero(~is_last)
        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        agree_logits = (
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        n_agreeing = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
        log_partition = np.logaddexp(forward, np.where(is_last, 0, self.coupling)).sum()
        residuals = _sigmoid(forward + backward - potentials) - labels
        return (
            log_partition - potentials @ labels - self.coupling * n_agreeing,
            np.append(residuals @ features, _sigmoid(agree_logits).sum() - n_agreeing),
        )


def forward_backward(
    potentials: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log-odds of label 1 at each position.

    They condition on the chain's prefix and suffix respectively, both including that position.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    first_idx = offsets[:-1][longest_first]
    last_idx = offsets[1:][longest_first] - 1
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, lengths.max(initial=0)):
        fwd_idx = first_idx[: n_active[step]] + step
        bwd_idx = last_idx[: n_active[step]] - step
        forward[fwd_idx] += compute_message(forward[fwd_idx - 1])
        backward[bwd_idx] += compute_message(backward[bwd_idx + 1])
    return forward, backward


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> ChainCrf:
    """Fit the CRF by MAP estimation with a Gaussian prior. Empty input gives all-zero weights."""
    solver = Lbfgs(
        np.zeros(features.shape[1] + 1), lambda gradient: gradient / (len(labels) + 1)
    )
    objective_history = [np.inf] * SETTLING_STEPS
    while True:
        params = solver.trial
        model = ChainCrf(params[:-1], params[-1])
        loss, gradient = model.loss(features, labels, offsets)
        objective = loss + PRIOR_PRECISION * (params @ params) / 2
        if solver.advance(objective, gradient + PRIOR_PRECISION * params):
            if objective_history[-SETTLING_STEPS] - objective <= TOLERANCE * objective:
                return model
            objective_history.append(objective)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
