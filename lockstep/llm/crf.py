"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels, 0 and 1.

With binary labels, each forward-backward message is a scalar: the log odds of label 1.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lockstep.llm.arrays import order_rows_by_length


@dataclass(frozen=True)
class Posterior:
    """Per-item marginal probabilities of label 1, expected transition counts, and the summed log partition function."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Run forward-backward inference on a batch of sequences.

    `emissions` is a ragged array of each item's emission score for label 1, and transitions[a, b] is the
    transition score from label a to label b.
    """
    starts, n_active = order_rows_by_length(offsets)
    forward = emissions.astype(np.float64)
    backward = np.zeros(len(emissions))
    for position in range(1, len(n_active)):
        indices = starts[: n_active[position]] + position
        forward[indices] += _message(forward[indices - 1], transitions)
    for position in range(len(n_active) - 1, 0, -1):
        indices = starts[: n_active[position]] + position
        backward[indices - 1] = _message(
            emissions[indices] + backward[indices], transitions.T
        )

    non_initial = _non_initial_indices(offsets)
    labels = np.arange(2)[:, None]
    prev_log_odds = forward[non_initial - 1]
    next_log_odds = emissions[non_initial] + backward[non_initial]
    pair_scores = (
        transitions[:, :, None]
        + (labels * prev_log_odds)[:, None]
        + (labels * next_log_odds)[None, :]
    )
    pair_weights = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    log_partition = np.logaddexp(
        transitions[0, 0], prev_log_odds + transitions[1, 0]
    ).sum()
    return Posterior(
        marginals=0.5 + 0.5 * np.tanh((forward + backward) / 2),
        transition_counts=(pair_weights / pair_weights.sum(axis=(0, 1))).sum(axis=2),
        log_partition=log_partition + np.logaddexp(0, forward[last_indices]).sum(),
    )


def negative_log_likelihood(
    emissions: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for the true `labels` and its gradients with respect to the emission and transition scores."""
    posterior = forward_backward(emissions, offsets, transitions)
    non_initial = _non_initial_indices(offsets)
    observed_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    ).reshape(2, 2)
    loss = (
        posterior.log_partition
        - (emissions * labels).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        posterior.marginals - labels,
        posterior.transition_counts - observed_counts,
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from zero. `objective` returns its value and gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(max_steps):
        step = -_inverse_hessian_product(gradient, history)
        if -(gradient @ step) <= 1e-7 * (1 + abs(value)):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    score_0, score_1 = np.logaddexp(
        transitions[0][:, None], log_odds + transitions[1][:, None]
    )
    return score_1 - score_0


def _non_initial_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first of each sequence."""
    return np.delete(np.arange(offsets[-1] + 1), offsets)


def _inverse_hessian_product(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - (grad_delta @ direction) / (step @ grad_delta))
    return direction
