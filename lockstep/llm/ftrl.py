"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and temperature scaling."""

from dataclasses import dataclass

import numpy as np

from lockstep.llm.arrays import offsets_of, row_indices, concat_ranges, row_sums


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stack(cls, parts: list["SparseRows"]) -> "SparseRows":
        """Stack the matrices vertically."""
        fields = zip(
            *((part.columns, part.values, np.diff(part.offsets)) for part in parts)
        )
        columns, values, lengths = map(np.concatenate, fields)
        return cls(columns, values, offsets_of(lengths))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.columns[indices], self.values[indices], offsets_of(lengths)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits of shape (rows, classes) from `weights` of shape (classes, columns)."""
        return np.column_stack(
            [
                row_sums(coefs.take(self.columns) * self.values, self.offsets)
                for coefs in weights
            ]
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates. `l1` and `l2` are the elastic net penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    n_epochs: int = 3
    batch_size: int = 16

    def fit(
        self, rows: SparseRows, labels: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit the model and return the columns with any non-zero weight and their (classes, columns) weights."""
        is_present = np.bincount(rows.columns) > 0
        rows = SparseRows(
            (np.cumsum(is_present, dtype=np.int32) - 1)[rows.columns],
            rows.values,
            rows.offsets,
        )
        linear, sq_grads = np.zeros((2, n_classes, is_present.sum()), np.float32)
        rng = np.random.default_rng(0)
        order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(self.n_epochs)]
        )
        for start in range(0, len(order), self.batch_size):
            batch_indices = order[start : start + self.batch_size]
            batch = rows.take(batch_indices)
            active_cols, local_cols = np.unique(batch.columns, return_inverse=True)
            batch_linear = linear.take(active_cols, axis=1)
            batch_sq_grads = sq_grads.take(active_cols, axis=1)
            weights = self._leader(batch_linear, batch_sq_grads)
            errors = softmax(
                SparseRows(local_cols, batch.values, batch.offsets).times(weights)
            )
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            entry_grads = (
                errors.T.take(row_indices(batch.offsets), axis=1) * batch.values
            )
            gradient = np.array(
                [np.bincount(local_cols, class_grads) for class_grads in entry_grads],
                np.float32,
            )
            sq_grads[:, active_cols] = new_sq_grads = (
                batch_sq_grads + gradient * gradient
            )
            linear[:, active_cols] = (
                batch_linear
                + gradient
                - (np.sqrt(new_sq_grads) - np.sqrt(batch_sq_grads))
                / self.alpha
                * weights
            )
        weights = self._leader(linear, sq_grads)
        is_nonzero = weights.any(axis=0)
        return np.flatnonzero(is_present)[is_nonzero], np.ascontiguousarray(
            weights[:, is_nonzero]
        )

    def _leader(self, linear: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        """Solve for the weights that minimise the cumulative linearised loss plus regularisation."""
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            (self.beta + np.sqrt(sq_grads)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for held-out `labels` (Guo et al., 2017), or 1 if there are none.

    Label smoothing with the weight of one example prevents overconfidence when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_rows + 1 / n_classes) / (n_rows + 1)
    temperatures = np.geomspace(0.01, 100, 200)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
