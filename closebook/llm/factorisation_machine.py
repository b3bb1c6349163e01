"""A second-order factorisation machine for sparse features (Rendle, "Factorization Machines", 2010)."""

from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with `height` rows and no duplicate entries."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per non-zero entry."""
        return np.bincount(self.rows, terms, self.height)


class FactorisationMachine(NamedTuple):
    """A binary classifier where features `i` and `j` have interaction weight `factors[:, i] @ factors[:, j]`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def projections(self, x: SparseRows) -> np.ndarray:
        """Return the dot product of each latent factor with each row."""
        return np.array(
            [x.row_sums(factor.take(x.columns) * x.values) for factor in self.factors]
        )

    def probabilities(self, x: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row.

        The sum of pairwise products is half the difference between the squared sum and the sum of squares, so
        the running time is linear in the number of non-zero entries.
        """
        linear = x.row_sums(self.weights.take(x.columns) * x.values)
        sum_of_squares = x.row_sums(
            np.square(self.factors).sum(axis=0).take(x.columns) * np.square(x.values)
        )
        logits = (
            self.bias
            + linear
            + (np.square(self.projections(x)).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2


def _compute_gradients(
    model: FactorisationMachine, x: SparseRows, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gradients of the mean log loss for the bias, and for the weights stacked on top of the factors."""
    errors = (model.probabilities(x) - labels) / x.height
    linear_grads = errors[x.rows] * x.values
    grads = [linear_grads] + [
        linear_grads * (projection[x.rows] - factor[x.columns] * x.values)
        for projection, factor in zip(model.projections(x), model.factors)
    ]
    return errors.sum(), np.array(
        [np.bincount(x.columns, grad, len(model.weights)) for grad in grads]
    )


def fit_factorisation_machine(
    x: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int,
    seed: int = 0,
    num_steps: int = 600,
    batch_size: int = 48,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-3,
) -> FactorisationMachine:
    """Fit a factorisation machine by minimising log loss with mini-batch AdaGrad.

    `x` must be sorted by row. If it has no rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    bias, params = 0.0, np.zeros((1 + rank, width))
    if not x.height:
        return FactorisationMachine(bias, params[0], params[1:])
    params[1:] = rng.normal(0, 0.01, (rank, width))
    # Initialise the accumulators above zero so that a word seen only once does not get a full-size update.
    bias_accumulator = 1e-3
    accumulators = np.full(params.shape, 1e-3)
    row_lengths = np.bincount(x.rows, minlength=x.height)
    row_offsets = lengths_to_offsets(row_lengths)
    for row_idx in np.resize(rng.permutation(x.height), (num_steps, batch_size)):
        entry_idx = concat_ranges(row_offsets[row_idx], row_lengths[row_idx])
        active_features, columns = np.unique(x.columns[entry_idx], return_inverse=True)
        batch = SparseRows(
            batch_size,
            offsets_to_parent_indices(lengths_to_offsets(row_lengths[row_idx])),
            columns,
            x.values[entry_idx],
        )
        active_params = params[:, active_features]
        bias_grad, grads = _compute_gradients(
            FactorisationMachine(bias, active_params[0], active_params[1:]),
            batch,
            labels[row_idx],
        )
        grads += l2_penalty * active_params
        bias_accumulator += bias_grad**2
        accumulators[:, active_features] += np.square(grads)
        bias -= learning_rate * bias_grad / np.sqrt(bias_accumulator)
        params[:, active_features] = active_params - learning_rate * grads / np.sqrt(
            accumulators[:, active_features]
        )
    return FactorisationMachine(float(bias), params[0], params[1:])
