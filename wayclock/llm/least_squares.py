"""Non-negative least squares for a wide, sparse matrix with a few ones per column (Lawson and Hanson, 1974).

The active-set method is used because its solution has at most as many non-zeros as the matrix has rows. An
equally good dense solution would consist of tiny values that all round to zero.
"""

import numpy as np


def non_negative_least_squares(
    row_indices: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the ``x >= 0`` that minimises the sum of ``(weights * (A @ x - target)) ** 2``.

    ``A[i, j]`` is the number of times ``i`` appears in ``row_indices[j]``. Zero-weight rows do not affect the
    objective, so their indices can be used to pad columns with fewer entries.
    """
    squared_weights = weights.astype(float) ** 2
    transposed_indices = np.ascontiguousarray(row_indices.T)
    active, coefs = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-9 * (squared_weights * target).max(initial=0)
    for _ in range(10 * len(target)):
        fitted = np.bincount(
            row_indices[active].ravel(),
            np.repeat(coefs, len(transposed_indices)),
            len(target),
        )
        neg_gradient = (squared_weights * (target - fitted))[transposed_indices].sum(
            axis=0
        )
        if neg_gradient.max(initial=0) <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        coefs = np.append(coefs, 0.0)
        while (
            optimum := _solve_unconstrained(row_indices[active], target, weights)
        ).min(initial=1) <= 0:
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop its column.
            blocking = np.flatnonzero(optimum <= 0)
            step_sizes = coefs[blocking] / np.maximum(
                coefs[blocking] - optimum[blocking], np.finfo(float).tiny
            )
            leaving = blocking[step_sizes.argmin()]
            active = np.delete(active, leaving)
            coefs = np.delete(coefs + step_sizes.min() * (optimum - coefs), leaving)
        coefs = optimum
    return np.bincount(active, coefs, len(row_indices))


def _solve_unconstrained(
    row_indices: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    columns = np.zeros((len(row_indices), len(target)))
    np.add.at(
        columns,
        (np.arange(len(row_indices))[:, None], row_indices),
        weights[row_indices],
    )
    return np.linalg.solve(columns @ columns.T, columns @ (weights * target))
