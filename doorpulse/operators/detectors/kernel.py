"""Gaussian (RBF) kernel sums, and an SMO solver for problems that fit in a single task."""

from collections.abc import Callable
from functools import lru_cache
from itertools import count

import numpy as np

from doorpulse.operators.spread.tasks import Columns, batch_slices

# Near-duplicate vectors slow convergence. After this many iterations the solver accepts the required tolerance.
_MAX_SMO_ITERATIONS = 200_000

_PAIRS_PER_TILE = 1 << 15
_SUPPORT_PER_TILE = 512
_MAX_CACHED_PAIRS = 1 << 24


def _augment_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.ones(len(vectors)), (vectors * vectors).sum(axis=1)]
    )


def _make_rbf_kernel(
    refs: np.ndarray, gamma: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing the kernel between ``_augment_vectors`` output and ``refs`` in one matrix product."""
    weights = np.vstack(
        [
            2 * gamma * refs.T,
            -gamma * (refs * refs).sum(axis=1),
            np.full(len(refs), -gamma),
        ]
    )
    weights = np.ascontiguousarray(weights)

    def kernel(augmented: np.ndarray) -> np.ndarray:
        exponents = augmented @ weights
        return np.exp(exponents, out=exponents)

    return kernel


def kernel_sums(
    vectors: np.ndarray, support: np.ndarray, alpha: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the ``alpha``-weighted kernel sum over the ``support`` vectors for each row of ``vectors``."""
    sums = np.zeros(len(vectors))
    tile_rows = _PAIRS_PER_TILE // min(len(support), _SUPPORT_PER_TILE)
    augmented = _augment_vectors(vectors)
    for batch in batch_slices(len(support), _SUPPORT_PER_TILE):
        kernel = _make_rbf_kernel(support[batch], gamma)
        sums += np.concatenate(
            [
                kernel(augmented[rows]) @ alpha[batch]
                for rows in batch_slices(len(vectors), tile_rows)
            ]
        )
    return sums


def optimise(
    rows: Columns, gamma: float, target_tol: float, required_tol: float
) -> Columns:
    """Optimise ``alpha`` by SMO, updating the pair of rows with the greatest gain (Fan, Chen and Lin, 2005).

    Each row has a ``vector``, a gradient (``pull``) and a weight ``alpha`` between 0 and its ``capacity``. The solver
    aims for a maximum KKT violation of ``target_tol``, and never returns while it exceeds ``required_tol``.
    """
    vectors = rows["vector"]
    upper_bound = rows["capacity"]
    alpha = rows["alpha"].copy()
    gradient = rows["pull"].copy()
    kernel = _make_rbf_kernel(vectors, gamma)
    augmented = _augment_vectors(vectors)
    kernel_row = lru_cache(maxsize=_MAX_CACHED_PAIRS // len(vectors))(
        lambda row: kernel(augmented[row : row + 1])[0]
    )
    up_penalty = np.where(alpha < upper_bound, 0, np.inf)
    down_penalty = np.where(alpha > 0, 0, np.inf)
    for iteration in count():
        up_idx = int((gradient + up_penalty).argmin())
        violation = np.maximum(
            gradient - down_penalty - (gradient[up_idx] + up_penalty[up_idx]), 0
        )
        if violation.max() <= (
            target_tol if iteration < _MAX_SMO_ITERATIONS else required_tol
        ):
            return rows | {"alpha": alpha, "pull": gradient}
        curvature = np.maximum(2 - 2 * kernel_row(up_idx), 1e-12)
        down_idx = int((violation * violation / curvature).argmax())
        step_size = min(
            violation[down_idx] / curvature[down_idx],
            upper_bound[up_idx] - alpha[up_idx],
            alpha[down_idx],
        )
        if not step_size > 0:
            raise FloatingPointError("not converged: no weight can be moved")
        gradient += step_size * (kernel_row(up_idx) - kernel_row(down_idx))
        for row, delta in ((up_idx, step_size), (down_idx, -step_size)):
            alpha[row] = min(alpha[row] + delta, upper_bound[row])
            up_penalty[row] = 0 if alpha[row] < upper_bound[row] else np.inf
            down_penalty[row] = 0 if alpha[row] > 0 else np.inf
