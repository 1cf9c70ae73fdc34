"""Plan sequence packing from a length histogram using column generation (Gilmore and Gomory, 1961).

The histogram has at most one entry per possible length, so planning cost is independent of corpus size.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The linear program has one row per length class. Rounding up to a class wastes 1/1024 of a sequence per piece.
LENGTH_CLASSES = 512

_OPTIMALITY_GAP = 5e-4
_COLUMNS_PER_PRICING = 12
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A packing pattern: the piece count per length, and the number of sequences that use the pattern."""

    pieces: dict[int, int]
    sequences: int


def find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int, n_patterns: int
) -> list[np.ndarray]:
    """Solve the pricing subproblem, an unbounded knapsack.

    For each of the ``n_patterns`` best widths, return the highest-value pattern that contains it, best first.
    """
    # Widths are sorted ascending. One priced no higher than a narrower width is dominated and never needed as filler.
    undominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:-1]))
    )
    best_value = np.zeros(capacity + 1)
    for width, price in zip(widths[undominated].tolist(), prices[undominated].tolist()):
        while width <= capacity:
            np.maximum(
                best_value[width:], best_value[:-width] + price, out=best_value[width:]
            )
            width, price = 2 * width, 2 * price
    patterns = []
    for item in np.argsort(-(prices + best_value[capacity - widths]), kind="stable")[
        :n_patterns
    ]:
        pattern = np.zeros(len(widths))
        free_space = capacity
        while True:
            pattern[item] += 1
            free_space -= widths[item]
            if best_value[free_space] <= 0:
                break
            feasible = undominated[widths[undominated] <= free_space][::-1]
            item = feasible[
                (prices[feasible] + best_value[free_space - widths[feasible]]).argmax()
            ]
        patterns.append(pattern)
    return patterns


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional counts that meet ``demand`` with the fewest sequences.

    Solves the LP relaxation with the revised simplex method, starting from a first-fit basis. The dual values price
    the widths, and the knapsack generates columns with negative reduced cost until the optimality gap is small enough.
    """
    basis = _first_fit_basis(widths, demand, capacity)
    basis_inv = np.linalg.inv(basis.T)
    # Perturb the solution to break ties, which could make the pivots cycle.
    solution = (
        basis_inv @ demand
        + np.random.default_rng(0).uniform(1, 2, len(widths)) * 1e-7 * demand.mean()
    )
    lower_bound = widths @ demand / capacity
    while True:
        prices = basis_inv.sum(axis=0)
        columns = find_best_patterns(widths, prices, capacity, _COLUMNS_PER_PRICING)
        lower_bound = max(lower_bound, prices @ demand / (prices @ columns[0]))
        if prices @ demand <= lower_bound * (1 + _OPTIMALITY_GAP):
            return basis.astype(np.int64), np.maximum(basis_inv @ demand, 0)
        for column in columns:
            used = np.flatnonzero(column)
            direction = basis_inv[:, used] @ column[used]
            if direction.sum() <= 1 + _EPSILON:
                continue
            blocking = np.flatnonzero(direction > 1e-7)
            leaving = blocking[(solution[blocking] / direction[blocking]).argmin()]
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
            solution[affected_rows] -= step * direction[affected_rows]
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution[leaving], basis_inv[leaving], basis[leaving] = (
                step,
                pivot_row,
                column,
            )


def _first_fit_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a greedy initial basis. Each pattern exhausts one width, so the basis is triangular and feasible."""
    remaining = demand.astype(float)
    is_active = np.ones(len(widths), bool)
    basis = np.zeros((len(widths), len(widths)))
    for pattern in basis:
        free_space = capacity
        while len(feasible := np.flatnonzero(is_active & (widths <= free_space))):
            pattern[feasible[-1]], free_space = divmod(free_space, widths[feasible[-1]])
        used = np.flatnonzero(pattern)
        exhausted = used[(remaining[used] / pattern[used]).argmin()]
        remaining -= pattern * (remaining[exhausted] / pattern[exhausted])
        is_active[exhausted] = False
    return basis


def _solve_with_rounding(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (pattern, count) pairs that meet demand exactly: round the LP solution down, then first-fit the rest."""
    remaining = demand.copy()
    for pattern, fractional_count in zip(*solve_relaxation(widths, demand, capacity)):
        used = np.flatnonzero(pattern)
        if count := min(
            int(fractional_count + 1e-6), (remaining[used] // pattern[used]).min()
        ):
            remaining -= count * pattern
            yield pattern, int(count)
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        while len(
            feasible := np.flatnonzero((remaining > pattern) & (widths <= free_space))
        ):
            widest = feasible[-1]
            pattern[widest] = min(remaining[widest], free_space // widths[widest])
            free_space -= pattern[widest] * widths[widest]
        used = np.flatnonzero(pattern)
        count = (remaining[used] // pattern[used]).min()
        remaining -= count * pattern
        yield pattern, int(count)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack every piece in ``histogram`` (length to count) exactly once."""
    scaled_capacity = min(LENGTH_CLASSES, capacity)
    length_classes: dict[int, deque[int]] = {}
    for length in sorted(histogram):
        length_classes.setdefault(
            -(-length * scaled_capacity // capacity), deque()
        ).append(length)
    if not length_classes:
        return []
    queues = list(length_classes.values())
    remaining = dict(histogram)
    demand = np.array([sum(remaining[length] for length in queue) for queue in queues])

    def take_next_length(queue: deque[int]) -> int:
        while not remaining[queue[0]]:
            queue.popleft()
        remaining[queue[0]] -= 1
        return queue[0]

    patterns = []
    for pattern, count in _solve_with_rounding(
        np.array(list(length_classes)), demand, scaled_capacity
    ):
        while count:
            pieces = Counter(
                take_next_length(queues[item])
                for item in np.repeat(np.arange(len(pattern)), pattern)
            )
            n_repeats = min(
                count - 1,
                *(remaining[length] // copies for length, copies in pieces.items()),
            )
            for length, copies in pieces.items():
                remaining[length] -= n_repeats * copies
            patterns.append(Pattern(dict(pieces), 1 + n_repeats))
            count -= 1 + n_repeats
    return patterns
