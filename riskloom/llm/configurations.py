"""Sequence packing plans from a histogram of piece lengths. The planning cost depends only on the capacity.

A configuration is a multiset of lengths that fits in one sequence. The cutting-stock linear program of Gilmore and
Gomory (1961) chooses how often to use each configuration to meet the demand for every length with the fewest
sequences. It is solved with multiplicative weights: the price of a length increases while its demand is unmet, and
the usage of a configuration increases while its total price exceeds the cost of one sequence. For column
generation, a knapsack dynamic program prices all configurations at once and adds the most valuable ones. The
fractional solution is then rounded. The solver starts from a greedy packing, so the program is always feasible.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat, takewhile

import numpy as np

# (length, piece count) pairs, longest first.
Configuration = tuple[tuple[int, int], ...]
# Yields the lengths of unassigned pieces up to a maximum length, longest first.
SparePieces = Callable[[int], Iterator[int]]

_STEPS_PER_PRICING = 60
# Stop after this many pricing rounds without improvement.
_EARLY_STOPPING_ROUNDS = 25
# Initial usage of a new configuration, as a fraction of the maximum that its scarcest length allows.
_INITIAL_USAGE = 0.02
_USE_RATE, _PRICE_RATE = 30.0, 0.01
# Thresholds for rounding fractional usage up. Each is tried and the best plan is kept.
_ROUNDING_THRESHOLDS = (0.3, 0.7, 1.0)


@dataclass(frozen=True)
class PackingPlan:
    """The number of sequences per configuration, and a lower bound on the sequence count of any packing."""

    uses: dict[Configuration, int]
    lower_bound: int

    @property
    def sequences(self) -> int:
        return sum(self.uses.values())


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    rounds: int = 99,
    tolerance: float = 1e-4,
) -> PackingPlan:
    """Build a packing plan with exactly one slot per piece.

    Stops early when the plan is within ``tolerance`` of the lower bound or no longer improves.
    """
    if not histogram:
        return PackingPlan({}, 0)
    if not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    demand = np.bincount(list(histogram), list(histogram.values()), capacity + 1)
    prices = (demand > 0) * np.arange(capacity + 1) / capacity
    round_fns = [
        partial(_round_solution, histogram, capacity, top_up)
        for top_up in (_best_subset, _best_fit)
    ]
    uses = min((round_fn({}, 1.0) for round_fn in round_fns), key=Counter.total)
    best_plan, lower_bound, totals = None, 0, []
    for _ in range(rounds):
        candidates, max_value = _solve_pricing_knapsack(prices, demand)
        # Scaling prices so that no configuration's value exceeds 1 gives a feasible dual solution.
        lower_bound = max(
            lower_bound, math.ceil(prices @ demand / max_value * (1 - 1e-12))
        )
        for configuration in candidates:
            max_uses = min(demand[length] / count for length, count in configuration)
            uses[configuration] = max(
                uses.get(configuration, 0), _INITIAL_USAGE * max_uses
            )
        uses, prices = _update_weights(uses, prices, demand)
        plans = [
            round_fn(uses, threshold)
            for round_fn in round_fns
            for threshold in _ROUNDING_THRESHOLDS
        ]
        best_plan = min([*plans, best_plan or plans[0]], key=Counter.total)
        totals.append(best_plan.total())
        if (
            totals[-1] <= lower_bound * (1 + tolerance)
            or totals.count(totals[-1]) > _EARLY_STOPPING_ROUNDS
        ):
            break
    return PackingPlan(dict(best_plan), lower_bound)


def _solve_pricing_knapsack(
    prices: np.ndarray, demand: np.ndarray
) -> tuple[list[Configuration], float]:
    """Solve an unbounded knapsack, returning the best configuration containing each length and the maximum value."""
    capacity = len(prices) - 1
    values, solutions = np.zeros(capacity + 1), [{}]
    for size in range(1, capacity + 1):
        # Entry n adds a piece of length size - n. Lengths with no demand have zero value and represent padding.
        candidate_values = values[:size] + prices[size:0:-1]
        values[size] = candidate_values.max()
        remainder = int(np.argmax(candidate_values >= values[size] - 1e-12))
        solutions.append(
            _add_piece(solutions[remainder], size - remainder)
            if demand[size - remainder]
            else solutions[remainder]
        )
    best_per_length = (
        _add_piece(solutions[capacity - length], length)
        for length in np.flatnonzero(demand).tolist()
    )
    return [
        _to_configuration(piece_counts) for piece_counts in best_per_length
    ], values[capacity]


def _update_weights(
    uses: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Alternate multiplicative updates of usage and prices, then drop configurations with negligible usage."""
    rows = np.repeat(
        np.arange(len(uses)), [len(configuration) for configuration in uses]
    )
    lengths, counts = np.array(
        [entry for configuration in uses for entry in configuration]
    ).T.copy()
    usage = np.array(list(uses.values()), np.float64)
    for _ in range(_STEPS_PER_PRICING):
        values = np.bincount(rows, prices[lengths] * counts)
        usage *= np.exp((_USE_RATE * (values - 1)).clip(-1, 1))
        coverage = np.bincount(lengths, usage[rows] * counts, len(demand))
        shortage = np.log(demand.clip(1e-30) / coverage.clip(1e-30))
        # Restore coverage immediately to keep usage and prices from oscillating.
        usage *= np.exp(
            np.bincount(rows, (prices * shortage)[lengths] * counts) / values
        )
        prices = prices * np.exp(_PRICE_RATE * shortage.clip(-2, 2))
    is_active = np.bincount(rows, usage[rows] * counts / demand[lengths]) > 1e-3
    return {
        configuration: amount
        for configuration, amount, active in zip(uses, usage.tolist(), is_active)
        if active
    }, prices


def _round_solution(
    histogram: Mapping[int, int],
    capacity: int,
    top_up: Callable[[SparePieces, int], list[int]],
    uses: Mapping[Configuration, float],
    round_up_from: float,
) -> Counter[Configuration]:
    """Round ``uses`` to integers. ``top_up`` fills any free space, including slots whose length is exhausted."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    plan = Counter()

    def iter_spare_pieces(packed: Mapping[int, int], max_length: int) -> Iterator[int]:
        for index in reversed(range(bisect_right(lengths, max_length))):
            length = lengths[index]
            yield from repeat(
                length,
                min(capacity // length, remaining[length] - packed.get(length, 0)),
            )

    def fill_sequences(target: Configuration, num_sequences: float) -> None:
        while num_sequences > 0 and lengths:
            packed = {
                length: min(count, remaining[length])
                for length, count in target
                if remaining[length]
            } or {lengths[-1]: 1}
            room = capacity - sum(length * count for length, count in packed.items())
            for length in top_up(partial(iter_spare_pieces, packed), room):
                packed = _add_piece(packed, length)
            repeats = min(
                num_sequences,
                *(remaining[length] // count for length, count in packed.items()),
            )
            plan[_to_configuration(packed)] += repeats
            num_sequences -= repeats
            for length, count in packed.items():
                remaining[length] -= repeats * count
                if not remaining[length]:
                    del lengths[bisect_right(lengths, length) - 1]

    for configuration in sorted(
        (key for key, amount in uses.items() if amount >= round_up_from), reverse=True
    ):
        fill_sequences(
            configuration, math.floor(uses[configuration] + 1 - round_up_from)
        )
    fill_sequences((), math.inf)
    return plan


def _best_fit(spare: SparePieces, room: int) -> list[int]:
    """Fill ``room`` greedily by repeatedly selecting the longest piece that fits."""
    selected, max_length = [], room
    while length := next(spare(max_length), 0):
        selected += islice(
            takewhile(length.__eq__, spare(length)), (room - sum(selected)) // length
        )
        max_length = min(room - sum(selected), length - 1)
    return selected


def _best_subset(spare: SparePieces, room: int) -> list[int]:
    """Select the pieces that best fill ``room``, preferring longer ones. Solves subset sum with a bitset."""
    reachable_sums, steps = 1, []
    for length in spare(room):
        steps.append((length, reachable_sums))
        reachable_sums |= reachable_sums << length & (2 << room) - 1
        if reachable_sums >> room:
            break
    selected = []
    remainder = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> remainder & 1:
            selected.append(length)
            remainder -= length
    return selected


def _add_piece(piece_counts: Mapping[int, int], length: int) -> dict[int, int]:
    return {**piece_counts, length: piece_counts.get(length, 0) + 1}


def _to_configuration(piece_counts: Mapping[int, int]) -> Configuration:
    return tuple(sorted(piece_counts.items(), reverse=True))
