"""Bin packing on a length histogram, using the configuration linear program (LP).

A configuration is one way to fill a sequence. The LP minimises the number of sequences, allowing a
fractional amount per configuration, subject to every piece having a slot. It is solved by
multiplicative weights: a length's dual price rises while its demand is unmet, and a configuration's
amount rises while its value at those prices exceeds one sequence. New configurations come from
column generation with a knapsack pricing problem. The amounts are then rounded, and best-fit
decreasing places the remaining pieces.

The running time depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
Plan = Counter[Configuration]

PRICING_ROUNDS = 20
UPDATES_PER_ROUND = 80

_MOMENTUM = 0.9
_MAX_STEP_SIZE = 0.2
_PRICE_SMOOTHING = 0.9


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return the number of sequences per configuration, with exactly one slot per piece."""
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    amounts = solve_relaxation(demand)
    plans = [_round_solution(amounts, demand, scale) for scale in (1.0, 0.95, 0.8)]
    return min(plans, key=Counter.total)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation for ``demand``, which is indexed by length.

    Returns a fractional amount per configuration. The initial columns come from a greedy packing.
    Each length's base price starts at its fraction of the capacity and is smoothed towards the
    current price after every round.
    """
    if not demand.any():
        return {}
    prices = base_prices = np.linspace(0, 1, len(demand)) * (demand > 0)
    amounts = dict(best_fit_decreasing(Plan(), demand.tolist()))
    for _ in range(PRICING_ROUNDS):
        for configuration in _best_configurations(prices):
            max_amount = min(
                demand[length] / repeats for length, repeats in configuration
            )
            amounts.setdefault(configuration, max_amount * 1e-3)
        amounts, prices = _reweight(amounts, base_prices, demand)
        base_prices = base_prices**_PRICE_SMOOTHING * prices ** (1 - _PRICE_SMOOTHING)
    return amounts


def _best_configurations(prices: np.ndarray) -> Iterator[Configuration]:
    """Yield the highest-value configurations containing each length with a nonzero price.

    The knapsack is solved for one, two and an unbounded number of additional pieces. The unbounded
    optima alone would all be filled with the same few short pieces.
    """
    capacity = len(prices) - 1
    values = np.zeros((4, capacity + 1))
    choices = np.zeros((4, capacity + 1), int)
    layers, next_layer = np.arange(1, 4), [0, 0, 1, 3]
    for free_space in range(1, capacity + 1):
        candidates = prices[free_space:0:-1] + values[next_layer[1:], :free_space]
        best = candidates.argmax(axis=1)
        values[1:, free_space], choices[1:, free_space] = (
            candidates[layers - 1, best],
            free_space - best,
        )
    choices = choices.tolist()
    is_priced = (prices > 0).tolist()
    for length, layer in product(np.flatnonzero(prices).tolist(), layers.tolist()):
        lengths, free_space = [length], capacity - length
        while piece_length := choices[layer][free_space]:
            lengths += [piece_length] * is_priced[piece_length]
            layer = next_layer[layer]
            free_space = free_space - piece_length
        yield _to_configuration(Counter(lengths))


def _reweight(
    amounts: dict[Configuration, float], base_prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run multiplicative weight updates and return the non-negligible amounts and the prices.

    Each update scales an amount by its configuration's value. A length's price is its base price
    divided by the fraction of its demand that is met. The updates use momentum, without which a
    configuration that wastes only one token would decay very slowly.
    """
    entries = [
        (column, *pair)
        for column, configuration in enumerate(amounts)
        for pair in configuration
    ]
    columns, lengths, repeats = np.array(entries).T.copy()
    log_amounts = np.log(np.fromiter(amounts.values(), float))
    velocity = 0.0
    for _ in range(UPDATES_PER_ROUND):
        lookahead = np.exp(log_amounts + _MOMENTUM * velocity)
        slots = np.bincount(lengths, lookahead[columns] * repeats, len(demand))
        prices = base_prices * demand / np.maximum(slots, 1e-9)
        values = np.bincount(columns, prices[lengths] * repeats)
        velocity = np.clip(
            _MOMENTUM * velocity + np.log(values), -_MAX_STEP_SIZE, _MAX_STEP_SIZE
        )
        log_amounts += velocity
    weights = zip(amounts, np.exp(log_amounts).tolist())
    return {
        configuration: weight for configuration, weight in weights if weight > 1e-4
    }, prices


def _round_solution(
    amounts: dict[Configuration, float], demand: np.ndarray, scale: float
) -> Plan:
    """Scale and round down each amount, capped by remaining demand, then pack the rest by best fit.

    A ``scale`` below 1 leaves more pieces unassigned, which makes them easier to combine.
    """
    plan, remaining = Plan(), demand.tolist()
    for configuration in sorted(amounts, key=amounts.get, reverse=True):
        max_count = min(
            remaining[length] // repeats for length, repeats in configuration
        )
        plan[configuration] = count = min(
            int(scale * amounts[configuration]), max_count
        )
        for length, repeats in configuration:
            remaining[length] -= count * repeats
    return best_fit_decreasing(+plan, remaining)


def best_fit_decreasing(plan: Plan, demand: list[int]) -> Plan:
    """Add pieces to a plan, longest first, placing each in the fullest sequence that can hold it."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(length * repeats for length, repeats in config), config, count)
        for config, count in plan.items()
    )
    groups.append((capacity, (), sum(demand)))
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            free_space, configuration, count = groups.pop(
                bisect_left(groups, (length,))
            )
            repeats = min(free_space // length, remaining)
            num_filled = min(count, remaining // repeats)
            remaining -= num_filled * repeats
            extended = _to_configuration(
                Counter(dict(configuration)) + Counter({length: repeats})
            )
            insort(groups, (free_space - repeats * length, extended, num_filled))
            if count > num_filled:
                insort(groups, (free_space, configuration, count - num_filled))
    packed = Plan()
    for _, configuration, count in groups:
        packed[configuration] += count
    del packed[()]
    return packed


def _to_configuration(lengths: Counter[int]) -> Configuration:
    return tuple(sorted(lengths.items(), reverse=True))
