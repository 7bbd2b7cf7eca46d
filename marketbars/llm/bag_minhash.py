"""BagMinHash: signatures whose agreement estimates the weighted Jaccard similarity.

Every element of a multiset owns Poisson processes over its weight axis,
one for each interval [0, 1), [1, 2), [2, 4), [4, 8) and so on. A point has
an arrival time, a place on the axis and a signature component; it counts
if its place lies below the element's weight. Each component keeps its
earliest arrival. Two multisets agree there with a probability equal to
the sum of their lesser weights over the sum of their greater weights.
Processes run side by side in numpy arrays and end once they can no longer
improve any component, so heavy elements cost hardly more than light ones.
"""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures (n x `size`) of the multisets numbered by `owners`; infinite for those without elements."""
    result = np.full((n, size), np.inf)
    seeds, rates, lows, tops, sets = [], [], [], [], []
    low, width = 0, 1
    live = weights > 0
    while live.any():
        seeds.append(mix(elements[live] + np.uint64(low * int(GOLDEN) % 2**64)))
        rates.append(np.full(len(seeds[-1]), float(width)))
        lows.append(np.full(len(seeds[-1]), float(low)))
        tops.append(weights[live].astype(np.float64))
        sets.append(owners[live])
        low, width = low + width, max(1, low + width)
        live = weights > low
    if not seeds:
        return result
    state, rate, low_, top, owner = map(np.concatenate, (seeds, rates, lows, tops, sets))
    time = np.zeros(len(state))
    is_open, limit = np.zeros(n, bool), np.zeros(n)
    while len(state):
        state = state + GOLDEN
        draw = mix(state)
        time = time - np.log1p(-uniform(draw)) / rate
        other = mix(draw ^ GOLDEN)
        component = (other % np.uint64(size)).astype(np.int64)
        counts = low_ + uniform(mix(other)) * rate < top
        np.minimum.at(result.reshape(-1), (owner * size + component)[counts], time[counts])
        is_open[:] = False
        is_open[owner] = True
        open_sets = np.flatnonzero(is_open)
        limit[open_sets] = result[open_sets].max(axis=1)
        left = time < limit[owner]
        state, rate, low_, top, owner, time = (x[left] for x in (state, rate, low_, top, owner, time))
    return result
