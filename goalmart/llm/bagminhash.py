"""BagMinHash signatures of multisets (Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets", 2018).

Every element has one Poisson process of rate 1 for each *level* 1, 2, ... and a bag contains an element's levels up
to its weight. Each point of a process is assigned to a random signature component, which keeps its earliest point.
Two bags match in a component if and only if that point comes from a shared level, which happens with probability
equal to their weighted Jaccard similarity.

Two optimizations make this fast. First, a range of levels is represented as one process with the summed rate, which
is bisected only when one of its points is needed. Second, points are generated only up to a time horizon by which
all components are likely to be filled. The few bags with empty components are retried with a later horizon, so the
horizon never affects a signature.
"""

from typing import NamedTuple

import numpy as np

from goalmart.llm.arrays import GOLDEN_GAMMA, ranges, mix64
from goalmart.llm.shingles import Bags

# Time is measured in integer ticks so that a point's time does not depend on summation order.
_TIME_RESOLUTION = 1 << 34
_POINT_ID_BITS = 22
_NO_POINT = np.iinfo(np.int64).max
_POINTS_PER_SWEEP = 1 << 15


class _Processes(NamedTuple):
    """Poisson processes over the levels in `(low, high]`, each with the time of its next point."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column.take(indices) for column in self))


def _concat_processes(*parts: _Processes) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))


def _exponential_waiting_times(
    random_bits: np.ndarray, rates: np.ndarray | int = 1
) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times, in ticks."""
    uniform = ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53
    return (np.log(uniform) * (-_TIME_RESOLUTION / rates)).astype(np.int64)


def _initial_processes(bags: Bags, bag_indices: np.ndarray) -> _Processes:
    """Create each element's processes over levels 1, 2, 3-4, 5-8 and so on, until its weight is covered."""
    lengths = np.diff(bags.offsets)[bag_indices]
    elements, bag = ranges(bags.offsets[bag_indices], lengths), np.repeat(
        bag_indices, lengths
    )
    parts, high = [], 1
    while len(elements):
        weights = bags.weights[elements]
        seeds = mix64(bags.shingles[elements] + np.uint64(high))
        bounds = (np.full(len(elements), bound) for bound in (high // 2, high))
        parts.append(
            _Processes(
                bag,
                weights,
                *bounds,
                _exponential_waiting_times(seeds, high - high // 2),
                seeds
            )
        )
        elements, bag, high = elements[weights > high], bag[weights > high], 2 * high
    return _concat_processes(*parts)


def _split_to_single_levels(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Bisect processes into single levels, keeping those within the element's weight and the bag's horizon."""
    single_levels = []
    while len(processes.bag):
        is_relevant = (processes.time <= horizons[processes.bag]) & (
            processes.low < processes.weight
        )
        is_single = processes.high - processes.low == 1
        single_levels.append(processes.where(is_relevant & is_single))
        parent = processes.where(is_relevant & ~is_single)
        # One half inherits the point. The other half has had no point yet, so it restarts from that time.
        half = (parent.high - parent.low) // 2
        child_seed = mix64(parent.seed ^ 1)
        sibling_seed = mix64(parent.seed ^ 2)
        shift = half * (mix64(parent.seed ^ 3) >> 63).view(np.int64)
        child = parent._replace(
            low=parent.low + shift, high=parent.low + shift + half, seed=child_seed
        )
        sibling = parent._replace(
            low=parent.high - shift - half, high=parent.high - shift, seed=sibling_seed
        )
        processes = _concat_processes(
            child,
            sibling._replace(
                time=parent.time + _exponential_waiting_times(sibling_seed, half)
            ),
        )
    return _concat_processes(*single_levels)


def _update_earliest_points(
    levels: _Processes, horizons: np.ndarray, earliest: np.ndarray
) -> None:
    """Update `earliest` (bags x components) in place with the earliest points, packed as (time, random id)."""
    size = earliest.shape[1]
    bag = levels.bag
    time = levels.time
    seed = levels.seed
    while len(bag):
        # Short texts need many points from few levels, so generate more points per level when fewer levels remain.
        width = min(max(_POINTS_PER_SWEEP // len(bag), 1), 1024)
        counters = (
            seed + np.arange(1, width + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        hashes = mix64(counters)
        waits = _exponential_waiting_times(mix64(~counters))
        next_times = time + (np.cumsum(waits, axis=0) if width > 1 else waits)
        times, limit = next_times - waits, horizons[bag]
        components = ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)
        point_ids = (hashes & (1 << _POINT_ID_BITS) - 1).view(np.int64)
        # A larger signature takes longer to fill, so drop low-order time bits to leave room for the point id.
        points = np.where(
            times <= limit,
            times >> size.bit_length() << _POINT_ID_BITS | point_ids,
            _NO_POINT,
        )
        np.minimum.at(
            earliest.reshape(-1), (bag * size + components).ravel(), points.ravel()
        )
        active = np.flatnonzero(next_times[-1] <= limit)
        bag = bag[active]
        time = next_times[-1][active]
        seed = counters[-1][active]


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return each bag's signature: the id of the earliest point in each of its `size` components."""
    earliest = np.full((len(bags.offsets) - 1, size), _NO_POINT)
    horizons = (_TIME_RESOLUTION * size * (np.log(size) + 2.5) / bags.sizes).astype(
        np.int64
    ) + 1
    pending = np.arange(len(earliest))
    while len(pending):
        _update_earliest_points(
            _split_to_single_levels(_initial_processes(bags, pending), horizons),
            horizons,
            earliest,
        )
        pending = pending[earliest[pending].max(axis=1) == _NO_POINT]
        horizons[pending] += horizons[pending] // 2 + 1
    return earliest & (1 << _POINT_ID_BITS) - 1


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit bucket. Buckets are not shared across bands."""
    banded = signatures.view(np.uint64).reshape(
        len(signatures), bands, signatures.shape[1] // bands
    )
    buckets = mix64(np.arange(bands))
    for i in range(banded.shape[2]):
        buckets = mix64(buckets ^ banded[:, :, i])
    return buckets.view(np.int64)
