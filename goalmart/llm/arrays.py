"""NumPy helpers for hashing and for ragged arrays stored as flattened lists."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with SplitMix64. The mapping is bijective and platform-independent."""
    bits = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    totals[nonempty_indices] = np.add.reduceat(values, offsets[nonempty_indices])
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
