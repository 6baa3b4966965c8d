"""Content-defined sampling of text positions, so that identical substrings are sampled at the same relative offset."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from goalmart.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64
from goalmart.llm.texts import raw_bytes

KEY_BYTES = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Sampled positions, in ascending order within each text."""

    texts: np.ndarray
    positions: np.ndarray
    first_starts: (
        np.ndarray
    )  # Start offset of the first window that selected the anchor
    last_starts: (
        np.ndarray
    )  # Start offset of the last such window; all windows in between also selected it


def _sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, including `padding` zero-filled offsets past the end."""
    padded = np.concatenate((data, np.zeros(padding + KEY_BYTES, np.uint8)))
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def anchor_search_width(window_size: int) -> int:
    """Return the number of candidate anchor positions at the start of a window of `window_size` bytes."""
    return (window_size - KEY_BYTES + 1) // 2


def choose_anchors(texts: pa.Array, window_size: int) -> Anchors:
    """Select an anchor in the first half of every sliding window of `window_size` bytes.

    The anchor is the start of the 8-byte substring with the lowest hash, moved back half a window if it is in the
    second half (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). Adjacent windows usually share an anchor,
    so typical text has about three anchors per `window_size` bytes.
    """
    (data, offsets), search_width = raw_bytes(texts), anchor_search_width(window_size)
    ngrams = _sliding_uint64(data, 2 * search_width)
    minimizers = ngrams * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    span = 1
    while span < 2 * search_width:
        step = min(span, 2 * search_width - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    min_positions = (minimizers & _POSITION_MASK).view(np.int64)
    anchor_positions = np.where(
        min_positions < np.arange(search_width, search_width + len(min_positions)),
        min_positions,
        min_positions - search_width,
    )

    is_run_start = run_start_mask(anchor_positions)
    is_run_start[offsets] = True
    run_bounds = np.flatnonzero(is_run_start)
    first_starts = run_bounds[:-1]
    text_indices = np.searchsorted(offsets, first_starts, "right") - 1
    last_starts = np.minimum(
        run_bounds[1:] - 1, offsets[text_indices + 1] - window_size
    )
    in_bounds = first_starts <= last_starts
    return Anchors(
        text_indices[in_bounds],
        *(
            (positions - offsets[text_indices])[in_bounds]
            for positions in (anchor_positions[first_starts], first_starts, last_starts)
        )
    )


def hash_anchors(texts: pa.Array, anchors: Anchors, num_bytes: int) -> np.ndarray:
    """Hash the bytes at each anchor to an int64. `num_bytes` is rounded down to a multiple of 8, with a minimum of 8."""
    data, offsets = raw_bytes(texts)
    ngrams = _sliding_uint64(data)
    starts = offsets[anchors.texts] + anchors.positions
    hashes = np.zeros(len(starts), np.uint64)
    for block_index in range(max(num_bytes // KEY_BYTES, 1)):
        hashes = mix64(hashes ^ ngrams[starts + block_index * KEY_BYTES])
    return hashes.view(np.int64)
