"""Word shingle multisets (bags) and weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from goalmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    mix64,
    segment_sums,
)
from goalmart.llm.texts import NOT_WHITE_SPACE, lowercase_words, word_hashes

SHINGLE_WORDS = 5
BAG_SCHEMA = "shingles array<bigint>, weights array<int>, size bigint"


class Bags(NamedTuple):
    """Shingle multisets for a block of texts, stored as flat arrays with offsets. Every bag is non-empty."""

    shingles: np.ndarray  # 64-bit hashes, ascending and distinct within a bag
    weights: np.ndarray  # Occurrence count of each shingle in its text
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, bags: pa.StructArray) -> "Bags":
        shingles, weights, _ = bags.flatten()
        flat_arrays = shingles.flatten().to_numpy().view(
            np.uint64
        ), weights.flatten().to_numpy().astype(np.int64)
        return cls(
            *flat_arrays, lengths_to_offsets(shingles.value_lengths().to_numpy())
        )

    def to_arrow(self) -> pa.StructArray:
        flat_arrays = self.shingles.view(np.int64), self.weights.astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)
            for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, self.sizes], ["shingles", "weights", "size"]
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return segment_sums(self.weights, self.offsets)

    def bag(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        bag_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.shingles[bag_slice], self.weights[bag_slice]


def build_shingle_bags(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Bags:
    """Count each text's shingles of `shingle_words` lowercased, whitespace-separated words.

    A shorter or empty text produces a single shingle.
    """
    words = lowercase_words(texts, NOT_WHITE_SPACE)
    # Zero-pad each text so short texts get a full shingle that does not cross into the next text.
    padded_offsets = lengths_to_offsets(words.per_text + shingle_words)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], words.per_text)] = word_hashes(
        words.vocabulary
    )[words.codes]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded_hashes[i : i + len(rolling_hashes)]
        )

    counts = np.maximum(words.per_text - shingle_words + 1, 1)
    shingles = mix64(rolling_hashes[ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


def weighted_jaccard(
    overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Compute weighted Jaccard similarity: the sum of minimum counts divided by the sum of maximum counts."""
    return overlap / (left_sizes + right_sizes - overlap)


def paired_similarity(left: Bags, right: Bags) -> np.ndarray:
    """Compute the weighted Jaccard similarity between the left and right bags at each index."""
    overlap = np.zeros(len(left.offsets) - 1, np.int64)
    for i in range(len(overlap)):
        (left_shingles, left_weights), (right_shingles, right_weights) = left.bag(
            i
        ), right.bag(i)
        right_indices = np.searchsorted(right_shingles[:-1], left_shingles)
        is_shared = right_shingles[right_indices] == left_shingles
        overlap[i] = np.minimum(left_weights, right_weights[right_indices])[
            is_shared
        ].sum()
    return weighted_jaccard(overlap, left.sizes, right.sizes)
