"""An FM-index over one shard's sequence of integer symbols, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
"""

import numpy as np

from goalmart.llm.arrays import run_start_mask

_SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    count = len(symbols)
    suffix_array = np.arange(count)
    ranks = symbols.astype(np.int64)
    tied = np.arange(count)
    bits = max(count, int(ranks.max())).bit_length()
    step = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << bits | ranks.take(suffixes + step, mode="clip")
        if 3 * bits < 64:
            # Sorting packed (key, suffix) values is several times faster than argsort.
            packed = np.sort(keys << bits | suffixes)
            keys = packed >> bits
            suffixes = packed & (1 << bits) - 1
        else:
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys)
        suffix_array[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step = 2 * step
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.zeros = len(bits) - int(counts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Follow `bits` to map positions to the next level, where zeros are stably partitioned before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols in a wavelet tree, with every 16th text position sampled.

    The tree is stored level by level, least significant bit first. This puts its leaves in suffix array order,
    so a rank query down the tree directly yields the row for the next backward step (the LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._rows = len(terminated)
        is_sampled = suffix_array % _SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = _RankBitVector(is_sampled)
        self._positions = suffix_array[is_sampled]
        self._levels = []
        bwt = terminated[suffix_array - 1]
        for level in range(int(terminated.max()).bit_length()):
            is_set = bwt & 1 << level != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate((bwt.compress(~is_set), bwt.compress(is_set)))

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the number of occurrences of each pattern `symbols[start : start + length]`.

        A pattern's symbols must either occur in the text or be negative. Negative symbols never match.
        """
        rows = np.tile([[0], [self._rows]], len(starts))
        active, match_length = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > match_length) & (rows[0, active] < rows[1, active])
            ]
        ):
            match_length += 1
            symbol = symbols[starts[active] + lengths[active] - match_length]
            bounds = rows[:, active]
            for level, bits in enumerate(self._levels):
                bounds = bits.descend(bounds, symbol >> level & 1)
            rows[:, active] = np.where(symbol < 0, 0, bounds)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying the LF mapping until a sampled position is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions
