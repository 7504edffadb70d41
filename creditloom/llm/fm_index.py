"""An FM-index over one shard's word ids. All operations are vectorised over arrays of queries."""

import numpy as np

from creditloom.llm.arrays import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where zeros are ordered before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FmIndex:
    """A sequence's Burrows-Wheeler transform (BWT) stored in a wavelet tree, with a sampled suffix array.

    The tree is stored level by level and splits on the least significant bit first, so its leaves are in symbol
    order. A traversal therefore ends at a symbol's rank plus the number of smaller symbols: one LF-mapping step.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = SUFFIX_SAMPLE_INTERVAL):
        """Build the index. Symbols must be non-negative, and the last symbol must be unique."""
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffixes[is_sampled]
        self._levels = []
        bwt = symbols[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & 1 << level != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the occurrence count for each phrase ``symbols[start:stop]``.

        Uses backward search. A negative value represents a symbol that is absent from the indexed sequence.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            query_symbols = symbols[stops[active] - match_length]
            bounds[:, active[query_symbols < 0]] = 0
            active = active[query_symbols >= 0]
            query_symbols = query_symbols[query_symbols >= 0]
            rows = bounds[:, active]
            for level, bits in enumerate(self._levels):
                rows = bits.descend(rows, query_symbols >> level & 1)
            bounds[:, active] = rows
            active = active[
                (rows[0] < rows[1]) & (stops[active] - match_length > starts[active])
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix in ``rows``, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return positions
