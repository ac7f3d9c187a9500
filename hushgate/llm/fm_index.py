"""An FM-index over one shard, with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the layout of the tree
Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np

from hushgate.llm.arrays import lengths_to_offsets, is_run_start


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._blocks.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree over a symbol sequence, stored as one bit vector per level.

    Levels start at the least significant bit, so the leaves are sorted by symbol. A descent therefore ends at the
    number of smaller symbols plus the symbol's rank, which is the LF-mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                (np.compress(~is_set, symbols), np.compress(is_set, symbols))
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position. `symbols` defaults to those at `positions`."""
        for bit, level in enumerate(self._levels):
            goes_right = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(goes_right, level.zeros + ranks, positions - ranks)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits
    padded = np.concatenate((symbols, np.zeros(prefix_length, symbols.dtype)))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_group_start = is_run_start(keys[order])
        suffix_array[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class FMIndex:
    """The Burrows-Wheeler transform of a sequence of positive symbols in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern, using backward search.

        Patterns are slices of `symbols`. A negative symbol represents one that is absent from the indexed sequence.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[(lengths[active] > step) & (low[active] < high[active])]
            prev_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            low[active] = self._transform.descend(low[active], prev_symbols)
            high[active] = np.where(
                prev_symbols < 0,
                low[active],
                self._transform.descend(high[active], prev_symbols),
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the sequence position of each suffix array row, following the LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
