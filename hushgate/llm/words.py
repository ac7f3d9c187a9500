"""Vectorized tokenization and word hashing for batches of UTF-8 encoded texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from hushgate.llm.arrays import lengths_to_offsets, expand_ranges, splitmix64


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. Separators are always ASCII, so each byte can be classified independently.
NON_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """The words of a batch of texts, indexed consecutively. Text `i` spans words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: list[bytes], byte_table: bytes, lower: bool = True):
        """Split the texts into maximal runs of the bytes flagged in `byte_table`. `lower` affects ASCII only."""
        joined = b"\n".join([b"", *texts, b"\n" * _BLOCK_BYTES])
        joined = joined.lower() if lower else joined
        self.bytes = np.frombuffer(joined, np.uint8)
        self.text_starts = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            + 1
        )
        self._inside = np.frombuffer(joined.translate(byte_table), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
        if len(long_words):
            tail_block_counts = (lengths[long_words] - 1) // _BLOCK_BYTES
            word_ids, block_ids = expand_ranges(
                np.ones(len(long_words), np.int64), tail_block_counts
            )
            starts = self.starts[long_words][word_ids] + block_ids * _BLOCK_BYTES
            tail_hashes = self._block_hashes(
                starts, self.ends[long_words][word_ids] - starts
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
            )
        return hashes

    def _block_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = np.ndarray(
            len(self.bytes) - _BLOCK_BYTES + 1, "<u8", self.bytes, strides=(1,)
        )
        content = (
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, _BLOCK_BYTES)]
        )
        return splitmix64(content ^ (remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary as bytes."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        content = np.compress(self._inside, self.bytes)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of each sliding window of `width` words.

        A non-empty text with fewer than `width` words yields a single window.
        """
        return expand_ranges(
            self.offsets[:-1],
            np.maximum(self.counts - width + 1, np.minimum(self.counts, 1)),
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of `width` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self)) + self.owners * (width - 1)
        padded = np.zeros(len(self) + (len(self.counts) + 1) * (width - 1), np.uint64)
        padded[positions] = self.hashes
        combined = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            combined *= _GOLDEN_RATIO
            combined += padded[offset : offset + len(combined)]
        return splitmix64(combined[positions])
