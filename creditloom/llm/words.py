"""Vectorised word tokenization over the UTF-8 bytes of a batch of texts."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# A tokenization rule is a byte translation table that maps separators to spaces. Lowercasing affects only A-Z.
VERBATIM = re.sub(WHITESPACE_PATTERN.encode(), b" ", bytes(range(256)))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = re.sub(_NOT_ALPHANUMERIC.encode(), b" ", LOWER_CASE)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts tokenized into one flat sequence of words. Null texts have no words.

    Text ``t`` has ``counts[t]`` words starting at index ``first[t]``. Word ``w`` spans ``starts[w]:stops[w]`` in
    ``source``, which concatenates the texts with a space after each.
    """

    def __init__(self, texts: pa.Array, rule: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.source = b" ".join([*encoded, b""])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        translated = np.frombuffer(self.source.translate(rule), np.uint8)
        keep_mask = translated != ord(" ")
        self.starts, self.stops = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        keep_mask[self.stops] = True
        self._spaced = translated[keep_mask].tobytes()
        self._bounds = lengths_to_offsets(self.stops - self.starts + 1)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return lengths_to_row_indices(self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.owners(), values, minlength=len(self.counts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every ``width``-word n-gram within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_row_indices(counts), concat_ranges(self.first[:-1], counts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each non-empty range, joined by single spaces."""
        buffer = self._spaced
        begins = self._bounds[starts]
        ends = self._bounds[stops] - 1
        return [
            buffer[begin:end]
            for begin, end in zip(begins.tolist(), ends.tolist(), strict=True)
        ]

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._spaced)]
        return pc.binary_slice(
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers), 0, -1
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def endings(self, length: int) -> np.ndarray:
        """Return the last ``length`` bytes of each word as a big-endian integer."""
        buffer = np.frombuffer(self._spaced, np.uint8)
        suffixes = np.zeros(len(self), np.int64)
        for offset in range(length):
            pos = self._bounds[1:] - 2 - offset
            suffixes |= (
                np.where(
                    pos >= self._bounds[:-1], buffer.take(pos, mode="clip"), np.int64(0)
                )
                << 8 * offset
            )
        return suffixes

    def hashes(self, width: int = 1) -> np.ndarray:
        """Return a stable 64-bit hash of every ``width``-word n-gram, including those that cross text boundaries."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._spaced.split()), np.uint64, len(self)
        )
        ngram_hashes = word_hashes
        for offset in range(1, width):
            ngram_hashes = ngram_hashes[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
        return ngram_hashes
