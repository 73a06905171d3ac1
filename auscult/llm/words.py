"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from auscult.llm.arrays import lengths_to_offsets, expand_ranges

BATCH_BYTES = 2 << 20
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Odd multipliers from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on a word's spelling are computed once per ``vocabulary`` entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise on runs of ASCII whitespace. Null texts are treated as empty."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), bounds
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, and drop words that become empty."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.bounds)._without_empty()

    def resplit(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, tokenised into zero or more words."""
        parts = Words.of(replacements)
        _, indices = expand_ranges(
            parts.bounds[self.codes], parts.bounds[self.codes + 1]
        )
        bounds = lengths_to_offsets(parts.counts()[self.codes])[self.bounds]
        return Words(parts.vocabulary, parts.codes[indices], bounds)

    def where(self, mask: np.ndarray) -> "Words":
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.bounds)
        return Words(self.vocabulary, self.codes[mask], self.bounds - dropped_before)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text, as float64."""
        totals = np.zeros(len(self.bounds) - 1)
        non_empty = self.counts() > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return totals

    def vocabulary_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.ListArray.from_arrays(
            self.bounds, self.vocabulary.take(self.codes)
        )
        return pc.binary_join(word_lists, " ")

    def _without_empty(self) -> "Words":
        empty_code = self.vocabulary.index("").as_py()
        return self if empty_code < 0 else self.where(self.codes != empty_code)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return hashes.view(np.int64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes to 64 bits, in about log2(width) passes."""
    windows, span = hashes.view(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        windows = windows[:-step] * _SPREAD + windows[step:]
        windows ^= windows >> 29
        windows *= _SCRAMBLE
        span += step
    return windows.view(np.int64)


def pieces(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
