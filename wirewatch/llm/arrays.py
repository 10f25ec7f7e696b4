"""Vectorized tokenization and shingling of text batches as flat arrays, for use on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive 64-bit hashes."""
    combined, window = hashes, 1
    # Each bit of the width doubles the window size, and a set bit extends it by one more hash.
    for bit in f"{width:b}"[1:]:
        factor = np.uint64(pow(int(_HASH_MULTIPLIER), window, 1 << 64))
        combined = combined[:-window] * factor + combined[window:]
        window = 2 * window
        if bit == "1":
            combined = combined[:-1] * _HASH_MULTIPLIER + hashes[window:]
            window = window + 1
    return mix64(combined)


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:stop] for start, stop in pairwise(self.bounds))

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def around(self, positions: np.ndarray, radius: int) -> np.ndarray:
        """Return start and stop offsets of the window around each position, clipped to its row."""
        row_indices = self.bounds.searchsorted(positions, "right") - 1
        return np.clip(
            [positions - radius, positions + radius + 1],
            *self.bounds[[row_indices, row_indices + 1]],
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer weights, one per value, within each row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.bounds]
        )

    def shingles(self, width: int, *, whole_if_short: bool = False) -> Self:
        """Hash each row's ``width``-grams. Shorter rows have none, or one if ``whole_if_short``."""
        sizes = self.sizes
        starts = self.bounds[:-1] + np.arange(len(sizes)) * (width - 1)
        padded = np.zeros(len(self.values) + len(sizes) * (width - 1), np.uint64)
        padded[concat_ranges(starts, sizes)] = self.values
        counts = np.maximum(sizes - width + 1, (sizes > 0) & whole_if_short)
        return self.of_sizes(
            hash_ngrams(padded, width)[concat_ranges(starts, counts)], counts
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the hashes that are duplicated within their row."""
        keys = self.values + self.owners.astype(np.uint64) * _HASH_MULTIPLIER
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse] > 1


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, stored as indices into a shared ``vocabulary``."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        return cls._encode(tokens, pc.not_equal(tokens.flatten(), ""))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Tokenize into lines instead of words, skipping blank lines."""
        tokens = pc.split_pattern(texts, "\n")
        return cls._encode(
            tokens, pc.not_equal(pc.ascii_trim_whitespace(tokens.flatten()), "")
        )

    @classmethod
    def _encode(cls, tokens: pa.ListArray, mask: pa.BooleanArray) -> Self:
        encoded = tokens.flatten().filter(mask).dictionary_encode()
        row_indices = tokens.value_parent_indices().filter(mask).to_numpy()
        sizes = np.bincount(row_indices, minlength=len(tokens))
        return cls(
            encoded.dictionary, RaggedArray.of_sizes(encoded.indices.to_numpy(), sizes)
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes.values]

    def distinct_counts(self) -> np.ndarray:
        """Return the number of distinct words in each text."""
        pairs, _ = unique_counts(self.codes.owners << 32 | self.codes.values)
        return np.bincount(pairs >> 32, minlength=len(self.codes.sizes))

    def hashes(self) -> RaggedArray:
        """Return 64-bit word hashes that are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return RaggedArray(vocab_hashes[self.codes.values], self.codes.bounds)


def word_shingles(
    texts: pa.Array, width: int, *, whole_if_short: bool = False
) -> RaggedArray:
    """Return each text's shingles in order, as 64-bit hashes, after ASCII lowercasing."""
    words = EncodedWords.split(pc.ascii_lower(texts))
    return words.hashes().shingles(width, whole_if_short=whole_if_short)


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
