"""Vectorized helpers that convert small batches of texts to code points, word hashes and n-gram hashes."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64
_WORDS_PER_BATCH = 1 << 14
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_lengths(
            np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
        )

    def to_arrow(self) -> pa.ListArray:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``size`` bytes without splitting any text. Nulls are replaced with ''."""
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(
        np.asarray(pc.binary_length(texts)) + _ROW_BYTES, dtype=np.int64
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(end_offsets // size)) + 1, len(texts)]
    ):
        yield texts[start:stop]


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert each text to code points, padded with a space on both sides."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(code_points, np.fromiter(map(len, padded), np.int64))


def normalize_code_points(
    code_points: np.ndarray, punctuation: bool = True
) -> np.ndarray:
    """Lowercase code points and map whitespace to 0. If ``punctuation`` is false, also map punctuation to 0."""
    return _normalization_table(punctuation).take(code_points)


def word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in normalized code points."""
    in_word = code_points != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span using prefix sums. Spans must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        offset = starts[batch_start] - 1
        start = starts[batch] - offset
        end = ends[batch] - offset
        powers, inverse_powers = _hash_power_tables(int(end[-1]).bit_length())
        prefix_sums = np.cumsum(
            code_points[offset : offset + end[-1]] * powers[: end[-1]]
        )
        hashes[batch] = (
            prefix_sums[end - 1] - prefix_sums[start - 1]
        ) * inverse_powers[start]
    return mix64(hashes)


def words(texts: pa.Array, punctuation: bool = True) -> Ragged:
    """Hash each text's lowercased words: non-whitespace runs, or alphanumeric runs if ``punctuation`` is false."""
    code_points = to_code_points(texts)
    normalized = normalize_code_points(code_points.values, punctuation)
    starts, ends = word_bounds(normalized)
    return Ragged(
        hash_spans(normalized, starts, ends),
        np.searchsorted(starts, code_points.offsets),
    )


def hash_ngrams(hashes: Ragged, n: int) -> Ragged:
    """Hash every n-gram within each row. Rows with fewer than ``n`` values have no n-grams."""
    count = max(len(hashes.values) - n + 1, 0)
    combined = hashes.values[:count].copy()
    for step in range(1, n):
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined += hashes.values[step : step + count]
    within_row = np.ones(count, bool)
    cross_row_starts = (hashes.offsets[:, None] - np.arange(1, n)).ravel()
    within_row[
        cross_row_starts[(cross_row_starts >= 0) & (cross_row_starts < count)]
    ] = False
    return Ragged.of_lengths(
        mix64(combined[within_row]), np.maximum(hashes.lengths() - n + 1, 0)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


@cache
def _normalization_table(punctuation: bool) -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    characters = table.view("<U1").copy()
    for code_point in np.flatnonzero(np.strings.istitle(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    table[
        (
            np.strings.isspace(characters)
            if punctuation
            else ~np.strings.isalnum(characters)
        )
    ] = 0
    return table


@cache
def _hash_power_tables(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
    )
