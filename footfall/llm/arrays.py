"""Small NumPy building blocks for work on ragged data inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

# Odd 64-bit multipliers with well-mixed bits.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values in which every input bit affects every output bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    lengths = lengths.astype(np.int64, copy=False)
    numbers = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    numbers += np.arange(len(numbers))
    return numbers


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each item begins if all are laid end to end, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run of neighbours that agree on all ``keys``."""
    is_first = np.zeros(len(keys[0]), bool)
    is_first[:1] = True
    for key in keys:
        is_first[1:] |= key[1:] != key[:-1]
    firsts = np.flatnonzero(is_first)
    return firsts, np.diff(firsts, append=len(is_first))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cover all items. Each weighs less than ``budget`` without its last item."""
    firsts, _ = runs(lengths_to_offsets(sizes)[:-1] // budget)
    return (
        slice(first, last) for first, last in pairwise([*firsts.tolist(), len(sizes)])
    )


class SubstringHashes:
    """64-bit polynomial hashes of any substrings of a sequence, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        # Multiplying by these cancels the power of the base at which a substring starts.
        self._to_origin = powers[::-1] * np.uint64(pow(_BASE, -len(powers), 2**64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the substrings ``[start, end)``."""
        sums = (self._sums[ends] - self._sums[starts]) * self._to_origin[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))

    def sliding(self, length: int) -> np.ndarray:
        """A hash of the substring of ``length`` at each position where one fits. Only the high bits mix well."""
        sums = self._sums[length:] - self._sums[:-length]
        sums *= self._to_origin[: len(sums)]
        return sums


def is_first_in_group(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each hash is new among those with the same owner, such as a word in its text."""
    return ~pd.Index(hashes + mix64(owners.astype(np.uint64))).duplicated()
