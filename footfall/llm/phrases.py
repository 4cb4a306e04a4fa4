"""Split texts into overlapping phrases so that identical windows always fall in phrases with the same anchor.

A window's anchor is its minimizer: the substring of a fixed shorter length with the smallest hash. A phrase is a run
of consecutive windows that share an anchor position. Every window of a text belongs to exactly one phrase.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import SubstringHashes, slice_by_size, concat_ranges

# Long texts are split into sections of this many windows so that the working arrays fit in the CPU cache.
_SECTION_SIZE = 1 << 16
_POSITION_MASK = np.uint64(2**32 - 1)


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, byte offset in the buffer, length, anchor hash and content hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def _anchor_length(window: int) -> int:
    return (2 * window + 4) // 5


def max_phrase_length(window: int) -> int:
    """Return the maximum phrase length in bytes, reached when the anchor ends the first window and starts the last."""
    return 2 * window - _anchor_length(window)


def _anchor_positions(hashes: SubstringHashes, window: int) -> np.ndarray:
    """Return the start offset of each window's anchor, breaking hash ties by the leftmost position."""
    minima = hashes.sliding(_anchor_length(window)) & ~_POSITION_MASK
    minima |= np.arange(len(minima), dtype=np.uint64)
    n_compared = 1
    n_candidates = window - _anchor_length(window) + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        n_compared += step
    return (minima & _POSITION_MASK).view(np.int64)


def split_into_phrases(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Phrases]:
    """Yield the phrases of the texts in ``data``, delimited by ``offsets``. Each text is split independently."""
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    n_sections = -(-n_windows // _SECTION_SIZE)
    rows = np.repeat(np.arange(len(n_windows)), n_sections)
    section_starts = (
        offsets[rows]
        + concat_ranges(np.zeros_like(n_sections), n_sections) * _SECTION_SIZE
    )
    section_ends = np.minimum(
        section_starts + _SECTION_SIZE, offsets[rows] + n_windows[rows]
    )

    for chunk in slice_by_size(
        np.diff(section_starts, append=len(data)), _SECTION_SIZE
    ):
        base_offset = section_starts[chunk][0]
        local_starts = section_starts[chunk] - base_offset
        local_ends = section_ends[chunk] - base_offset
        hashes = SubstringHashes(
            data[base_offset : base_offset + local_ends[-1] + window - 1]
        )
        positions = _anchor_positions(hashes, window)
        is_boundary = np.concatenate([[True], positions[1:] != positions[:-1], [True]])
        is_boundary[local_starts] = is_boundary[local_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        section_ids = np.searchsorted(local_starts, boundaries[:-1], side="right") - 1
        in_section = boundaries[:-1] < local_ends[section_ids]
        starts = boundaries[:-1][in_section]
        ends = boundaries[1:][in_section] + window - 1
        anchor_hashes = hashes.between(
            positions[starts], positions[starts] + _anchor_length(window)
        )
        phrase_rows = rows[chunk][section_ids[in_section]]
        yield Phrases(
            phrase_rows,
            base_offset + starts,
            ends - starts,
            anchor_hashes,
            hashes.between(starts, ends),
        )
