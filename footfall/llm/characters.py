"""Represent a batch of texts as one array of code points or bytes, for vectorised processing inside a task."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    SubstringHashes,
    lengths_to_offsets,
    slice_by_size,
    find_true_runs,
)


def text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 18) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks of about ``chunk_bytes``, to bound a task's memory usage."""
    for chunk_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, chunk_bytes
    ):
        yield texts[chunk_slice].to_pylist()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def folded(character: str) -> int:
    """Return the lowercase code point of a letter, number or combining mark, and 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


class Characters:
    """The code points of a batch of texts, each terminated by a newline. Text ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint32) -> np.ndarray:
        """Apply ``func`` to every character through a lookup table, calling it once per distinct character."""
        counts = np.bincount(self.codes[self.codes > 127], minlength=128)
        counts[:128] = 1
        distinct_codes = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_codes] = [
            func(chr(code)) for code in distinct_codes.tolist()
        ]
        return lookup_table.take(self.codes)


class Words:
    """A batch of texts tokenised into lowercase runs of letters and digits.

    Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are code point
    offsets into the concatenated texts, where text ``i`` starts at ``text_starts[i]``. Every word has a separator
    on both sides.
    """

    def __init__(self, texts: Sequence[str]):
        characters = Characters(["", *texts])
        folded_codes = characters.mapped(folded)
        self.text_starts = characters.bounds[1:]
        self.starts, self.ends = find_true_runs(folded_codes != 0)
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.substrings = SubstringHashes(folded_codes)
        self.hashes = self.substrings.between(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
