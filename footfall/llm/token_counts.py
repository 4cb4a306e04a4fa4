"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without producing token ids.

Every merge combines two symbols into one, so the count is the number of initial symbols minus the number of merges.
SentencePiece provides the vocabulary and normalisation; this module implements the merging.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.characters import text_chunks, utf8_bytes
from footfall.llm.corpus import share, text_or_empty

# SentencePiece represents a space with this character.
_SPACE_SYMBOL = "▁"

_CHUNK_BYTES = 1 << 21
_MAX_CACHED_SEGMENTS = 1_000_000
_MAX_CACHED_SEGMENT_LENGTH = 32
_VALIDATION_TEXT = "Unbelievably,  misconfigured tokenisers\tmiscount 1234 naïve Zwischenüberschriften (例えば) 🦉."


def merge_symbols(segment: str, ranks: Mapping[str, float]) -> tuple[int, list[str]]:
    """Merge the lowest-ranked pair of adjacent symbols, leftmost first, until no pair is in the vocabulary.

    Returns the number of merges and the characters left unmerged.
    """
    n = len(segment)
    # The symbol starting at i ends at next_start[i], which is -1 once it has been merged into its left neighbour.
    next_start = [*range(1, n + 1), -1]
    prev_start = list(range(-1, n))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(n - 1)
        if (pair := segment[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        n_merges += 1
        left_start = prev_start[start]
        right_end = next_start[end]
        if left_start >= 0 and (pair := segment[left_start:end]) in ranks:
            heapq.heappush(heap, (ranks[pair], left_start, start, end))
        if right_end >= 0 and (pair := segment[start:right_end]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, end, right_end))
    return n_merges, [char for i, char in enumerate(segment) if next_start[i] == i + 1]


class TokenCounter:
    """Token counter that matches a SentencePiece BPE model with byte fallback, excluding BOS and EOS tokens."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        self._ranks = {
            model.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        # No merge can span two bytes that are never adjacent in a vocabulary piece, so the text can be split into
        # independent segments there. UTF-8 continuation bytes always stay with their leading byte.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in self._ranks for pair in pairwise(piece.encode())
        }:
            self._joinable[pair] = True
        self._remembered: dict[str, int] = {}
        if self.count([_VALIDATION_TEXT])[0] != len(model.encode(_VALIDATION_TEXT)):
            raise ValueError(
                f"{model_path} is not a byte-pair model with byte fallback"
            )

    def _count_segment(self, segment: str) -> int:
        n_merges, unmerged = merge_symbols(segment, self._ranks)
        # Byte fallback: an out-of-vocabulary character counts as one initial symbol per byte.
        n_symbols = len(segment) + sum(
            [len(char.encode()) - 1 for char in unmerged if char not in self._ranks]
        )
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._remembered[segment] = n_symbols - n_merges
        return n_symbols - n_merges

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Each distinct segment is merged once, and short segments are cached."""
        if len(self._remembered) > _MAX_CACHED_SEGMENTS:
            self._remembered.clear()
        normalised = [
            self._model.normalize(text).replace(_SPACE_SYMBOL, " ") for text in texts
        ]
        data, text_offsets = utf8_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        get_cached = self._remembered.get
        counts = np.array(
            [
                get_cached(segment) or self._count_segment(segment)
                for segment in segments.dictionary.to_numpy(False)
            ],
            int,
        )
        return np.diff(
            lengths_to_offsets(counts[segments.indices.to_numpy()])[
                np.searchsorted(boundaries, text_offsets)
            ]
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens`` using the SentencePiece model at ``model_path``, which only needs to exist on the driver.

    Null and empty texts have zero tokens. Strings such as ``</s>`` are treated as plain text, and nothing is truncated.
    """
    counter = share(docs.sparkSession, TokenCounter(model_path))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    counter.value.count(chunk)
                    for chunk in text_chunks(texts, _CHUNK_BYTES)
                ]
            )
        )

    return docs.withColumn(
        "n_tokens", F.arrow_udf(count_batch, "long")(text_or_empty())
    )
