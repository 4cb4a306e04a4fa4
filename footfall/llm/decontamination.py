"""Benchmark decontamination by q-gram lemma filtering and banded alignment (Rasmussen et al., 2006).

If a passage of n characters occurs with at most k edits, at least n + 1 - q(k + 1) of its q-grams match exactly, all
within k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are counted in a sliding window over
overlapping diagonal bands, and only passages that reach this threshold are aligned. The filter has no false
negatives, and the alignment removes all false positives.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    SubstringHashes,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    runs,
    find_true_runs,
)
from footfall.llm.characters import Characters, folded, text_chunks
from footfall.llm.corpus import share, text_or_empty
from footfall.operators.ranking import TotalOrder
from footfall.sources.scratch import IterationCheckpoint, materialize

# The benchmark is indexed and broadcast in blocks of this many characters.
BLOCK_CHARS = 500_000

_LEAKS = "doc_id long, item_id long, n_passages long, edits long"

_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 14
# Out-of-bounds sentinel, larger than any Unicode code point.
_OUTSIDE = 1 << 21


@dataclass(frozen=True)
class LeakCriteria:
    """Matching thresholds that define a benchmark leak.

    A passage is any substring of an item with length ``passage_chars``; a shorter item is a single passage.
    A document leaks an item if it contains a passage with at most ``error_rate`` edits per character, and fewer than
    one per ``q`` characters. Text is case-folded first, and each run of whitespace and punctuation becomes one space.

    Items shorter than ``min_chars`` produce fuzzy matches by chance, so they must match exactly on word boundaries.
    Short items with fewer than two words are not evidence of a leak. They are skipped and counted in a warning.
    """

    passage_chars: int = 64
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 32

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_chars <= self.passage_chars
            or self.error_rate < 0
        ):
            raise ValueError(
                "expected 0 < q <= min_chars <= passage_chars, and an error rate of 0 or more"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            np.floor(lengths * self.error_rate + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )


def _normalise_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated case-folded characters, with 0 between words, and each text's start and end offsets."""
    characters = Characters([text.casefold() for text in texts])
    symbols = characters.mapped(folded)
    keep_mask = symbols != 0
    keep_mask[1:] |= keep_mask[:-1]
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, characters.bounds[:-1], dtype=np.int32)
    )
    return symbols[keep_mask], offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1])


def _banded_edit_distance(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance between each pattern and any substring of its region.

    Each array column holds one pair. Pattern row ``i`` can align with the band of
    ``len(regions) - len(patterns) + 1`` region rows starting at ``i``.
    """
    band_width = len(regions) - len(patterns) + 1
    diagonals = np.arange(band_width, dtype=np.int16)[:, None]
    costs = np.zeros((band_width, len(lengths)), np.int16)
    for row, symbols in enumerate(patterns):
        next_costs = costs + (regions[row : row + band_width] != symbols)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        next_costs = np.minimum.accumulate(next_costs - diagonals) + diagonals
        costs = np.where(row < lengths, next_costs, costs)
    return costs.min(axis=0)


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Sort and deduplicate (text, passage, edits) columns by text and passage, keeping the lowest edit distance."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, runs(*matches[:2])[0]]


class _PassageIndex:
    """An inverted index from q-gram hashes to offsets in a block of concatenated benchmark items.

    A passage is identified by its start offset. A diagonal is a position in the texts minus a benchmark offset.
    """

    def __init__(
        self, item_ids: np.ndarray, texts: Sequence[str], criteria: LeakCriteria
    ):
        self.item_ids = item_ids
        self.q = criteria.q
        self.longest = criteria.passage_chars
        self.symbols, self.starts, self.ends = _normalise_texts(texts)
        sizes = self.ends - self.starts
        self.lengths = np.minimum(sizes, self.longest)
        is_long = sizes >= criteria.min_chars
        self.budgets = np.where(is_long, criteria.edits(self.lengths), 0)
        self.needed = self.lengths + 1 - self.q * (self.budgets + 1)
        self.least_needed = int(self.needed[is_long].min(initial=self.longest))
        # A band is two adjacent strips of this width, so any budget + 1 adjacent diagonals fit in one band.
        self.strip = int(self.budgets.max(initial=1))

        offsets = concat_ranges(self.starts[is_long], sizes[is_long] - self.q + 1)
        self.slot_bits = max(len(offsets).bit_length() + 4, 10)
        slots = self._slots(self.symbols)[offsets]
        self.places = offsets[np.argsort(slots, kind="stable")]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = lengths_to_offsets(self.slot_sizes).astype(np.int32)

        word_starts, _ = find_true_runs(self.symbols != 0)
        n_words = np.searchsorted(word_starts, self.ends) - np.searchsorted(
            word_starts, self.starts
        )
        short_items = np.flatnonzero(~is_long & (n_words > 1))
        hashes = SubstringHashes(self.symbols).between(
            self.starts[short_items], self.ends[short_items]
        )
        self.short_hashes, self.short_places = (
            np.sort(hashes),
            self.starts[short_items][np.argsort(hashes)],
        )
        self.short_word_counts = np.unique(n_words[short_items]).tolist()
        self.n_unsearched = int(np.count_nonzero(~is_long)) - len(short_items)

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        return (SubstringHashes(symbols).sliding(self.q) >> (64 - self.slot_bits)).view(
            np.int64
        )

    def _items(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, offsets, side="right") - 1

    def _windows(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first cell and the length of each run of passages that meet the q-gram threshold.

        ``cells`` must be sorted. Each encodes a shared q-gram as ``band * len(self.symbols) + offset``.
        """
        last_hits = cells[self.least_needed - 1 :]
        first_hits = np.flatnonzero(
            last_hits - cells[: len(last_hits)] <= self.longest - self.q
        )
        offsets = cells[first_hits] % len(self.symbols)
        band_starts = cells[first_hits] - offsets
        items = self._items(offsets)
        last_hits = first_hits + self.needed[items] - 1
        lengths = self.lengths[items]
        lows = np.maximum(
            cells.take(last_hits, mode="clip") + self.q - lengths,
            band_starts + self.starts[items],
        )
        highs = band_starts + np.minimum(offsets, self.ends[items] - lengths) + 1
        is_candidate = (last_hits < len(cells)) & (lows < highs)
        lows = lows[is_candidate]
        highs = highs[is_candidate]
        is_run_start = np.ones(len(lows), bool)
        is_run_start[1:] = lows[1:] > highs[:-1]
        return lows[is_run_start], highs[np.roll(is_run_start, -1)] - lows[is_run_start]

    def _bands(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate groups of adjacent passages that meet the q-gram threshold within a band.

        Each column holds one group: text index, first passage, first diagonal of the band and passage count.
        """
        slots = self._slots(symbols)
        hit_counts = self.slot_sizes.take(slots)
        positions = np.flatnonzero(hit_counts)
        hit_starts = self.slot_starts.take(slots[positions])
        hit_counts = hit_counts[positions]
        # Shift the text positions so that no window spans two texts and no band index is negative.
        n_symbols = len(self.symbols)
        band_width = 2 * self.strip
        shifts = (
            n_symbols
            + band_width
            + np.arange(len(starts)) * (self.longest + band_width)
        )
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, starts), append=len(positions))
        )
        group_size = max(self.longest // 4, 1)

        for chunk in slice_by_size(hit_counts, _HITS_AT_ONCE):
            chunk = slice(chunk.start, chunk.stop + self.longest + self.strip)
            offsets = self.places.take(
                concat_ranges(hit_starts[chunk], hit_counts[chunk])
            )
            cells = (
                np.repeat(positions[chunk], hit_counts[chunk]) - offsets
            ) // self.strip * n_symbols + offsets
            cells = np.concatenate([cells, cells - n_symbols])
            cells.sort()
            run_starts, run_lengths = self._windows(cells)
            n_groups = -(-run_lengths // group_size)
            group_offsets = (
                concat_ranges(np.zeros_like(n_groups), n_groups) * group_size
            )
            band, passage = np.divmod(
                np.repeat(run_starts, n_groups) + group_offsets, n_symbols
            )
            text_idx = (
                np.searchsorted(
                    starts + shifts,
                    band * self.strip + passage + self.longest + band_width,
                )
                - 1
            )
            n_passages = np.minimum(
                np.repeat(run_lengths, n_groups) - group_offsets, group_size
            )
            yield np.stack(
                [text_idx, passage, band * self.strip - shifts[text_idx], n_passages]
            )

    def _phrases(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield word n-grams whose hash matches a short item, in the same format as ``_bands``."""
        if not self.short_word_counts:
            return
        substrings, (word_starts, word_ends) = SubstringHashes(symbols), find_true_runs(
            symbols != 0
        )
        for n_words in self.short_word_counts:
            ends = word_ends[n_words - 1 :]
            hashes = substrings.between(word_starts[: len(ends)], ends)
            hit_starts = np.searchsorted(self.short_hashes, hashes)
            word_idx = np.flatnonzero(
                self.short_hashes.take(hit_starts, mode="clip") == hashes
            )
            hit_counts = (
                np.searchsorted(self.short_hashes, hashes[word_idx], side="right")
                - hit_starts[word_idx]
            )
            for chunk in slice_by_size(hit_counts, _HITS_AT_ONCE):
                passage = self.short_places[
                    concat_ranges(hit_starts[word_idx[chunk]], hit_counts[chunk])
                ]
                position = np.repeat(word_starts[word_idx[chunk]], hit_counts[chunk])
                text_idx = np.searchsorted(starts, position, side="right") - 1
                yield np.stack(
                    [text_idx, passage, position - passage, np.ones_like(text_idx)]
                )

    def leaks(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield the matched passage count and minimum edit distance for each document and item it leaks."""
        for chunk in text_chunks(texts):
            yield self._chunk_leaks(doc_ids, chunk)
            doc_ids = doc_ids[len(chunk) :]

    def _chunk_leaks(self, doc_ids: pa.Array, texts: Sequence[str]) -> pa.RecordBatch:
        symbols, starts, ends = _normalise_texts(texts)

        def align(
            text_idx: np.ndarray,
            offset: np.ndarray,
            diagonal: np.ndarray,
            lengths: np.ndarray,
        ) -> np.ndarray:
            rows = offset + np.arange(self.longest + 2 * self.strip - 1)[:, None]
            positions = rows + diagonal
            in_bounds = (starts[text_idx] <= positions) & (positions < ends[text_idx])
            regions = np.where(
                in_bounds, symbols.take(positions, mode="clip"), _OUTSIDE
            )
            return _banded_edit_distance(
                self.symbols.take(rows[: self.longest], mode="clip"), lengths, regions
            )

        best_matches = np.zeros((3, 0), np.int64)
        for candidates in chain(
            self._bands(symbols, starts), self._phrases(symbols, starts)
        ):
            for chunk in slice_by_size(candidates[-1], _BANDS_AT_ONCE):
                text_idx, passage, diagonal, counts = candidates[:, chunk]
                item_idx = self._items(passage)
                # The substring shared by all passages in a group gives a lower bound on their edit distances.
                lower_bound = align(
                    text_idx,
                    passage + counts - 1,
                    diagonal,
                    self.lengths[item_idx] - counts + 1,
                )
                counts = np.where(lower_bound <= self.budgets[item_idx], counts, 0)
                if counts.any():
                    text_idx, item_idx, diagonal = np.repeat(
                        [text_idx, item_idx, diagonal], counts, axis=1
                    )
                    passage = concat_ranges(passage, counts)
                    edits = align(text_idx, passage, diagonal, self.lengths[item_idx])
                    matches = np.stack([text_idx, passage, edits])[
                        :, edits <= self.budgets[item_idx]
                    ]
                    best_matches = _select_best_matches(
                        np.hstack([best_matches, matches])
                    )
        text_idx, passage, edits = best_matches
        item_idx = self._items(passage)
        run_starts, n_passages = runs(text_idx, item_idx)
        min_edits = np.minimum.reduceat(edits, run_starts)
        columns = [
            doc_ids.take(text_idx[run_starts]),
            self.item_ids[item_idx[run_starts]],
            n_passages,
            min_edits,
        ]
        return pa.record_batch(columns, ["doc_id", "item_id", "n_passages", "edits"])


def _broadcast_indexes(
    benchmark: DataFrame, criteria: LeakCriteria, block_chars: int
) -> Iterator[Broadcast]:
    """Deduplicate the benchmark items and yield one broadcast index per block.

    There is always at least one block. Excluding its last item, each has fewer than ``block_chars`` characters.
    """
    item_id = F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id")
    items = (
        benchmark.select(item_id, text_or_empty().alias("text"))
        .distinct()
        .withColumn("chars", F.length("text") + 1)
    )
    order = TotalOrder(items, ["item_id", "text"])
    char_offset = order.running_sum("chars") - F.col("chars")
    items = materialize(
        order.with_columns(block=F.floor(char_offset / block_chars)), "benchmark-blocks"
    )
    n_skipped = 0
    for block_idx in range(1 + (items.agg(F.max("block")).first()[0] or 0)):
        block = items.filter(F.col("block") == block_idx).toArrow()
        index = _PassageIndex(
            block["item_id"].to_numpy(), block["text"].to_pylist(), criteria
        )
        n_skipped += index.n_unsearched
        yield share(benchmark.sparkSession, index)
    if n_skipped:
        warnings.warn(f"benchmark items too short to search: {n_skipped}", stacklevel=2)


def _search_index(docs: DataFrame, index: Broadcast) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            matches
            for batch in batches
            for matches in index.value.leaks(batch["doc_id"], batch["text"])
        )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(search_partition, _LEAKS)


def _is_leaking(index: Broadcast) -> Column:
    def is_leaking(texts: pa.Array) -> pa.Array:
        flags = np.zeros(len(texts), bool)
        for matches in index.value.leaks(pa.array(np.arange(len(texts))), texts):
            flags[matches["doc_id"].to_numpy()] = True
        return pa.array(flags)

    return F.arrow_udf(is_leaking, "boolean")(text_or_empty())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row for each row of ``docs`` and each ``benchmark`` item (``item_id``, ``text``) that it leaks.

    The columns are ``doc_id``, ``item_id``, ``n_passages`` (matched passage count) and ``edits`` (minimum edit
    distance). Empty and null texts never match, and a null ``item_id`` is reported as -1. Duplicate items count
    once, while different texts with the same id are separate items. Documents are not shuffled: the benchmark is
    broadcast in blocks of at most ``block_chars`` characters plus one item, and ``docs`` is scanned once per block.
    """
    indexes = _broadcast_indexes(benchmark, criteria, block_chars)
    return reduce(
        DataFrame.unionByName, (_search_index(docs, index) for index in indexes)
    )


def drop_leaking(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would flag, preserving all columns.

    Rows are filtered without a shuffle. The remaining rows are checkpointed between benchmark blocks,
    so that no task ever holds more than one block.
    """
    checkpoint = IterationCheckpoint("without-leaks")
    for block_idx, index in enumerate(
        _broadcast_indexes(benchmark, criteria, block_chars)
    ):
        docs = (checkpoint.store(docs) if block_idx else docs).filter(
            ~_is_leaking(index)
        )
    return docs
