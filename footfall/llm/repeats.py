"""Suffix-array deduplication: remove long substrings that already occur in an earlier document.

The corpus is too large for a single index, so it is partitioned by content. Texts are split into phrases such that
equal substrings fall in phrases with the same anchor, and each anchor maps to one of many small indexes.

1. Shuffle only the anchor hashes to find the phrases that share an anchor with another document.
2. Deduplicate those phrases and shuffle them to their index. Interval expansion on the Burrows-Wheeler transform
   finds the suffixes with a common prefix of the minimum length, which gives each substring's earliest document.
3. Join the matches back to the texts and remove the duplicate ranges.

Across documents, hashes only select candidates; every match is verified on the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    SubstringHashes,
    is_first_in_group,
    slice_by_size,
    concat_ranges,
    runs,
    mix64,
    find_true_runs,
)
from footfall.llm.bwt import min_owner_per_window
from footfall.llm.characters import utf8_bytes
from footfall.llm.corpus import deduplicate_by_id, settle, text_or_empty
from footfall.llm.packets import group_records, coalesce_arrays
from footfall.llm.phrases import split_into_phrases, max_phrase_length
from footfall.operators.skew import skew_join_summary
from footfall.session import get_shuffle_partitions

# An anchor with more phrases than this is a hot key: its phrases are split into single windows, each its own anchor.
CROWDED_ANCHOR = 1024

# An anchor that a task sees this many times within a few megabytes is assumed to be shared, with no further check.
_PLAINLY_SHARED = 8
_CORPUS_BYTES_PER_BUCKET = 8 << 20
_INDEX_SYMBOLS = 60_000
# Padding byte that never occurs in valid UTF-8.
_FILLER = 0xFF

_SIGHTING = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("salt", "u4"),
        ("is_shared", "?"),
    ]
)
_CLEANED = "removed array<struct<start: long, end: long>>, kept binary"


def _phrase_dtype(window: int) -> np.dtype:
    position_fields = [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i2"),
    ]
    return np.dtype(
        [
            *position_fields,
            ("is_crowded", "?"),
            ("is_copy", "?"),
            ("text", "u1", (max_phrase_length(window),)),
        ]
    )


def _build_records(
    dtype: np.dtype, key: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    records = np.zeros(len(key), dtype)
    for name, values in {"key": key, **fields}.items():
        records[name] = values
    return records


def _hash_positions(records: np.ndarray) -> np.ndarray:
    """Hash ``doc_id`` and ``start`` to evenly distribute records that can go to any bucket."""
    return mix64(
        mix64(records["doc_id"].astype(np.uint64)) + records["start"].astype(np.uint64)
    )


def _with_deterministic_order(docs: DataFrame) -> DataFrame:
    """Sort each partition so task retries are deterministic: bucket assignment depends on how documents are batched."""
    return docs.sortWithinPartitions("doc_id")


def _find_shared_phrases(
    texts: DataFrame, window: int, bucket_bits: int, anchor_bits: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``anchor`` for every phrase whose anchor also occurs in another document.

    The result may include a few false positives.
    """
    anchor_mask = np.uint64(2**64 - 2 ** (64 - anchor_bits))

    def extract_occurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        doc_ids, (data, offsets) = batch["doc_id"].to_numpy(), utf8_bytes(batch["text"])
        for rows, starts, _, anchors, hashes in split_into_phrases(
            data, offsets, window
        ):
            records = _build_records(
                _SIGHTING,
                anchors & anchor_mask,
                doc_id=doc_ids[rows],
                start=starts - offsets[rows],
            )
            yield records.compress(is_first_in_group(hashes, rows))

    def salt_hot_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Salt frequent anchors, leaving one occurrence unsalted to mark the anchor as shared in its own bucket."""
        for chunk in coalesce_arrays(
            records for batch in batches for records in extract_occurrences(batch)
        ):
            chunk = chunk.take(np.argsort(chunk["key"]))
            run_starts, counts = runs(chunk["key"])
            chunk["is_shared"] = np.repeat(counts >= _PLAINLY_SHARED, counts)
            salts = np.where(chunk["is_shared"], _hash_positions(chunk) >> 32, 0)
            salts[run_starts] = 0
            chunk["salt"] = salts
            chunk["key"] ^= salts << 32
            yield chunk

    def filter_shared_anchors(records: np.ndarray) -> pa.Table:
        records["key"] ^= records["salt"].astype(np.uint64) << 32
        records = records.take(np.argsort(records["key"]))
        run_starts, counts = runs(records["key"])
        is_shared = records["is_shared"] | (
            records["doc_id"] != np.repeat(records["doc_id"][run_starts], counts)
        )
        records = records.compress(
            np.repeat(np.logical_or.reduceat(is_shared, run_starts), counts)
        )
        anchors = (records["key"] >> (64 - anchor_bits)).astype(np.int64)
        return pa.table(
            {
                "doc_id": records["doc_id"].copy(),
                "start": records["start"].copy(),
                "anchor": anchors,
            }
        )

    schema = "doc_id long, start int, anchor long"
    return group_records(
        _with_deterministic_order(texts),
        salt_hot_anchors,
        _SIGHTING,
        bucket_bits,
        filter_shared_anchors,
        schema,
    )


def _group_phrases_by_document(shared_phrases: DataFrame) -> DataFrame:
    """Collect each document's shared phrase offsets as ``starts``, and the subset with a hot anchor as ``crowded``."""
    hot_anchors = (
        shared_phrases.groupBy("anchor").count().where(F.col("count") > CROWDED_ANCHOR)
    )
    flagged_phrases = skew_join_summary(
        shared_phrases, hot_anchors, "anchor", "left"
    ).select("doc_id", "start", "count")
    return (
        flagged_phrases.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.when(F.col("count").isNotNull(), F.col("start"))).alias(
                "crowded"
            ),
        )
    )


def _to_global_offsets(local_offsets: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
    """Convert lists of per-text offsets to offsets into the concatenated byte buffer."""
    return (
        np.repeat(
            text_offsets[:-1], local_offsets.value_lengths().fill_null(0).to_numpy()
        )
        + local_offsets.flatten().to_numpy()
    )


def _extract_phrases(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield the candidate phrases in a batch of documents, including their bytes."""
    doc_ids, (data, offsets) = batch["doc_id"].to_numpy(), utf8_bytes(batch["text"])
    flags = np.zeros(len(data), np.uint8)
    flags[_to_global_offsets(batch["starts"], offsets)] = 1
    flags[_to_global_offsets(batch["crowded"], offsets)] = 2
    columns = np.arange(max_phrase_length(window))
    for phrases in split_into_phrases(data, offsets, window):
        is_candidate = flags[phrases.starts] > 0
        rows, starts, lengths, anchors, _ = (values[is_candidate] for values in phrases)
        text = np.where(
            columns < lengths[:, None],
            data.take(starts[:, None] + columns, mode="clip"),
            _FILLER,
        )
        position_fields = {
            "doc_id": doc_ids[rows],
            "start": starts - offsets[rows],
            "length": lengths,
        }
        yield _build_records(
            _phrase_dtype(window),
            anchors,
            **position_fields,
            is_crowded=flags[starts] == 2,
            text=text,
        )


def _deduplicate_phrases(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per distinct phrase, from its earliest document, and all duplicates in later documents."""
    text = np.ascontiguousarray(phrases["text"])
    encoded = pa.Array.from_buffers(
        pa.binary(text.shape[1]), len(text), [None, pa.py_buffer(text.ravel())]
    )
    phrase_ids = encoded.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(phrase_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, phrase_ids, phrases["doc_id"].copy())
    is_duplicate = phrases["doc_id"] > min_doc_ids[phrase_ids]
    original_indices = np.empty_like(min_doc_ids)
    original_indices[phrase_ids[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return phrases.take(original_indices), phrases.compress(is_duplicate)


def _mark_as_duplicates(phrases: np.ndarray) -> np.ndarray:
    """Flag phrases as duplicates. They need no indexing, so clear their bytes and spread them across buckets."""
    phrases["key"], phrases["is_copy"], phrases["text"] = (
        _hash_positions(phrases) << 32,
        True,
        _FILLER,
    )
    return phrases


def _explode_windows(phrases: np.ndarray, window: int) -> np.ndarray:
    """Explode phrases into one record per window, using the hash of the whole window as its anchor."""
    counts = phrases["length"] - window + 1
    offsets = concat_ranges(np.zeros(len(phrases), np.int64), counts)
    windows = np.repeat(phrases, counts)
    text = np.take_along_axis(
        windows["text"], offsets[:, None] + np.arange(window), axis=1
    )
    starts = np.arange(len(text)) * window
    windows["key"] = SubstringHashes(text.ravel()).between(starts, starts + window)
    windows["start"] += offsets
    windows["length"], windows["text"][:, :window], windows["text"][:, window:] = (
        window,
        text,
        _FILLER,
    )
    return windows


def _combine_map_side(phrases: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Deduplicate a task's phrases and split hot anchors before the shuffle to avoid skew."""
    distinct, duplicates = _deduplicate_phrases(phrases)
    yield from (
        distinct.compress(~distinct["is_crowded"]),
        _mark_as_duplicates(duplicates),
    )
    hot_phrases = distinct.compress(distinct["is_crowded"])
    hot_phrases = hot_phrases.take(np.argsort(hot_phrases["key"]))
    for chunk in slice_by_size(hot_phrases["length"] - window + 1, _INDEX_SYMBOLS):
        distinct, duplicates = _deduplicate_phrases(
            _explode_windows(hot_phrases[chunk], window)
        )
        yield from (distinct, _mark_as_duplicates(duplicates))


def _window_runs(
    phrases: np.ndarray, offsets: np.ndarray | int, counts: np.ndarray
) -> pa.Table:
    starts = (phrases["start"] + offsets).astype(np.int32)
    return pa.table(
        {
            "doc_id": phrases["doc_id"].copy(),
            "start": starts,
            "count": counts.astype(np.int32),
        }
    )


def _match_bucket(phrases: np.ndarray, window: int) -> Iterator[pa.Table]:
    """Yield the runs of windows in a bucket's phrases that also occur in an earlier document."""
    distinct, new_duplicates = _deduplicate_phrases(
        phrases.compress(~phrases["is_copy"])
    )
    for duplicates in (new_duplicates, phrases.compress(phrases["is_copy"])):
        yield _window_runs(duplicates, 0, duplicates["length"] - window + 1)

    order = np.argsort(distinct["key"])
    run_starts, sizes = runs(distinct["key"][order])
    run_starts = run_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    symbol_offsets = np.concatenate([[0], np.cumsum(distinct["length"][order] + 1)])
    for chunk in slice_by_size(
        symbol_offsets[run_starts + sizes] - symbol_offsets[run_starts], _INDEX_SYMBOLS
    ):
        indexed = distinct.take(order[concat_ranges(run_starts[chunk], sizes[chunk])])
        min_doc_ids = min_owner_per_window(
            indexed["text"], indexed["length"], indexed["doc_id"], window
        )
        starts, ends = find_true_runs(
            (min_doc_ids < indexed["doc_id"][:, None]).ravel()
        )
        rows, offsets = np.divmod(starts, min_doc_ids.shape[1])
        yield _window_runs(indexed.take(rows), offsets, ends - starts)


def _find_repeated_windows(
    candidate_docs: DataFrame, window: int, bucket_bits: int
) -> DataFrame:
    """Return, per document, the ``starts`` and ``counts`` of runs of windows that also occur in an earlier document."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in coalesce_arrays(
            records for batch in batches for records in _extract_phrases(batch, window)
        ):
            yield from _combine_map_side(chunk, window)

    def reduce_bucket(bucket: np.ndarray) -> pa.Table:
        return pa.concat_tables(_match_bucket(bucket, window)).combine_chunks()

    schema = "doc_id long, start int, count int"
    matches = group_records(
        _with_deterministic_order(candidate_docs),
        map_partition,
        _phrase_dtype(window),
        bucket_bits,
        reduce_bucket,
        schema,
    )
    by_document = matches.repartition("doc_id").groupBy("doc_id")
    doc_runs = by_document.agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return doc_runs.select(
        "doc_id",
        F.col("runs.start").alias("starts"),
        F.col("runs.count").alias("counts"),
    )


def _remove_windows(text: bytes, window_starts: np.ndarray, window: int) -> dict:
    """Remove the windows at ``window_starts`` and their other occurrences in the text, deduplicated upstream."""
    if not len(window_starts):
        return {"removed": [], "kept": text}
    is_repeated = np.zeros(len(text) - window + 1, bool)
    is_repeated[window_starts] = True
    if not is_repeated.all():
        hashes = SubstringHashes(np.frombuffer(text, np.uint8)).sliding(window)
        is_repeated = pd.Index(hashes).isin(hashes[is_repeated])
    starts, ends = find_true_runs(is_repeated)
    ends = ends + window - 1
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    cleaned_text = b"".join(
        text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
    )
    return {
        "removed": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "kept": cleaned_text,
    }


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, the input size ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept`` bytes, which
    are binary because a range may split a character. Matches are computed on the original input and never span
    documents. Repeats within the first document containing a substring are retained. Nothing is removed from null or
    empty texts, or from those shorter than ``min_length``.
    """
    if not 2 <= min_length <= 500:
        raise ValueError("min_length must lie between 2 and 500")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = texts.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bucket_bits = max(
        n_bytes // _CORPUS_BYTES_PER_BUCKET,
        2 * get_shuffle_partitions(docs.sparkSession),
    ).bit_length()
    # At this hash width, about 1 in 250 anchors is a false positive, which only costs an extra comparison.
    anchor_bits = min(max(n_bytes.bit_length() + 4, bucket_bits), 63)

    shared_phrases = settle(
        _find_shared_phrases(texts, min_length, bucket_bits, anchor_bits),
        "shared-phrases",
    )
    candidates = settle(_group_phrases_by_document(shared_phrases), "wanted-phrases")
    repeated_windows = settle(
        _find_repeated_windows(
            texts.join(candidates, "doc_id"), min_length, bucket_bits
        ),
        "repeated-windows",
    )

    def clean_batch(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        rows = []
        for text, run_starts, run_lengths in zip(texts, starts, counts):
            window_starts = (
                concat_ranges(
                    run_starts.values.to_numpy(), run_lengths.values.to_numpy()
                )
                if run_starts.is_valid
                else ()
            )
            rows.append(_remove_windows(text.as_py(), window_starts, min_length))
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            rows, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
        )

    cleaned = F.arrow_udf(clean_batch, _CLEANED)("text", "starts", "counts").alias(
        "cleaned"
    )
    result = texts.join(repeated_windows, "doc_id", "left").select(
        "doc_id", F.length("text").alias("n_bytes"), cleaned
    )
    return result.select("doc_id", F.col("n_bytes").cast("long"), "cleaned.*")
