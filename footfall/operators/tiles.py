"""An equivalent of SQL's ``ntile`` that does not sort or shuffle the input rows.

Only the last row of each tile has to be found; rows are assigned by comparison with these boundaries.
A histogram of the measure locates the tie group containing each boundary, and successively finer histograms
of that group's IDs refine it. Each histogram takes one scan, and 64-bit IDs need at most seven,
regardless of their distribution.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ID histogram has about 2**_BUCKET_BITS buckets, or one per ID for spans of up to _SMALL_SPAN_IDS rows.
_BUCKET_BITS = 10
_SMALL_SPAN_IDS = 8192


class _Bucket(NamedTuple):
    """A histogram bucket with its ``label``, ID range and row count (``size``)."""

    label: int
    first_id: int
    last_id: int
    size: int


class _RankSpan(NamedTuple):
    """Consecutively ranked rows whose ``measure`` equals ``value`` and whose IDs fall within ``bucket``."""

    measure: str
    value: int
    bucket: _Bucket

    def finer_label(self, key: str) -> Column:
        """Return the row's bucket label in a finer histogram of this span, or null for rows outside it."""
        _, first_id, last_id, size = self.bucket
        shift = (
            0
            if size <= _SMALL_SPAN_IDS
            else max((last_id - first_id).bit_length() - _BUCKET_BITS, 0)
        )
        in_span = (F.col(self.measure) == self.value) & F.col(key).between(
            first_id, last_id
        )
        return F.when(in_span, F.shiftright(key, shift))


class _TileBoundary(NamedTuple):
    """The last row of a tile, at rank ``place`` within ``span``. It may be moved up to ``slack`` rows later."""

    span: _RankSpan
    place: int
    slack: int

    @property
    def is_settled(self) -> bool:
        """Whether the end of the span can be used as the boundary without further refinement."""
        bucket = self.span.bucket
        return (
            bucket.size - self.place <= self.slack or bucket.first_id == bucket.last_id
        )

    def is_passed(self, key: str) -> Column:
        """Return a predicate matching rows that rank after the entire span."""
        measure = F.col(self.span.measure)
        value = self.span.value
        return (measure < value) | (
            (measure == value) & (F.col(key) > self.span.bucket.last_id)
        )


def _build_histograms(
    df: DataFrame, key: str, labels: Sequence[Column]
) -> list[list[_Bucket]]:
    """Build a histogram per expression in ``labels`` in one scan, with buckets ascending and nulls excluded."""
    labelled = df.select(
        key, F.posexplode(F.array(*labels)).alias("histogram", "label")
    ).dropna()
    buckets = labelled.groupBy("histogram", "label").agg(
        F.min(key), F.max(key), F.count("*")
    )
    histograms = [[] for _ in labels]
    for index, *bucket in sorted(buckets.collect()):
        histograms[index].append(_Bucket(*bucket))
    return histograms


def _find_bucket(histogram: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the row at the 1-based ``rank``, and that row's rank within the bucket."""
    for bucket in histogram:
        if rank <= bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("the table changed between two scans")


def _initial_boundaries(
    measure: str, ties: Sequence[_Bucket], num_tiles: int, tolerance: float
) -> list[_TileBoundary]:
    """Locate the boundary of every tile except the last within its tie group."""
    total = sum(tie.size for tie in ties)
    base_size, remainder = divmod(total, num_tiles)
    ends = (
        _find_bucket(ties[::-1], tile * base_size + min(tile, remainder))
        for tile in range(1, min(num_tiles, total))
    )
    return [
        _TileBoundary(_RankSpan(measure, tie.label, tie), rank, int(tolerance * total))
        for tie, rank in ends
    ]


def _refine_boundaries(
    df: DataFrame, key: str, boundaries: Sequence[_TileBoundary]
) -> list[_TileBoundary]:
    """Narrow each boundary's span to one bucket of a finer histogram."""
    spans = list(dict.fromkeys(boundary.span for boundary in boundaries))
    histograms = dict(
        zip(
            spans, _build_histograms(df, key, [span.finer_label(key) for span in spans])
        )
    )
    refined = []
    for boundary in boundaries:
        bucket, rank = _find_bucket(histograms[boundary.span], boundary.place)
        refined.append(
            _TileBoundary(boundary.span._replace(bucket=bucket), rank, boundary.slack)
        )
    return refined


def ntile_columns(
    df: DataFrame,
    measures: Sequence[str],
    key: str,
    num_tiles: int,
    tolerance: float = 0.0,
) -> list[Column]:
    """Return a 1-based tile column per integer measure, ordered by the measure descending, then the unique ID ``key``.

    Tile sizes differ by at most one, with larger tiles first. Rows with a null measure are not ranked and get null.
    ``tolerance`` lets each boundary fall later by up to that fraction of the rows, which skips the final scans.

    ``df`` is scanned several times, so materialize it first. One row per distinct value of a measure is collected
    to the driver, which suits days and counts: n events yield at most sqrt(2n) distinct per-user counts.
    """
    histograms = _build_histograms(df, key, [F.col(measure) for measure in measures])
    boundaries = [
        b
        for measure, ties in zip(measures, histograms)
        for b in _initial_boundaries(measure, ties, num_tiles, tolerance)
    ]
    while unresolved := [b for b in boundaries if not b.is_settled]:
        boundaries = [b for b in boundaries if b.is_settled] + _refine_boundaries(
            df, key, unresolved
        )
    columns = {measure: F.when(F.col(measure).isNotNull(), 1) for measure in measures}
    for boundary in boundaries:
        columns[boundary.span.measure] += boundary.is_passed(key).cast("int")
    return list(columns.values())
