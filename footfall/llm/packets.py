"""Group billions of small records by a hashed key, packing many records into each shuffled row."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import runs
from footfall.session import get_shuffle_partitions

# Maximum number of key bits that one shuffle partitions on. Limiting the fan-out avoids tiny packets.
BITS_PER_SHUFFLE = 12

_PACKETS = "bucket int, n_records long, headers binary, texts binary"
_PILE_BYTES = 8 << 20


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce record arrays into fewer, larger arrays, never yielding an empty one."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _PILE_BYTES:
            yield _concat_records(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _concat_records(buffer)


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _header_bytes(dtype: np.dtype) -> int:
    """Return the size of a record in bytes, excluding ``text``, which must be the last field if present."""
    return dtype.fields["text"][1] if "text" in dtype.fields else dtype.itemsize


def _pack(records: np.ndarray, bucket_bits: int) -> pa.RecordBatch:
    """Bucket records by the top ``bucket_bits`` bits of their key and compress each bucket into one packet.

    Headers are byte-transposed because numeric fields compress better that way. Text compresses best as is.
    """
    records = records.take(np.argsort(records["key"]))
    buckets = (records["key"] >> (64 - bucket_bits)).astype(np.int32)
    starts, counts = runs(buckets)
    groups = np.split(records.view(np.uint8).reshape(len(records), -1), starts[1:])
    header_size = _header_bytes(records.dtype)
    headers = [
        pa.compress(group[:, :header_size].T.tobytes(), "zstd", asbytes=True)
        for group in groups
    ]
    texts = [
        pa.compress(group[:, header_size:].tobytes(), "zstd", asbytes=True)
        for group in groups
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "n_records": counts,
            "headers": headers,
            "texts": texts,
        }
    )


def _unpack(
    packets: pa.RecordBatch | pa.Table, dtype: np.dtype
) -> Iterator[np.ndarray]:
    def decompress(compressed: bytes, n_rows: int, n_columns: int) -> np.ndarray:
        data = pa.decompress(compressed, n_rows * n_columns, "zstd", asbytes=True)
        return np.frombuffer(data, np.uint8).reshape(n_rows, n_columns)

    header_size = _header_bytes(dtype)
    for count, headers, texts in zip(
        *(packets[name].to_pylist() for name in ("n_records", "headers", "texts"))
    ):
        yield np.hstack(
            [
                decompress(headers, header_size, count).T,
                decompress(texts, count, dtype.itemsize - header_size),
            ]
        ).ravel().view(dtype)


def group_records(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    dtype: np.dtype,
    bucket_bits: int,
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map ``df`` to records, group them by the top ``bucket_bits`` bits of ``key``, and reduce each group."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack(records, min(bucket_bits, BITS_PER_SHUFFLE))
            for records in coalesce_arrays(map_fn(batches))
        )

    def make_repacker(n_bits: int) -> Callable:
        def repack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pack(records, n_bits)
                for records in coalesce_arrays(
                    array for batch in batches for array in _unpack(batch, dtype)
                )
            )

        return repack_partition

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return reduce_fn(_concat_records(list(_unpack(bucket, dtype))))

    packets_df = df.mapInArrow(pack_partition, _PACKETS)
    for current_bits in range(BITS_PER_SHUFFLE, bucket_bits, BITS_PER_SHUFFLE):
        rebalanced_df = packets_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        packets_df = rebalanced_df.mapInArrow(
            make_repacker(min(current_bits + BITS_PER_SHUFFLE, bucket_bits)), _PACKETS
        )
    partitioned_df = packets_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)
