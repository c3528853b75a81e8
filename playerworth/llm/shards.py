"""Shuffle billions of small integer records as compressed blocks.

A Spark row adds about 20 bytes of shuffle overhead, several times the size of an n-gram's text. To amortize this, each
task partitions its records by target shard and emits one row per shard. Records are uint64 arrays of shape
`(fields, records)`.

The shard count grows with the data, so blocks would eventually shrink to a single record. To keep them large, a task
partitions into at most `FAN_OUT` blocks. With more shards, records are shuffled by shard range first, then repartitioned.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.llm.arrays import distinct, hash_records, mix64
from playerworth.llm.tasks import map_batches

SHARD_BLOCK_SCHEMA = "shard int, records binary"
RECORDS_PER_SHARD = 1_000_000
FAN_OUT = 256
MAX_TASKS = 100_000

_RECORD_BATCH_SIZE = 250_000
_UINT32_MAX = np.uint64(0xFFFFFFFF)
_NULL_ID_SENTINEL = -(2**63)

ShardFunction = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


def shard_count(
    spark: SparkSession, records: int, records_per_shard: int = RECORDS_PER_SHARD
) -> int:
    """Return the number of shards needed to stay within `records_per_shard`, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(records / records_per_shard)
    )


def as_records(*fields: np.ndarray) -> np.ndarray:
    """Stack equal-length integer arrays into a uint64 array of shape `(fields, records)`."""
    return np.stack(fields, dtype=np.uint64, casting="unsafe")


def pack_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, one byte plane at a time. The few values that overflow 32 bits are appended separately."""
    clipped = np.minimum(records, _UINT32_MAX).astype("<u4", order="C")
    planes = [field[byte::4] for field in clipped.view(np.uint8) for byte in range(4)]
    parts = [
        np.array(records.shape, "<u8"),
        *planes,
        records[records >= _UINT32_MAX].astype("<u8"),
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    blocks = [
        compressor.compress(part.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(blocks) + compressor.flush()


def unpack_records(packed: bytes) -> np.ndarray:
    """Decompress records serialized by `pack_records`."""
    data = zstandard.decompress(packed)
    num_fields, num_records = np.frombuffer(data, "<u8", 2).tolist()
    planes = np.frombuffer(data, np.uint8, 4 * num_fields * num_records, 16).reshape(
        num_fields, 4, num_records
    )
    clipped = np.empty((num_fields, 4 * num_records), np.uint8)
    for byte in range(4):
        clipped[:, byte::4] = planes[:, byte]
    records = clipped.view("<u4").astype(np.uint64)
    records[records == _UINT32_MAX] = np.frombuffer(
        data, "<u8", offset=16 + planes.size
    )
    return records


def build_shard_blocks(
    shard_ids: np.ndarray, records: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition records by `shard_ids` into `SHARD_BLOCK_SCHEMA` rows. `shards` is the total shard count."""
    return _partition_by_range(shard_ids, records, _range_sizes(shards)[0])


def map_shards(
    blocks_df: DataFrame,
    shards: int,
    shard_fn: ShardFunction,
    schema: str,
    divisible: bool = False,
) -> DataFrame:
    """Shuffle blocks by shard and call `shard_fn` with each shard's id and its records, in bounded-size chunks.

    If `divisible` is true, a skewed shard may be split across several tasks.
    """

    def repartition_range(
        range_size: int, _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_by_range(chunk[0], chunk[1:], range_size) for chunk in chunks
        )

    num_tasks = min(shards, MAX_TASKS)
    for range_size in _range_sizes(shards)[1:]:
        blocks_df = _shuffle_and_apply(
            blocks_df,
            num_tasks,
            partial(repartition_range, range_size),
            SHARD_BLOCK_SCHEMA,
            divisible=True,
        )
    return _shuffle_and_apply(blocks_df, num_tasks, shard_fn, schema, divisible)


def reduce_chunks(
    chunks: Iterable[np.ndarray], reduce_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Reduce all chunks with `reduce_fn`. Partial reductions bound memory use when every task emits the same key."""
    buffer, limit = [], 2 * RECORDS_PER_SHARD
    for chunk in chunks:
        buffer.append(chunk)
        if sum(records.shape[1] for records in buffer) > limit:
            buffer = [reduce_fn(np.concatenate(buffer, axis=1))]
            limit = max(limit, 2 * buffer[0].shape[1])
    buffer = [np.concatenate(buffer, axis=1)]
    return reduce_fn(buffer.pop())


def _range_sizes(shards: int) -> list[int]:
    """Return the number of shards covered by one block at each shuffle stage."""
    sizes = [1]
    while sizes[0] * FAN_OUT < shards:
        sizes.insert(0, sizes[0] * FAN_OUT)
    return sizes


def _partition_by_range(
    shard_ids: np.ndarray, records: np.ndarray, range_size: int
) -> pa.RecordBatch:
    if range_size > 1:
        records, shard_ids = as_records(shard_ids, *records), shard_ids // range_size
    sort_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[sort_order].astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    packed = [
        pack_records(records.take(indices, axis=1))
        for indices in np.split(sort_order, starts)[1:]
    ]
    return pa.record_batch(
        {"shard": shard_ids[starts], "records": pa.array(packed, pa.binary())}
    )


def _shuffle_and_apply(
    blocks_df: DataFrame,
    num_tasks: int,
    shard_fn: ShardFunction,
    schema: str,
    divisible: bool,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["records"], strict=True)
        )
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            yield from shard_fn(
                shard_id,
                _rebatch_records(
                    unpack_records(packed.as_py()) for _, packed in shard_rows
                ),
            )

    shuffled_df = (
        blocks_df.hint("rebalance", num_tasks, "shard")
        if divisible
        else blocks_df.repartition(num_tasks, "shard")
    )
    return shuffled_df.sortWithinPartitions("shard").transform(
        map_batches, process_partition, schema
    )


def _rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= _RECORD_BATCH_SIZE:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def add_up(records: np.ndarray) -> np.ndarray:
    """Sum the last field, grouping by all other fields."""
    unique_indices, group_ids = distinct(hash_records(records[:-1]))
    sums = records.take(unique_indices, axis=1)
    sums[-1] = 0
    np.add.at(sums[-1], group_ids, records[-1])
    return sums


def document_ids(block: pa.RecordBatch) -> np.ndarray:
    """Return a block's `doc_id` column as a uint64 record field, using the minimum long as a null sentinel."""
    return block["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy().view(np.uint64)


def restore_null_ids(df: DataFrame) -> DataFrame:
    """Convert the `doc_id` sentinel set by `document_ids` back to null."""
    return df.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)))


def build_document_blocks(
    doc_ids: np.ndarray, values: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pre-aggregate `values` by document and pack the partial sums into blocks for `sum_by_document`."""
    sums = add_up(as_records(doc_ids, values))
    return build_shard_blocks(
        mix64(sums[0]) % np.uint64(_document_shard_count(shards)),
        sums,
        _document_shard_count(shards),
    )


def sum_by_document(blocks_df: DataFrame, shards: int) -> DataFrame:
    """Merge the partial sums in `blocks_df` into one `total` per `doc_id`."""

    def sum_shard(_: int, chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(reduce_chunks(chunks, add_up).view(np.int64)), ["doc_id", "total"]
        )

    return restore_null_ids(
        map_shards(
            blocks_df,
            _document_shard_count(shards),
            sum_shard,
            "doc_id long, total long",
        )
    )


def _document_shard_count(shards: int) -> int:
    """Return a reduced shard count for per-document aggregation, since there are far fewer documents than words."""
    return math.ceil(shards / 4)
