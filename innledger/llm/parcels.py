"""Shuffle large numbers of small records as a few compressed Arrow batches.

Spark spends microseconds and tens of bytes on every shuffled row, so all records in a chunk with the same
destination are packed into one row. To keep these payloads large when there are many buckets, each task
writes to at most `fan_out` destinations. Adjacent buckets then share a destination, whose task separates
them with a local sort. Another shuffle stage is added only if that would overload the task.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import find_run_starts
from innledger.parallelism import get_partition_count

Batches = Iterator[pa.RecordBatch]

FAN_OUT = 1024
MAX_BUCKETS_PER_DESTINATION = 64
_BUCKETS_PER_TASK = 4
# Records are packed once this many bytes are buffered.
_PACK_BUFFER_BYTES = 12 * 2**20
_PACKED_BATCH_SCHEMA = "address INT, parcel BINARY"


@dataclass(frozen=True)
class _ShuffleStage:
    """Maps `sharers` buckets to each destination and routes a record to one of `width` destinations around its final one."""

    sharers: int = 1
    width: int = 1

    def addresses(self, buckets: np.ndarray, lane: int) -> np.ndarray:
        """Return each record's destination address; `lane` selects one of the `width` destinations."""
        return buckets // self.sharers // self.width * self.width + lane % self.width


def bucketed(
    df: DataFrame,
    deal: Callable[[Batches], Batches],
    reducer: Callable[[int, Batches], Batches],
    n_buckets: int,
    schema: str,
    fan_out: int = FAN_OUT,
    max_buckets_per_destination: int = MAX_BUCKETS_PER_DESTINATION,
) -> DataFrame:
    """Map `df` to records with `deal`, shuffle them by bucket, and apply `reducer(bucket, records)` to each bucket.

    Records must have a `bucket` column with values in [0, `n_buckets`). Routing depends only on the bucket
    and the input partition, so it is deterministic across task retries. One shuffle handles up to
    `fan_out` * `max_buckets_per_destination` buckets, and each additional stage multiplies that by `fan_out`.
    """
    n_stages = 1
    while fan_out**n_stages * max_buckets_per_destination < n_buckets:
        n_stages += 1
    buckets_per_destination = ceil(n_buckets / fan_out**n_stages)
    first_stage, *later_stages = (
        _ShuffleStage(buckets_per_destination, fan_out**remaining)
        for remaining in reversed(range(n_stages))
    )
    n_partitions = max(
        get_partition_count(df.sparkSession),
        ceil(n_buckets / max(buckets_per_destination, _BUCKETS_PER_TASK)),
    )

    def shuffle_by_address(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartitionById(
            n_partitions, F.expr(f"address % {n_partitions}")
        ).sortWithinPartitions("address")

    def reduce_buckets(batches: Batches) -> Batches:
        for bucket, records in _unpack_by_address(batches):
            yield from reducer(bucket, records)
            pa.default_memory_pool().release_unused()

    packed_df = shuffle_by_address(
        df.mapInArrow(
            partial(_partition_and_pack, deal=deal, hop=first_stage),
            _PACKED_BATCH_SCHEMA,
        )
    )
    for stage in later_stages:
        packed_df = shuffle_by_address(
            packed_df.mapInArrow(
                partial(_repack_batches, hop=stage), _PACKED_BATCH_SCHEMA
            )
        )
    if buckets_per_destination > 1:
        packed_df = packed_df.mapInArrow(
            partial(_repack_batches, hop=_ShuffleStage()), _PACKED_BATCH_SCHEMA
        ).sortWithinPartitions("address")
    return packed_df.mapInArrow(reduce_buckets, schema)


def _partition_and_pack(
    batches: Batches, deal: Callable[[Batches], Batches], hop: _ShuffleStage
) -> Batches:
    for records in coalesce_batches(deal(batches), _PACK_BUFFER_BYTES):
        yield from _pack_records(records, hop, lane=TaskContext.get().partitionId())


def _repack_batches(batches: Batches, hop: _ShuffleStage) -> Batches:
    for address, unpacked_batches in _unpack_by_address(batches):
        for records in coalesce_batches(unpacked_batches, _PACK_BUFFER_BYTES):
            yield from _pack_records(records, hop, lane=address)


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate small batches into batches of about `target_bytes` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_records(records: pa.RecordBatch, hop: _ShuffleStage, lane: int) -> Batches:
    if not len(records):
        return
    addresses = hop.addresses(records["bucket"].to_numpy(), lane)
    order = np.argsort(addresses, kind="stable")
    run_starts = find_run_starts(addresses[order])
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    payloads = []
    for row_indices in np.split(order, run_starts[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_batch(records.take(row_indices))
        payloads.append(sink.getvalue().to_pybytes())
    yield pa.record_batch(
        {"address": addresses[order[run_starts]].astype(np.int32), "parcel": payloads}
    )


def _unpack_by_address(batches: Batches) -> Iterator[tuple[int, Batches]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    packed_rows = (
        row
        for batch in batches
        for row in zip(batch["address"].to_pylist(), batch["parcel"], strict=True)
    )
    for address, rows in groupby(packed_rows, itemgetter(0)):
        yield address, (
            pa.ipc.open_stream(row[1].as_buffer(), options=options).read_next_batch()
            for row in rows
        )
