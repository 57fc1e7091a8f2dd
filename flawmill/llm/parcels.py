"""Group records that are too numerous and too small to shuffle as individual Spark rows, e.g. one per corpus word.

Shuffling a Spark row costs tens of bytes and a microsecond. Instead, all records in a batch that share a
destination are serialized into a single compressed row, a *packed batch*. When there are too many groups for that
to be efficient, records are routed through several ``fan_out``-way shuffles, so packed batches stay large at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from flawmill.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    mark_run_starts,
    to_bytes,
)
from flawmill.llm.tasks import Batches, map_batches
from flawmill.operators.frames import get_shuffle_partitions

_PACKED_BATCH_SCHEMA = pa.schema(
    {"address": pa.int32(), "n_records": pa.int64(), "content": pa.binary()}
)


def map_record_groups(
    df: DataFrame,
    steps: Sequence[Callable[[Batches], Batches]],
    record_schema: pa.Schema,
    output_schema: pa.Schema,
    *,
    n_groups: int,
    batch_records: int,
    fan_out: int,
) -> DataFrame:
    """Apply ``steps`` in order, shuffling the records by group between consecutive steps.

    The first step receives a partition's rows, and each later step receives one group's records in batches of
    about ``batch_records``. The last step returns rows matching ``output_schema``. ``record_schema`` consists of
    64-bit integer columns followed by one string column; the first column is the group ID, in ``[0, n_groups)``.
    Every step must produce the same records on a task retry, and the first must also produce the same batches.
    """
    spans = [1]
    while spans[0] * fan_out < n_groups:
        spans.insert(0, spans[0] * fan_out)

    def apply_first_step(batches: Batches) -> Batches:
        for records in filter(len, steps[0](batches)):
            yield _serialize_records(
                records, spans[0], xxh3_64_intdigest(records.column(1).to_numpy())
            )

    def make_stage(step: Callable[[Batches], Batches], span: int) -> Callable:
        def apply_step(key: tuple[pa.Scalar, ...], packed_batches: Batches) -> Batches:
            for records in filter(
                len,
                step(
                    _deserialize_records(packed_batches, record_schema, batch_records)
                ),
            ):
                yield _serialize_records(records, span, key[0].as_py())

        return apply_step

    def apply_last_step(packed_batches: Batches) -> Batches:
        return steps[-1](
            _deserialize_records(packed_batches, record_schema, batch_records)
        )

    def group_by_address(packed_df: DataFrame) -> GroupedData:
        """Partition addresses round-robin. Groups are evenly sized, so this causes less skew than hashing."""
        return packed_df.repartitionById(
            get_shuffle_partitions(packed_df), "address"
        ).groupBy("address")

    routing_stages = [make_stage(iter, span) for span in spans[1:]]
    stage_df = map_batches(df, apply_first_step, _PACKED_BATCH_SCHEMA)
    for stage in chain(
        routing_stages,
        *([make_stage(step, spans[0]), *routing_stages] for step in steps[1:-1]),
    ):
        stage_df = group_by_address(stage_df).applyInArrow(
            stage, from_arrow_schema(_PACKED_BATCH_SCHEMA)
        )
    return group_by_address(stage_df).applyInArrow(
        apply_last_step, from_arrow_schema(output_schema)
    )


def _serialize_records(records: pa.RecordBatch, span: int, salt: int) -> pa.RecordBatch:
    """Pack records into one row per ``span`` consecutive groups. ``salt`` selects the address within each range."""
    addresses = records.column(0).to_numpy() // span * span + salt % span
    order = np.argsort(addresses, kind="stable")
    addresses, (*int_columns, texts) = addresses[order], records.take(order).columns
    data, offsets = to_bytes(texts)
    columns = np.stack(
        [*(column.to_numpy() for column in int_columns), np.diff(offsets)]
    )
    bounds = np.append(np.flatnonzero(mark_run_starts(addresses)), len(addresses))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in pairwise(bounds.tolist()):
        # XOR-delta encode each column, then split it into byte planes, least significant byte first.
        deltas = columns[:, start:end].copy()
        deltas[:, 1:] ^= columns[:, start : end - 1]
        planes = deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
        payloads.append(
            compressor.compress(
                planes.tobytes() + data[offsets[start] : offsets[end]].tobytes()
            )
        )
    return pa.record_batch(
        [addresses[bounds[:-1]].astype(np.int32), np.diff(bounds), payloads],
        schema=_PACKED_BATCH_SCHEMA,
    )


def _deserialize_records(
    packed_batches: Batches, record_schema: pa.Schema, batch_records: int
) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    buffered = []
    n_buffered = 0
    for batch in packed_batches:
        for n_records, payload in zip(
            batch["n_records"].to_pylist(), batch["content"], strict=True
        ):
            raw = np.frombuffer(decompressor.decompress(payload.as_buffer()), np.uint8)
            planes, data = np.split(raw, [8 * len(record_schema) * n_records])
            deltas = (
                planes.reshape(len(record_schema), 8, -1)
                .transpose(0, 2, 1)
                .copy()
                .view(np.int64)[:, :, 0]
            )
            *int_columns, lengths = np.bitwise_xor.accumulate(deltas, axis=1)
            texts = from_bytes(data, lengths_to_offsets(lengths), pa.string())
            buffered.append(
                pa.record_batch([*int_columns, texts], schema=record_schema)
            )
            n_buffered += n_records
            if n_buffered >= batch_records:
                records = pa.concat_batches(buffered)
                buffered = []
                n_buffered = 0
                yield records
    if buffered:
        records = pa.concat_batches(buffered)
        buffered = []
        yield records
