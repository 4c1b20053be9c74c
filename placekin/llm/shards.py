"""Store a corpus in size-bounded shards, so every byte and word is addressable by shard and offset.

Text-editing operators shuffle small keys to find what to remove, then route the results back to their
shard. Addresses do not depend on document ids, so null, duplicate and skewed ids need no special handling.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.llm.text import to_bytes_and_offsets, run_start_mask, rebatch_by_text_size
from placekin.scratch import materialize

SHARD_BYTES = 2 << 20
COMPRESSION_LEVEL = 4

# A task's output columns, keyed by name.
Columns = dict[str, np.ndarray | pa.Array]


def pack(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to zstd-compressed Arrow IPC bytes."""
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", COMPRESSION_LEVEL), use_threads=False
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`pack`."""
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


@dataclass(frozen=True)
class Shards:
    """A scratch table holding each shard's id (``shard``) and serialized rows (``packed``)."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Shard rows with a ``text`` column, preserving their order. Oversized texts are never split."""

        def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, shard_bytes):
                yield pa.record_batch(
                    {
                        "packed": [pack(batch)],
                        "n_bytes": to_bytes_and_offsets(batch["text"])[1][-1:],
                    }
                )

        packed = df.mapInArrow(pack_shards, "packed binary, n_bytes long")
        return cls(
            materialize(
                packed.withColumn("shard", F.monotonically_increasing_id()), "shards"
            )
        )

    def map(self, func: Callable[[pa.RecordBatch], Columns], columns: str) -> DataFrame:
        """Apply ``func`` to each shard's rows. The output schema is ``shard`` followed by the ``columns`` DDL."""
        schema = _build_arrow_schema(columns)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, packed in zip(batch["shard"], batch["packed"]):
                    yield _to_shard_batch(shard_id, func(unpack(packed)), schema)

        return self.table.mapInArrow(apply, f"shard long, {columns}")

    def receive(
        self,
        side_input: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        columns: str,
    ) -> DataFrame:
        """Like :meth:`map`, but cogroup with ``side_input`` on ``shard`` and also pass its rows to ``func``."""
        schema = _build_arrow_schema(columns)

        def apply(shard_table: pa.Table, side_rows: pa.Table) -> pa.Table:
            return pa.table(
                _to_shard_batch(
                    shard_table["shard"][0],
                    func(unpack(shard_table["packed"][0]), side_rows),
                    schema,
                )
            )

        return (
            self.table.groupBy("shard")
            .cogroup(side_input.groupBy("shard"))
            .applyInArrow(apply, f"shard long, {columns}")
        )


def bundled(key_name: str, key_values: np.ndarray, **columns: np.ndarray) -> Columns:
    """Group entries into one row of lists per key, which is much cheaper to shuffle than one row per entry."""
    order = np.argsort(key_values, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(key_values[order]))
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return {key_name: key_values[order[group_starts]], **list_columns}


def flatten_list_columns(table: pa.Table, *names: str) -> Iterable[np.ndarray]:
    """Flatten each named list column into a NumPy array."""
    return (
        table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    )


def _build_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(f"shard long, {columns}"))


def _to_shard_batch(
    shard_id: pa.Scalar, columns: Columns, schema: pa.Schema
) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return (
        batch.append_column("shard", pa.repeat(shard_id, len(batch)))
        .select(schema.names)
        .cast(schema)
    )
