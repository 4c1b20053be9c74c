"""Matrix blocks that each hold a subset of a group's members and serialize to a single Spark row."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_BLOCK_SCHEMA = (
    "members array<string>, labels array<array<string>>, codes binary, matrix binary"
)


class EncodedLabels(NamedTuple):
    """A dictionary-encoded string column: distinct ``names`` in code point order, and each row's index into them."""

    names: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, *columns: pa.Array | pa.ChunkedArray) -> Self:
        """Concatenate and dictionary-encode the given columns."""
        chunks = [
            chunk for column in columns for chunk in getattr(column, "chunks", [column])
        ]
        encoded = pa.concat_arrays(chunks).dictionary_encode()
        ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
        return cls(encoded.dictionary.sort(), ranks[encoded.indices.to_numpy()])

    def only(self, mask: np.ndarray) -> Self:
        """Filter rows by a boolean ``mask`` and drop unused names from the dictionary."""
        codes = self.codes[mask]
        is_used = np.bincount(codes, minlength=len(self.names)) > 0
        return self._replace(
            names=self.names.filter(is_used), codes=is_used.cumsum()[codes] - 1
        )

    def followed_by(self, other: Self) -> Self:
        """Concatenate these rows with those of ``other``, merging the two dictionaries."""
        merged = self.of(self.names, other.names)
        return merged._replace(
            codes=merged.codes[
                np.concatenate([self.codes, len(self.names) + other.codes])
            ]
        )


def factorize_rows(
    axes: Mapping[str, EncodedLabels],
) -> tuple[dict[str, EncodedLabels], np.ndarray]:
    """Return the distinct combinations of axis labels, and each input row's index into them."""
    shape = [len(labels.names) for labels in axes.values()]
    flat_codes = np.ravel_multi_index([labels.codes for labels in axes.values()], shape)
    unique_codes, row_indices = np.unique(flat_codes, return_inverse=True)
    return {
        axis: EncodedLabels(axes[axis].names, codes)
        for axis, codes in zip(axes, np.unravel_index(unique_codes, shape))
    }, row_indices


class Block(NamedTuple):
    """A ``matrix`` with one column per member, in code point order, and NaN for missing values; ``axes`` label its rows."""

    members: pa.Array
    axes: Mapping[str, EncodedLabels]
    matrix: np.ndarray

    def pack(self) -> dict[str, object]:
        """Serialize the block to a row matching :data:`PACKED_BLOCK_SCHEMA`."""
        return {
            "members": self.members.to_pylist(),
            "labels": [labels.names.to_pylist() for labels in self.axes.values()],
            "codes": np.array(
                [labels.codes for labels in self.axes.values()], np.int32
            ).tobytes(),
            "matrix": self.matrix.tobytes(),
        }

    @classmethod
    def unpack(cls, row: Mapping[str, pa.Scalar], axes: Sequence[str]) -> Self:
        """Deserialize a row produced by :meth:`pack`."""
        members = row["members"].values
        codes = np.frombuffer(row["codes"].as_buffer(), np.int32).reshape(len(axes), -1)
        labels = {
            axis: EncodedLabels(names.values, axis_codes)
            for axis, names, axis_codes in zip(axes, row["labels"], codes)
        }
        return cls(
            members,
            labels,
            np.frombuffer(row["matrix"].as_buffer()).reshape(-1, len(members)),
        )


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate ``blocks`` into one block, aligning rows by label. Their members must be disjoint."""
    labels = {
        axis: reduce(EncodedLabels.followed_by, (block.axes[axis] for block in blocks))
        for axis in blocks[0].axes
    }
    axes, row_indices = factorize_rows(labels)
    members = EncodedLabels.of(*(block.members for block in blocks))
    rows_by_block = np.split(
        row_indices, np.cumsum([len(block.matrix) for block in blocks])
    )
    cols_by_block = np.split(
        members.codes, np.cumsum([len(block.members) for block in blocks])
    )
    matrix = np.full((row_indices.max() + 1, len(members.names)), np.nan)
    for block, block_rows, block_cols in zip(blocks, rows_by_block, cols_by_block):
        matrix[np.ix_(block_rows, block_cols)] = block.matrix
    return Block(members.names, axes, matrix)


def serialize_cells(cells: pa.StructArray, axes: Sequence[str]) -> bytes:
    """Serialize one member's cells as a compressed Arrow IPC stream, dictionary-encoding the axes to minimize size."""
    table = pa.Table.from_struct_array(cells).sort_by(
        [(axis, "ascending") for axis in axes]
    )
    columns = dict(zip(table.column_names, table.columns))
    table = pa.table(
        columns | {axis: columns[axis].dictionary_encode() for axis in axes}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_cells(rows: pa.Table, member_col: str) -> pa.Table:
    """Deserialize each row's ``bundle`` of one member's cells and concatenate them, adding ``member_col``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in rows["bundle"]
    ]
    decoded_schema = pa.schema(
        {
            field.name: getattr(field.type, "value_type", field.type)
            for field in tables[0].schema
        }
    )
    member_indices = np.repeat(np.arange(len(tables)), [len(table) for table in tables])
    return (
        pa.concat_tables(tables)
        .cast(decoded_schema)
        .append_column(member_col, rows[member_col].take(member_indices))
    )


def partition_into_blocks(
    members: EncodedLabels,
    axes: Mapping[str, EncodedLabels],
    values: np.ndarray,
    count_blocks: Callable[[int, int], int],
) -> list[Block]:
    """Partition cells into blocks, assigning members round-robin.

    Args:
        count_blocks: Returns the number of blocks to create, given the member count and the matrix row count.
    """
    row_labels, row_indices = factorize_rows(axes)
    n_rows = row_indices.max() + 1
    n_blocks = count_blocks(len(members.names), n_rows)
    col_indices, block_ids = np.divmod(members.codes, n_blocks)
    blocks = []
    for block_id in range(n_blocks):
        cell_mask = block_ids == block_id
        block_members = members.names[block_id::n_blocks]
        row_mask = np.bincount(row_indices[cell_mask], minlength=n_rows) > 0
        matrix = np.full((row_mask.sum(), len(block_members)), np.nan)
        matrix[
            row_mask.cumsum()[row_indices[cell_mask]] - 1, col_indices[cell_mask]
        ] = values[cell_mask]
        blocks.append(
            Block(
                block_members,
                {axis: labels.only(row_mask) for axis, labels in row_labels.items()},
                matrix,
            )
        )
    return blocks
