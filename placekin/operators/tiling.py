"""Pairwise comparison of group members in tiles of bounded size.

A self-join on the group key would send the largest group to a single task and produce a row for every
pair of cells. Instead:

1. the members of each group are partitioned into *blocks*, whose count depends on the group size;
2. each block is packed once into a single row that holds a matrix with one column per member;
3. the packed rows are shuffled to *tiles*, one per pair of blocks, where matrix products compare
   all members of one block with all members of the other.

As a result, a task never holds more than two blocks regardless of data skew, only 8 bytes per value
are copied, and a caller that needs the top-k pairs can drop the rest before they become rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.joins import broadcast_if_small, lookup_join
from placekin.operators.blocks import (
    PACKED_BLOCK_SCHEMA,
    Block,
    EncodedLabels,
    serialize_cells,
    partition_into_blocks,
    concat_blocks,
    deserialize_cells,
)
from placekin.operators.tile import Tile
from placekin.partitions import estimate_partition_count, repartition_by_keys
from placekin.scratch import materialize

# Capping blocks at this factor times sqrt(n) members spreads even a mid-sized group over several tasks.
BLOCK_GROWTH = 8
# Number of slices used to pack each block of a large group. A slice holds at most about 1/16 of a task's rows.
BLOCK_SLICES = 32
# Maximum fan-out of a packed row per step. A task may buffer all of its copies in memory for the shuffle.
MAX_COPIES = 8
# Relative error of the approximate counts used to plan a large group's blocks.
SIZE_ESTIMATE_ERROR = 0.13
# Effective row count of a large group's tile when sizing tasks. A tile holds up to 16 MB and 262,144 pairs.
TILE_ROWS = 62_500
# The block ID (negative on the left side of ``between``) and the ID range of its partner blocks.
PLACEMENT_COLUMNS = ("block", "first_partner", "last_partner")

TileFunction = Callable[[Tile], Iterable[Mapping[str, object]]]
# Tuples of (block, block ID, partner block IDs).
PlacedBlocks = Iterator[tuple[Block, int, range]]


@dataclass(frozen=True)
class Tiling:
    """Configuration for partitioning a long-format table of cells into blocks.

    Attributes:
        group: The grouping columns; members are compared within each group.
        member: The string column that identifies the entities being compared.
        axes: The string columns that identify one value of a member.
        value: The numeric column. A member has at most one value per combination of the axes.
        max_members: The target maximum number of members per block.
        max_values: The target maximum number of matrix entries per block, including missing values.
        bundled: Whether the input cells are in the format returned by :meth:`bundle`.
    """

    group: Sequence[str]
    member: str
    axes: Sequence[str]
    value: str
    max_members: int = 512
    max_values: int = 1_000_000
    bundled: bool = False

    @property
    def partner(self) -> str:
        """The output column that identifies the second member of a pair."""
        return f"comp_{self.member}"

    def bundle(self, cells: DataFrame) -> DataFrame:
        """Return one row per member, with its cells as a compressed ``bundle`` and the ``width`` of its group.

        This format is much cheaper to replicate when a member takes part in many comparisons.
        """
        keys, axes = [*self.group, self.member], self.axes

        @F.arrow_udf("binary")
        def compress(cell_lists: pa.Array) -> pa.Array:
            return pa.array(
                [serialize_cells(cell_list.values, axes) for cell_list in cell_lists],
                pa.binary(),
            )

        bundle_agg = compress(F.collect_list(F.struct(*axes, self.value))).alias(
            "bundle"
        )
        bundles = (
            repartition_by_keys(cells, keys, cells.count())
            .groupBy(keys)
            .agg(bundle_agg)
        )
        width = F.approx_count_distinct(F.xxhash64(*axes), SIZE_ESTIMATE_ERROR).alias(
            "width"
        )
        return lookup_join(bundles, cells.groupBy(*self.group).agg(width), self.group)

    def within(
        self, cells: DataFrame, sizing_df: DataFrame | None = None, n_rows: int = 0
    ) -> "Tiles":
        """Build tiles that cover every unordered pair in a group once, including self-pairs.

        Args:
            cells: The values to compare.
            sizing_df: A cheaper input for estimating group sizes, with the keys of ``cells``. May contain duplicates.
            n_rows: The approximate cell count. If omitted, the Spark configuration determines task sizes.
        """
        counts = self._block_counts(
            cells if sizing_df is None else sizing_df, n_blocks=F.lit(True)
        )
        n_blocks = F.coalesce("n_blocks", F.lit(1))
        n_tiles = 0
        n_partners = 0
        if estimate_partition_count(cells.sparkSession, n_rows) > 1:
            # The tile count is quadratic in the block count, so the cell count alone cannot determine the task count.
            counts = materialize(counts, "block-counts")
            sizes = counts.agg(
                F.sum(n_blocks * (n_blocks + 1) / 2), F.max(n_blocks)
            ).first()
            n_tiles, n_partners = (int(size or 0) for size in sizes)
            counts = broadcast_if_small(counts)
        tiles = self.within_counted(
            lookup_join(cells, counts, self.group), n_blocks, n_rows
        )
        n_rows += n_tiles * TILE_ROWS
        return Tiles(
            self,
            self._share_partners(tiles.blocks, n_partners, MAX_COPIES, n_rows),
            n_rows,
        )

    def within_counted(
        self, cells: DataFrame, n_blocks: Column, n_rows: int = 0
    ) -> "Tiles":
        """Build tiles like :meth:`within`, using a precomputed block count for each group."""
        return self._pack_hashed(
            cells, self._block(n_blocks), F.lit(0), n_blocks - 1, n_rows
        )

    def between(self, cells: DataFrame, sizing_df: DataFrame | None = None) -> "Tiles":
        """Build tiles that pair each group's left members (``is_left`` is true) with its right members."""
        is_left = F.col("is_left")
        counts = self._block_counts(
            cells if sizing_df is None else sizing_df, n_left=is_left, n_right=~is_left
        )
        n_left = F.coalesce("n_left", F.lit(1))
        n_right = F.coalesce("n_right", F.lit(1))
        return self._pack_hashed(
            lookup_join(cells, counts, self.group),
            block=F.when(is_left, -1 - self._block(n_left)).otherwise(
                self._block(n_right)
            ),
            first_partner=F.when(is_left, 0).otherwise(-n_left),
            last_partner=F.when(is_left, n_right - 1).otherwise(-1),
        )

    def within_small(self, cells: DataFrame, n_rows: int = 0) -> "Tiles":
        """Build tiles like :meth:`within` for groups that each fit in one task, with no size estimate or shuffle."""

        def assign_blocks(group: pa.Table) -> PlacedBlocks:
            blocks = self._cut(group, self._count_blocks)
            return (
                (block, block_id, range(len(blocks)))
                for block_id, block in enumerate(blocks)
            )

        return replace(self._pack(cells, self.group, assign_blocks), n_rows=n_rows)

    def between_small(self, cells: DataFrame) -> "Tiles":
        """Build tiles like :meth:`between` for groups that each fit in one task."""

        def assign_blocks(group: pa.Table) -> PlacedBlocks:
            sides = group.filter(group["is_left"]), group.filter(
                pc.invert(group["is_left"])
            )
            if all(map(len, sides)):
                left, right = (self._cut(side, self._count_blocks) for side in sides)
                yield from (
                    (block, -1 - index, range(len(right)))
                    for index, block in enumerate(left)
                )
                yield from (
                    (block, index, range(-len(left), 0))
                    for index, block in enumerate(right)
                )

        return self._pack(cells, self.group, assign_blocks, "is_left")

    def _count_blocks(self, n_members: int, width: int) -> int:
        block_size = min(
            BLOCK_GROWTH * math.sqrt(n_members),
            self.max_members,
            self.max_values / width,
        )
        return math.ceil(n_members / max(block_size, 1))

    def _block(self, n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64(self.member), n_blocks)

    def _block_counts(self, sizing_df: DataFrame, **sides: Column) -> DataFrame:
        """Estimate :meth:`_count_blocks` for each side of the groups that need more than one block."""

        def estimate_distinct(side: Column, *columns: str) -> Column:
            return F.greatest(
                F.approx_count_distinct(
                    F.when(side, F.xxhash64(*columns)), SIZE_ESTIMATE_ERROR
                ),
                F.lit(1),
            )

        def estimate_block_count(side: Column) -> Column:
            n_members = estimate_distinct(side, self.member)
            width = (
                F.max("width") if self.bundled else estimate_distinct(side, *self.axes)
            )
            block_size = F.least(
                BLOCK_GROWTH * F.sqrt(n_members),
                F.lit(self.max_members),
                self.max_values / width,
            )
            return F.ceil(n_members / F.greatest(block_size, F.lit(1)))

        counts = sizing_df.groupBy(*self.group).agg(
            *(estimate_block_count(side).alias(name) for name, side in sides.items())
        )
        counts = counts.where(F.greatest(F.lit(1), *sides) > 1)
        # Counting does not read the bundle payloads. Materializing the counts tells Spark their size,
        # so it can join without shuffling the bundles.
        return materialize(counts, "block-counts") if self.bundled else counts

    def _cut(
        self, cells: pa.Table, count_blocks: Callable[[int, int], int]
    ) -> list[Block]:
        cells = deserialize_cells(cells, self.member) if self.bundled else cells
        axes = {axis: EncodedLabels.of(cells[axis]) for axis in self.axes}
        return partition_into_blocks(
            EncodedLabels.of(cells[self.member]),
            axes,
            cells[self.value].to_numpy(),
            count_blocks,
        )

    def _pack_hashed(
        self,
        cells: DataFrame,
        block: Column,
        first_partner: Column,
        last_partner: Column,
        n_rows: int = 0,
    ) -> "Tiles":
        def assign_blocks(rows: pa.Table) -> PlacedBlocks:
            block_id, first_id, last_id = (
                rows[name][0].as_py() for name in PLACEMENT_COLUMNS
            )
            (single_block,) = self._cut(rows, lambda n_members, width: 1)
            yield single_block, block_id, range(first_id, last_id + 1)

        keys = [*self.group, *PLACEMENT_COLUMNS]
        assigned_cells = cells.withColumns(
            dict(zip(PLACEMENT_COLUMNS, (block, first_partner, last_partner)))
        )
        if estimate_partition_count(cells.sparkSession, n_rows) == 1:
            return self._pack(
                assigned_cells,
                [F.xxhash64(*keys), *keys],
                assign_blocks,
                *PLACEMENT_COLUMNS,
            )
        # One block's cells can fill a task, and more blocks mean more of them hash to the same partition.
        # Salt blocks into slices small enough to balance the load, and merge the slices once they are matrices.
        slice_hash = F.xxhash64(
            *keys, F.pmod(F.xxhash64(*keys, self.member), BLOCK_SLICES)
        )
        assigned_cells = repartition_by_keys(
            assigned_cells.withColumn("slice_hash", slice_hash), ["slice_hash"], n_rows
        )
        slices = self._pack(
            assigned_cells,
            ["slice_hash", *keys],
            assign_blocks,
            "slice_hash",
            *PLACEMENT_COLUMNS,
        ).blocks
        return self._join_slices(slices, keys, n_rows)

    def _join_slices(
        self, slices: DataFrame, keys: Sequence[str], n_rows: int
    ) -> "Tiles":
        """Merge the packed slices of each key into one packed block."""
        axes = self.axes
        arrow_schema = to_arrow_schema(slices.schema)

        def merge_slices(packed: pa.Table) -> pa.Table:
            block = concat_blocks(
                [Block.unpack(row, axes) for row in _to_scalar_dicts(packed)]
            )
            return pa.Table.from_pylist(
                [{key: packed[key][0].as_py() for key in keys} | block.pack()],
                arrow_schema,
            )

        by_block = repartition_by_keys(
            slices.withColumn("block_hash", F.xxhash64(*keys)), ["block_hash"], n_rows
        )
        return Tiles(
            self,
            by_block.groupBy("block_hash", *keys).applyInArrow(
                merge_slices, slices.schema
            ),
        )

    def _share_partners(
        self, blocks: DataFrame, n_partners: int, range_size: int, n_rows: int
    ) -> DataFrame:
        """Replicate blocks across tasks, splitting up to ``n_partners`` partners into at most ``range_size`` per row.

        Otherwise a single task would copy a block to all of its tiles, whose count grows with the group size.
        """
        if n_partners <= range_size:
            return blocks
        coarse = self._share_partners(
            blocks, n_partners, range_size * MAX_COPIES, n_rows // MAX_COPIES
        )
        rows = coarse.withColumn(
            "first_partner",
            F.explode(F.sequence("first_partner", "last_partner", F.lit(range_size))),
        )
        rows = rows.withColumn(
            "last_partner",
            F.least("last_partner", F.col("first_partner") + range_size - 1),
        )
        return repartition_by_keys(rows, [*self.group, *PLACEMENT_COLUMNS], n_rows)

    def _pack(
        self,
        cells: DataFrame,
        keys: Sequence[Column | str],
        assign: Callable[[pa.Table], PlacedBlocks],
        *extra_columns: str,
    ) -> "Tiles":
        """Pack the cells of each key into blocks; the table passed to ``assign`` also includes ``extra_columns``."""
        fields = StructType.fromDDL(
            ", ".join(
                [*(f"{name} bigint" for name in PLACEMENT_COLUMNS), PACKED_BLOCK_SCHEMA]
            )
        )
        schema = StructType([*(cells.schema[key] for key in self.group), *fields])
        arrow_schema = to_arrow_schema(schema)

        def pack_blocks(rows: pa.Table) -> pa.Table:
            group_values = {key: rows[key][0].as_py() for key in self.group}
            records = [
                group_values
                | dict(
                    zip(PLACEMENT_COLUMNS, (block_id, partner_ids[0], partner_ids[-1]))
                )
                | block.pack()
                for block, block_id, partner_ids in assign(rows)
            ]
            return pa.Table.from_pylist(records, arrow_schema)

        payload_columns = ["bundle"] if self.bundled else [*self.axes, self.value]
        projected = cells.select(
            *self.group, *extra_columns, self.member, *payload_columns
        )
        return Tiles(self, projected.groupBy(*keys).applyInArrow(pack_blocks, schema))


@dataclass(frozen=True)
class Tiles:
    """Packed blocks, each with the range of partner blocks to compare it with.

    A block with many partners spans several rows, each covering part of the range. The comparison
    uses at least the partition count estimated for ``n_rows`` rows.
    """

    tiling: Tiling
    blocks: DataFrame
    n_rows: int = 0

    def union(self, other: Self) -> Self:
        """Union these tiles with the tiles of other groups."""
        return replace(
            self,
            blocks=self.blocks.unionByName(other.blocks),
            n_rows=self.n_rows + other.n_rows,
        )

    def stored(self) -> Self:
        """Materialize the tiles to a scratch table for reuse across results."""
        return replace(self, blocks=materialize(self.blocks, "blocks"))

    def with_context(self, context: DataFrame, join_keys: Sequence[str]) -> Self:
        """Join each tile to the single ``context`` row that matches its group, exposed as ``Tile.context``."""
        return replace(self, blocks=lookup_join(self.blocks, context, join_keys))

    def tagged(self, tags: DataFrame, join_keys: Sequence[str]) -> Self:
        """Add each group's ``tags`` columns to all of its pairs by joining to blocks instead of pairs."""
        group_keys = [
            *self.tiling.group,
            *(name for name in tags.columns if name not in join_keys),
        ]
        return replace(
            self.with_context(tags, join_keys),
            tiling=replace(self.tiling, group=group_keys),
        )

    def map(self, func: TileFunction, measure_ddl: str) -> DataFrame:
        """Apply ``func`` to every tile.

        Args:
            func: Yields batches of pairs with the ``Tile.name_pairs`` columns and its own measure columns.
            measure_ddl: The schema of the measure columns, as a DDL string.
        """
        tiling = self.tiling
        group_keys = list(tiling.group)
        pair_schema = StructType.fromDDL(
            f"member string, partner string, {measure_ddl}"
        )
        schema = StructType(
            [*(self.blocks.schema[key] for key in group_keys), *pair_schema]
        )
        arrow_schema = to_arrow_schema(schema)

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = _unpack_tile(pa.Table.from_batches(batches), tiling.axes)
            for pairs in func(tile) if tile else ():
                key_arrays = {
                    key: pa.repeat(tile.context[key], len(pairs["member"]))
                    for key in group_keys
                }
                yield pa.RecordBatch.from_pydict(
                    key_arrays | pairs, schema=arrow_schema
                )

        replicated_blocks = self.blocks.withColumn(
            "other", F.explode(F.sequence("first_partner", "last_partner"))
        )
        tile_coords = {
            "left_block": F.least("block", "other"),
            "right_block": F.greatest("block", "other"),
        }
        tile_key = [*group_keys, *tile_coords]
        by_tile = _repartition_by_tile(
            replicated_blocks.withColumns(tile_coords), tile_key, self.n_rows
        )
        pairs = by_tile.groupBy(tile_key).applyInArrow(process_tile, schema)
        return pairs.withColumnsRenamed(
            {"member": tiling.member, "partner": tiling.partner}
        )


def _to_scalar_dicts(packed: pa.Table) -> list[dict[str, pa.Scalar]]:
    return [
        {name: packed[name][index] for name in packed.column_names}
        for index in range(len(packed))
    ]


def _unpack_tile(packed: pa.Table, axes: Sequence[str]) -> Tile | None:
    """Unpack a tile, or return None if a side is missing because no member was hashed to its block."""
    rows = _to_scalar_dicts(packed)
    blocks = {row["block"].as_py(): Block.unpack(row, axes) for row in rows}
    left, right = (
        blocks.get(rows[0][side].as_py()) for side in ("left_block", "right_block")
    )
    if left is None or right is None:
        return None
    return (
        Tile.diagonal(left, rows[0]) if left is right else Tile.of(left, right, rows[0])
    )


def _repartition_by_tile(
    replicated_blocks: DataFrame, tile_key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition blocks by tile key.

    Tiles are compute-heavy for their size, so an explicit partition count stops AQE from coalescing partitions.
    """
    spark = replicated_blocks.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_partition_count(spark, n_rows),
    )
    return replicated_blocks.repartition(n_partitions, *tile_key)
