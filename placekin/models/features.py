"""Tiled storage and multiplication of each class's sparse place-by-indicator matrix A.

Places and indicators are each hash-partitioned into at least two blocks, so no task holds a whole class
and nothing that grows with either dimension is collected or broadcast. Clustering and PCA need
only the products ``A @ A.T @ V`` and a few sums per class.
"""

import io
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.joins import lookup_join
from placekin.schema import CLASS_KEY
from placekin.scratch import drop_materialized, materialize

MEMBER_KEY = [*CLASS_KEY, "locale"]
PLACE_BLOCK_KEY = [*CLASS_KEY, "locale_block"]
BLOCK_SIZE = 1_024

# Named arrays, each with one row per place in a block.
Arrays = dict[str, np.ndarray]
# The arrays shared by all blocks of a class, and whether the class has converged.
IterationResult = tuple[Mapping[str, np.ndarray], bool]


def build_profile_entries(profiles: DataFrame) -> DataFrame:
    """Materialize profiles as sparse matrix entries. A missing entry counts as average, i.e. a z-score of 0."""
    entries = profiles.select(
        *MEMBER_KEY,
        F.col("indicator_id").alias("feature"),
        F.col("mean_zscore").alias("value"),
    )
    return materialize(entries, "features")


class BlockAggregates(NamedTuple):
    """Flat arrays of partial aggregates, merged across the blocks of a class by element-wise sum and maximum."""

    sums: np.ndarray = np.zeros(0)
    maxima: np.ndarray = np.zeros(0)


@dataclass(frozen=True)
class ProfileMatrix:
    """Materialized matrix tiles, plus the iteration state of each block of places.

    Block callbacks receive the block's class name and arrays. The initial arrays are ``locale``, ``weight``,
    ``norm`` (the squared norm of the place's row) and ``draw`` (a hash of its locale code). When the result of
    :meth:`pool` is passed as ``class_state``, the arrays shared by the block's class are included too.
    """

    tiles: DataFrame
    blocks: DataFrame

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Build the matrix from entries that include their place's ``weight``."""
        aggregates = [
            F.min("weight").alias("weight"),
            F.sum(F.col("value") ** 2).alias("norm"),
        ]
        places = _assign_blocks(
            entries.groupBy(MEMBER_KEY).agg(*aggregates), "locale"
        ).withColumn("draw", F.xxhash64("locale"))
        features = _assign_blocks(
            entries.select(*CLASS_KEY, "feature").distinct(), "feature"
        )
        indexed = lookup_join(
            lookup_join(entries.drop("weight"), places, MEMBER_KEY),
            features,
            [*CLASS_KEY, "feature"],
        )
        tiles = _collect_lists(
            indexed,
            [*PLACE_BLOCK_KEY, "feature_block"],
            ["locale_index", "feature_index", "value"],
        )
        blocks = _collect_lists(
            places, PLACE_BLOCK_KEY, ["locale", "weight", "norm", "draw"]
        )
        return cls(materialize(tiles, "tiles"), materialize(blocks, "blocks"))

    def multiply(
        self,
        update_fn: Callable[[str, Arrays], Arrays],
        class_state: DataFrame | None = None,
    ) -> Self:
        """Replace the block state with the arrays from ``update_fn``, adding ``A @ A.T @ vectors`` as ``product``."""

        def update_state(name: str, arrays: Arrays) -> dict:
            state = update_fn(name, arrays)
            return {
                "state": [_pack(state)],
                "vectors": [_pack({"product": state["vectors"]})],
            }

        static_cols = [
            name for name in self.blocks.columns if name not in ("state", "vectors")
        ]
        updated = self._map(
            update_state, "state binary, vectors binary", static_cols, class_state
        )
        loadings = self._apply(updated, over="locale", onto="feature")
        products = self._apply(loadings, over="feature", onto="locale")
        blocks = materialize(
            updated.drop("vectors").join(products.hint("merge"), PLACE_BLOCK_KEY),
            "blocks",
        )
        drop_materialized(self.blocks)
        return replace(self, blocks=blocks)

    def summarise(
        self, aggregate_fn: Callable[[str, Arrays], BlockAggregates]
    ) -> dict[str, BlockAggregates]:
        """Merge the block aggregates of each class and collect them to the driver."""

        def to_rows(name: str, arrays: Arrays) -> dict:
            sums, maxima = aggregate_fn(name, arrays)
            return {
                "slot": np.arange(-len(maxima), len(sums)),
                "figure": np.concatenate([maxima, sums]),
            }

        agg_expr = (
            F.when(F.col("slot") < 0, F.max("figure"))
            .otherwise(F.sum("figure"))
            .alias("figure")
        )
        totals = (
            self.per_place(to_rows, "slot long, figure double")
            .groupBy(*CLASS_KEY, "slot")
            .agg(agg_expr)
        )
        by_class = totals.toArrow().sort_by("slot").to_pandas().groupby("locale_class")
        return {
            name: BlockAggregates(
                group.figure[group.slot >= 0].to_numpy(),
                group.figure[group.slot < 0].to_numpy(),
            )
            for name, group in by_class
        }

    def pool(
        self,
        aggregate_fn: Callable[[Arrays], np.ndarray],
        finalize_fn: Callable[[np.ndarray], IterationResult],
    ) -> DataFrame:
        """Aggregate like :meth:`summarise`, but on the executors, for sums that are too large to collect.

        Returns one materialized row per class: the arrays ``finalize_fn`` derives from its sums, and the
        ``settled`` convergence flag.
        """

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for block in _iter_rows(batches):
                total = total + np.frombuffer(block["sums"].as_py())
            arrays, converged = finalize_fn(total)
            key = {name: pa.repeat(block[name], 1) for name in CLASS_KEY}
            yield pa.record_batch(
                key | {"pooled": [_pack(arrays)], "settled": [bool(converged)]}
            )

        partial_sums = self.per_place(
            lambda name, arrays: {"sums": [aggregate_fn(arrays).tobytes()]},
            "sums binary",
        )
        class_state = partial_sums.groupBy(CLASS_KEY).applyInArrow(
            merge_partial_sums, "locale_class string, pooled binary, settled boolean"
        )
        return materialize(class_state, "pooled")

    def per_place(
        self,
        block_fn: Callable[[str, Arrays], Mapping],
        schema_ddl: str,
        class_state: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block, returning the class key followed by the columns in ``schema_ddl``."""
        return self._map(block_fn, schema_ddl, CLASS_KEY, class_state)

    def _map(
        self,
        block_fn: Callable[[str, Arrays], Mapping],
        schema_ddl: str,
        passthrough_cols: list[str],
        class_state: DataFrame | None,
    ) -> DataFrame:
        schema = StructType(
            [
                *(self.blocks.schema[name] for name in passthrough_cols),
                *StructType.fromDDL(schema_ddl),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                arrays = {
                    name: np.array(row[name].values)
                    for name in ("locale", "weight", "norm", "draw")
                }
                arrays |= (
                    _deserialize_arrays(row["state"])
                    | _deserialize_arrays(row["vectors"])
                    if "state" in row
                    else {}
                )
                arrays |= _deserialize_arrays(row["pooled"]) if "pooled" in row else {}
                result = block_fn(row["locale_class"].as_py(), arrays)
                n_rows = len(next(iter(result.values())))
                yield pa.record_batch(
                    {name: pa.repeat(row[name], n_rows) for name in passthrough_cols}
                    | result,
                    arrow_schema,
                )

        blocks = (
            self.blocks
            if class_state is None
            else lookup_join(self.blocks, class_state.hint("merge"), CLASS_KEY)
        )
        return blocks.mapInArrow(map_batches, schema)

    def _apply(self, vectors: DataFrame, over: str, onto: str) -> DataFrame:
        """Multiply each tile by the vectors of its ``over`` block, and sum the products by ``onto`` block."""
        join_key = [*CLASS_KEY, f"{over}_block"]
        group_key = [*CLASS_KEY, f"{onto}_block"]

        def sum_tile_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for tile in _iter_rows(batches):
                block_vectors = _deserialize_arrays(tile["vectors"])["product"]
                row_indices, col_indices = (
                    tile[f"{axis}_index"].values.to_numpy() for axis in (onto, over)
                )
                total = (
                    np.zeros((0, block_vectors.shape[1])) if total is None else total
                )
                matrix = np.zeros(
                    (max(row_indices.max() + 1, len(total)), len(block_vectors))
                )
                matrix[row_indices, col_indices] = tile["value"].values.to_numpy()
                total = (
                    np.pad(total, ((0, len(matrix) - len(total)), (0, 0)))
                    + matrix @ block_vectors
                )
            key = {name: pa.repeat(tile[name], 1) for name in group_key}
            yield pa.record_batch(key | {"vectors": [_pack({"product": total})]})

        # Use a sort-merge join: a broadcast join would collect one side again on every iteration.
        joined = self.tiles.join(
            vectors.select(*join_key, "vectors").hint("merge"), join_key
        )
        return joined.groupBy(group_key).applyInArrow(
            sum_tile_products, f"locale_class string, {onto}_block long, vectors binary"
        )


def deterministic_uniform(
    arrays: Arrays, n_samples: int, stream: int = 0
) -> np.ndarray:
    """Draw ``n_samples`` uniform values in [0, 1) per place in a block, seeded only by its locale code and ``stream``."""
    return np.array(
        [
            np.random.default_rng([seed, stream]).random(n_samples)
            for seed in arrays["draw"].view(np.uint64)
        ]
    )


def _assign_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add the hash bucket ``<column>_block`` and the zero-based position ``<column>_index`` within it."""
    n_blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SIZE), F.lit(2)).alias("n_blocks")
    with_counts = lookup_join(df, df.groupBy(CLASS_KEY).agg(n_blocks), CLASS_KEY)
    with_blocks = with_counts.withColumn(
        f"{column}_block", F.pmod(F.xxhash64(column), F.col("n_blocks"))
    ).drop("n_blocks")
    block_window = Window.partitionBy(*CLASS_KEY, f"{column}_block").orderBy(column)
    return with_blocks.withColumn(
        f"{column}_index", F.row_number().over(block_window) - 1
    )


def _collect_lists(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    grouped = df.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct(columns))).alias("list")
    )
    return grouped.select(*keys, *(f"list.{name}" for name in columns))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    return (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )


def _pack(arrays: Arrays) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def _deserialize_arrays(payload: pa.BinaryScalar) -> Arrays:
    return dict(np.load(io.BytesIO(payload.as_py())))
