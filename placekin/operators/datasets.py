"""Pairwise correlations between the measures of a dataset.

A self-join would produce a row for every pair of measures in every cell. Instead, cells are
hash-partitioned into slices and the measures in each slice are compared in tiles. Each tile emits
only per-pair moments, which are then merged across slices.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.codes import dataset_id
from placekin.functions.numbers import correlation
from placekin.joins import lookup_join
from placekin.operators.measures import PairMoments, compute_co_moments
from placekin.operators.standardize import drop_constant_cross_sections, compute_zscores
from placekin.operators.tile import Tile
from placekin.operators.tiling import Tiling
from placekin.scratch import materialize

MEASURE_TILING = Tiling(
    group=["dataset", "locale_class", "slice"],
    member="indicator_id",
    axes=["locale", "interval_id", "dimension_id"],
    value="zscore",
)
MEASURE_PAIR_KEY = ["indicator_id", "comp_indicator_id", "locale_class"]
# Target sizes: cells per slice for a dataset's largest measure, and measures per block.
CELLS_PER_SLICE = 4_000
MEASURES_PER_BLOCK = 32


def _plan_dataset_layouts(
    observations: DataFrame, slice_cells: int, block_measures: int
) -> DataFrame:
    """Compute ``n_slices`` and ``n_blocks`` for each dataset with more than one measure."""
    measure_counts = observations.groupBy("indicator_id").count()
    layouts = measure_counts.groupBy(dataset_id("indicator_id").alias("dataset")).agg(
        F.count("*").alias("n_measures"),
        F.ceil(F.max("count") / slice_cells).alias("n_slices"),
        F.ceil(F.count("*") / block_measures).alias("n_blocks"),
    )
    return layouts.filter(F.col("n_measures") > 1).drop("n_measures")


def _compute_tile_moments(tile: Tile) -> Iterator[dict]:
    moments = compute_co_moments(tile.left, tile.right)
    pairs = np.nonzero(tile.once(moments.n > 0) & ~tile.is_self_pair())
    yield tile.name_pairs(*pairs) | {
        name: matrix[pairs] for name, matrix in moments._asdict().items()
    }


def _canonicalize_measure_pairs(moments: DataFrame) -> DataFrame:
    """Make ``x`` the measure with the smaller id, since slices may emit the same pair in either order."""
    is_ordered = F.col("indicator_id") < F.col("comp_indicator_id")
    column_pairs = [
        ("indicator_id", "comp_indicator_id"),
        ("x_mean", "y_mean"),
        ("xx", "yy"),
    ]
    swaps = dict(column_pairs) | {second: first for first, second in column_pairs}
    return moments.withColumns(
        {
            name: F.when(is_ordered, F.col(name)).otherwise(F.col(other))
            for name, other in swaps.items()
        }
    )


def _merge_slice_moments(moments: DataFrame) -> DataFrame:
    """Compute correlations by combining within- and between-slice scatter (Chan, Golub and LeVeque, 1979)."""
    n = F.col("n")
    pair_window = Window.partitionBy(MEASURE_PAIR_KEY)

    def mean_offset(mean_col: str) -> Column:
        return F.col(mean_col) - F.sum(n * F.col(mean_col)).over(pair_window) / F.sum(
            n
        ).over(pair_window)

    def total_scatter(a: str, b: str) -> Column:
        return F.sum(F.col(a + b) + n * F.col(f"{a}_offset") * F.col(f"{b}_offset"))

    return (
        moments.withColumns(
            {"x_offset": mean_offset("x_mean"), "y_offset": mean_offset("y_mean")}
        )
        .groupBy(MEASURE_PAIR_KEY)
        .agg(
            F.sum(n).cast("bigint").alias("n_cells"),
            correlation(
                F.sum(n),
                total_scatter("x", "x"),
                total_scatter("y", "y"),
                total_scatter("x", "y"),
            ).alias("correlation"),
        )
    )


def correlate_measures(
    observations: DataFrame,
    min_cells: int = 5,
    slice_cells: int = CELLS_PER_SLICE,
    block_measures: int = MEASURES_PER_BLOCK,
) -> DataFrame:
    """Correlate the z-scores of each pair of measures in a dataset over their common cells, per locale class.

    Args:
        min_cells: Minimum number of common cells for a pair to be included.
    """
    layouts = materialize(
        _plan_dataset_layouts(observations, slice_cells, block_measures), "layouts"
    )
    cells = drop_constant_cross_sections(compute_zscores(observations)).withColumn(
        "dataset", dataset_id("indicator_id")
    )
    slice_id = F.pmod(F.xxhash64(*MEASURE_TILING.axes), F.col("n_slices"))
    sliced = lookup_join(cells, layouts, ["dataset"], "inner").withColumn(
        "slice", slice_id
    )
    tiles = MEASURE_TILING.within_counted(sliced, F.col("n_blocks"))
    moments = tiles.map(
        _compute_tile_moments,
        ", ".join(f"{name} double" for name in PairMoments._fields),
    )
    return _merge_slice_moments(_canonicalize_measure_pairs(moments)).filter(
        F.col("n_cells") >= min_cells
    )
