"""Pairwise similarity scores and their supporting tables.

Two locales of the same class are compared on each indicator by level and by trend::

    distance    = Euclidean distance of their z-scores, per interval, over the common dimensions
    correlation = Pearson's r of their z-scores, per dimension, over the common intervals
    weighted_distance = mean(distance) * (1 - mean(correlation) / 2)        lower is more similar

Every measure is symmetric, so each pair is computed once, with ``locale <= comp_locale``, and
:func:`symmetrize_pairs` adds the reversed pair for tables that list both directions.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import calendar_year, locale_class
from placekin.operators.cells import filter_scorable, with_locale_class, filter_yearly
from placekin.operators.indicators import IndicatorSubset
from placekin.operators.measures import (
    PairMeasures,
    count_common_values,
    euclidean,
    pearson,
)
from placekin.operators.standardize import split_scorable_by_size, standardise
from placekin.operators.tile import Tile
from placekin.operators.tiling import SIZE_ESTIMATE_ERROR, Tiles, Tiling
from placekin.options import DEFAULT_SCORING, ScoringOptions
from placekin.partitions import estimate_partition_count
from placekin.schema import DISTANCE_COLUMNS, PAIR_KEY, PANEL_KEY, SCORE_COLUMNS
from placekin.scratch import materialize

PANEL_TILING = Tiling(
    group=PANEL_KEY,
    member="locale",
    axes=("interval_id", "dimension_id"),
    value="zscore",
)

# Spark SQL types of the available pair measures, keyed by ``PairMeasures`` attribute name.
SCALAR_MEASURE_TYPES = {
    "n_intervals": "bigint",
    "n_dimensions": "bigint",
    "n_cells": "bigint",
    "n_empty_intervals": "bigint",
    "n_short_dimensions": "bigint",
    "cell_share": "double",
    "scored": "boolean",
    "mean_distance": "double",
    "min_distance": "double",
    "max_distance": "double",
    "mean_correlation": "double",
    "adjusted_correlation": "double",
    "weighted_distance": "double",
}
ARRAY_MEASURE_TYPES = {
    "compared_intervals": "array<string>",
    "compared_dimensions": "array<string>",
}
SCORE_MEASURES = (
    "adjusted_correlation",
    "compared_intervals",
    "compared_dimensions",
    "weighted_distance",
)

# Target size of each batch of pairs that a tile returns to Spark.
BATCH_BYTES = 8 << 20
# Number of pairs equivalent to one row when sizing tasks. Grouping pairs may sort all of a task's pairs.
PAIRS_PER_ROW = 4


def _estimate_effective_rows(subset: IndicatorSubset) -> int:
    """Estimate the effective row count of ordinary indicators for sizing tile tasks.

    An indicator with many locales has far more pairs than cells.
    """
    if estimate_partition_count(subset.rows.sparkSession, subset.n_rows) == 1:
        return subset.n_rows
    counts = subset.rows.groupBy("indicator_id").agg(
        F.approx_count_distinct("locale", SIZE_ESTIMATE_ERROR).alias("n_places")
    )
    n_pairs = counts.agg(F.sum(F.col("n_places") ** 2 / 2)).first()[0] or 0
    return subset.n_rows + int(n_pairs / PAIRS_PER_ROW)


def build_subset_tiles(
    subset: IndicatorSubset, options: ScoringOptions, tiling: Tiling = PANEL_TILING
) -> Tiles:
    """Standardise an indicator subset and build tiles for comparing all locales of the same class."""
    cells = standardise(subset, options)
    if subset.ordinary:
        return tiling.within_small(cells, _estimate_effective_rows(subset))
    return tiling.within(cells, with_locale_class(subset.rows), subset.n_rows)


def build_panel_tiles(
    observations: DataFrame,
    options: ScoringOptions = DEFAULT_SCORING,
    tiling: Tiling = PANEL_TILING,
) -> Tiles:
    """Build the tiles used for all pairwise results from raw observations."""
    subsets = split_scorable_by_size(observations, options)
    return reduce(
        Tiles.union, [build_subset_tiles(subset, options, tiling) for subset in subsets]
    )


def materialize_zscores_and_tiles(
    observations: DataFrame, tiling: Tiling = PANEL_TILING
) -> tuple[DataFrame, Tiles]:
    """Materialize z-scores once and return them with their tiles (see :func:`build_panel_tiles`)."""
    subsets = split_scorable_by_size(observations)
    zscore_dfs = [
        materialize(standardise(subset, DEFAULT_SCORING), "zscores")
        for subset in subsets
    ]
    tiles = (
        (
            tiling.within_small(zscores, _estimate_effective_rows(subset))
            if subset.ordinary
            else tiling.within(zscores, n_rows=subset.n_rows)
        )
        for subset, zscores in zip(subsets, zscore_dfs)
    )
    return reduce(DataFrame.unionByName, zscore_dfs), reduce(Tiles.union, tiles)


def _iter_measure_batches(
    measures: PairMeasures, mask: np.ndarray, names: Sequence[str]
) -> Iterator[dict]:
    tile = measures.tile
    left_indices, right_indices = np.nonzero(tile.once(mask))
    batch_size = max(
        1,
        BATCH_BYTES
        // (len(tile.left) + sum(axis.names.nbytes for axis in tile.axes.values())),
    )
    for start in range(0, len(left_indices), batch_size):
        pair_indices = (
            left_indices[start : start + batch_size],
            right_indices[start : start + batch_size],
        )
        scalars = {
            name: getattr(measures, name)[pair_indices]
            for name in names
            if name in SCALAR_MEASURE_TYPES
        }
        arrays = {
            name: getattr(measures, name)(*pair_indices)
            for name in names
            if name in ARRAY_MEASURE_TYPES
        }
        yield tile.name_pairs(*pair_indices) | scalars | arrays


def _build_measure_schema(names: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {(SCALAR_MEASURE_TYPES | ARRAY_MEASURE_TYPES)[name]}" for name in names
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``locale <= comp_locale``."""
    locale_columns = ("locale", "comp_locale")
    return pairs.withColumns(
        {"locale": F.least(*locale_columns), "comp_locale": F.greatest(*locale_columns)}
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, and each self-pair once, without a shuffle."""
    forward = F.struct("locale", "comp_locale")
    backward = F.struct(
        F.col("comp_locale").alias("locale"), F.col("locale").alias("comp_locale")
    )
    directions = F.when(
        F.col("locale") == F.col("comp_locale"), F.array(forward)
    ).otherwise(F.array(forward, backward))
    other_columns = [
        name for name in pairs.columns if name not in ("locale", "comp_locale")
    ]
    return pairs.select(F.inline(directions), *other_columns).select(pairs.columns)


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Drop rows that pair a locale with itself."""
    return pairs.filter(F.col("locale") != F.col("comp_locale"))


def compare_locales(
    tiles: Tiles,
    measure_names: Sequence[str],
    options: ScoringOptions = DEFAULT_SCORING,
    keep: Callable[[PairMeasures], np.ndarray] = lambda measures: measures.scored,
) -> DataFrame:
    """Return one row per unordered pair with the requested measures.

    Args:
        measure_names: Keys of :data:`SCALAR_MEASURE_TYPES` or :data:`ARRAY_MEASURE_TYPES`.
        keep: Returns a mask of the pairs to keep; by default, those that share an interval and a dimension.
    """

    def compare_tile(tile: Tile) -> Iterator[dict]:
        measures = PairMeasures(tile, options)
        return _iter_measure_batches(measures, keep(measures), measure_names)

    return canonicalize_pairs(
        tiles.map(compare_tile, _build_measure_schema(measure_names))
    )


def compute_weighted_distances(
    tiles: Tiles, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Build the result table: each ordered pair's score, compared intervals and dimensions, and any tile tags."""
    tag_columns = [name for name in tiles.tiling.group if name not in PANEL_KEY]
    return symmetrize_pairs(
        compare_locales(tiles, SCORE_MEASURES, options).select(
            *SCORE_COLUMNS, *tag_columns
        )
    )


def build_score_edges(
    tiles: Tiles, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Build the undirected edge list of the similarity graph, excluding self-pairs and NaN scores."""
    return compare_locales(
        tiles,
        ["weighted_distance"],
        options,
        keep=lambda measures: measures.scored
        & ~np.isnan(measures.weighted_distance)
        & ~measures.tile.is_self_pair(),
    )


def compute_mean_distances(tiles: Tiles) -> DataFrame:
    """Compute the level component: the mean, min and max distance of ordered pairs that share an interval."""
    measure_names = [
        "mean_distance",
        "min_distance",
        "max_distance",
        "compared_intervals",
    ]
    pairs = compare_locales(
        tiles, measure_names, keep=lambda measures: measures.n_intervals > 0
    )
    return symmetrize_pairs(pairs.select(*PAIR_KEY, *measure_names))


def compute_mean_correlations(
    tiles: Tiles, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Compute the trend component: the mean and adjusted correlation of ordered pairs that share a dimension."""
    measure_names = ["mean_correlation", "adjusted_correlation", "compared_dimensions"]
    pairs = compare_locales(
        tiles, measure_names, options, keep=lambda measures: measures.n_dimensions > 0
    )
    return symmetrize_pairs(pairs.select(*PAIR_KEY, *measure_names))


def compute_pair_overlaps(
    tiles: Tiles, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Compute data overlap for pairs of distinct locales that share an interval or a dimension."""
    count_names = [
        "n_intervals",
        "n_dimensions",
        "n_cells",
        "n_empty_intervals",
        "n_short_dimensions",
    ]
    measure_names = [*count_names, "cell_share", "scored"]
    pairs = compare_locales(
        tiles, measure_names, options, keep=lambda m: m.n_intervals + m.n_dimensions > 0
    )
    return drop_self_pairs(pairs).select(*PAIR_KEY, *measure_names)


def _compute_measure_per_shared_label(
    tiles: Tiles, axis: str, measure: Callable, measure_as: str, count_as: str
) -> DataFrame:
    """Compute ``measure`` for each unordered pair and each label of ``axis`` that both locales have."""

    def compare_tile(tile: Tile) -> Iterator[dict]:
        has_left, has_right = tile.has_label(axis)
        for label_slice, left, right in tile.stacks(axis):
            shared_mask = tile.once(
                has_left[label_slice, :, None] & has_right[label_slice, None, :]
            )
            label_indices, i, j = np.nonzero(shared_mask)
            yield tile.name_pairs(i, j) | {
                axis: tile.axes[axis].names[label_slice].take(label_indices),
                measure_as: measure(left, right)[shared_mask],
                count_as: count_common_values(left, right)[shared_mask].astype(
                    np.int64
                ),
            }

    return canonicalize_pairs(
        tiles.map(
            compare_tile, f"{axis} string, {measure_as} double, {count_as} bigint"
        )
    )


def compute_interval_distances(tiles: Tiles) -> DataFrame:
    """Compute each unordered pair's ``distance`` per shared interval, over ``n_dimensions`` common dimensions."""
    return _compute_measure_per_shared_label(
        tiles, "interval_id", euclidean, "distance", "n_dimensions"
    )


def distances_over_time(
    tiles: Tiles, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Build the detail table: each ordered pair's distance per compared interval."""
    distances = compute_interval_distances(tiles)
    if options.skip_empty_overlap:
        distances = distances.filter(F.col("n_dimensions") > 0)
    return symmetrize_pairs(distances.select(DISTANCE_COLUMNS))


def compute_distance_trends(yearly_tiles: Tiles, min_years: int = 5) -> DataFrame:
    """Fit a linear trend to the yearly distance of each pair of distinct locales.

    A negative ``slope`` means the locales are converging. A single tile holds all years of a pair, so
    the regression runs within the tile. Years without a common dimension are ignored.
    """

    def fit_trends(tile: Tile) -> Iterator[dict]:
        years = np.array(
            [int(label[-4:]) for label in tile.axes["interval_id"].names.to_pylist()]
        )
        n_years, first_year, last_year = (
            np.zeros(tile.shape, np.int64) for _ in range(3)
        )
        first_distance, last_distance, year_mean, distance_mean, ss_xx, ss_xy = (
            np.zeros(tile.shape) for _ in range(6)
        )
        for label_slice, left, right in tile.stacks("interval_id"):
            for year, distance, valid in zip(
                years[label_slice],
                euclidean(left, right),
                count_common_values(left, right) > 0,
            ):
                is_first_year = valid & (n_years == 0)
                first_year[is_first_year], first_distance[is_first_year] = (
                    year,
                    distance[is_first_year],
                )
                last_year[valid], last_distance[valid] = year, distance[valid]
                n_years += valid
                weight = valid / np.maximum(n_years, 1)
                year_delta = valid * (year - year_mean)
                year_mean += weight * year_delta
                distance_mean += weight * (distance - distance_mean)
                ss_xx += year_delta * (year - year_mean)
                ss_xy += year_delta * (distance - distance_mean)
        pair_indices = np.nonzero(
            tile.once((n_years >= max(min_years, 2)) & ~tile.is_self_pair())
        )
        yield tile.name_pairs(*pair_indices) | {
            "n_years": n_years[pair_indices],
            "first_year": first_year[pair_indices],
            "last_year": last_year[pair_indices],
            "first_distance": first_distance[pair_indices],
            "last_distance": last_distance[pair_indices],
            "slope": ss_xy[pair_indices] / ss_xx[pair_indices],
        }

    ddl = "n_years bigint, first_year int, last_year int, first_distance double, last_distance double, slope double"
    return canonicalize_pairs(yearly_tiles.map(fit_trends, ddl)).drop("locale_class")


def compute_dimension_correlations(
    tiles: Tiles, options: ScoringOptions = DEFAULT_SCORING
) -> DataFrame:
    """Compute each ordered pair's ``correlation`` per shared dimension, over ``n_intervals`` common intervals."""

    def correlate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pearson(left, right, options.min_intervals)

    pairs = _compute_measure_per_shared_label(
        tiles, "dimension_id", correlate, "correlation", "n_intervals"
    )
    return symmetrize_pairs(
        pairs.select(
            "locale",
            "comp_locale",
            "dimension_id",
            "correlation",
            "indicator_id",
            "n_intervals",
        )
    )


def compute_scores_for_locale(
    observations: DataFrame,
    locale: str,
    options: ScoringOptions = DEFAULT_SCORING,
    tiling: Tiling = PANEL_TILING,
) -> DataFrame:
    """Compute the rows of :func:`compute_weighted_distances` for one locale, in time linear in the input size.

    Other locale classes are filtered out only after standardising, because they contribute to the z-scores.
    """

    def assign_sides(df: DataFrame) -> DataFrame:
        sides = F.when(F.col("locale") == locale, F.lit([True, False])).otherwise(
            F.lit([False])
        )
        return df.filter(
            F.col("locale_class") == locale_class(F.lit(locale))
        ).withColumn("is_left", F.explode(sides))

    def compare_tile(tile: Tile) -> Iterator[dict]:
        measures = PairMeasures(tile, options)
        return _iter_measure_batches(measures, measures.scored, SCORE_MEASURES)

    def build_tiles(subset: IndicatorSubset) -> Tiles:
        cells = assign_sides(standardise(subset, options))
        if subset.ordinary:
            return tiling.between_small(cells)
        return tiling.between(cells, assign_sides(with_locale_class(subset.rows)))

    tiles = reduce(
        Tiles.union, map(build_tiles, split_scorable_by_size(observations, options))
    )
    return tiles.map(compare_tile, _build_measure_schema(SCORE_MEASURES)).select(
        SCORE_COLUMNS
    )


def to_adjacency_layout(scores: DataFrame, locale: str) -> DataFrame:
    """Convert to the adjacency layout, with ``indicator|locale`` as the row ID and the locale in ``ref_location``."""
    composite_id = F.concat_ws("|", "indicator_id", F.lit(locale))
    return scores.withColumns(
        {"indicator_id": composite_id, "ref_location": F.lit(locale)}
    )


def compute_rolling_scores(
    observations: DataFrame,
    n_years: int = 5,
    options: ScoringOptions = DEFAULT_SCORING,
    tiling: Tiling = PANEL_TILING,
) -> DataFrame:
    """Score pairs of distinct locales over rolling windows of ``n_years``.

    A window ends at each year in which the indicator has data. Windows overlap, so they are sliced
    from each tile to avoid replicating every cell per window.
    """
    measure_names = ["n_intervals", "adjusted_correlation", "weighted_distance"]
    yearly_rows = filter_yearly(observations)
    # Four-digit years bound the size of the collected list. Deduplicate first, because Spark falls back to
    # sort-based aggregation when collecting many lists.
    intervals = (
        filter_scorable(yearly_rows, options)
        .select("indicator_id", "interval_id")
        .distinct()
    )
    end_years = intervals.groupBy("indicator_id").agg(
        F.collect_list(calendar_year("interval_id")).alias("ends")
    )

    def compare_tile(tile: Tile) -> Iterator[dict]:
        labels, codes = tile.axes["interval_id"]
        years = np.array([int(label[-4:]) for label in labels.to_pylist()])[codes]
        for end_year in tile.context["ends"].as_py():
            in_window = (years > end_year - n_years) & (years <= end_year)
            if in_window.any():
                measures = PairMeasures(tile.only(in_window), options)
                for batch in _iter_measure_batches(
                    measures, measures.scored, measure_names
                ):
                    yield batch | {"end_year": np.full(len(batch["member"]), end_year)}

    tiles = build_panel_tiles(yearly_rows, options, tiling).with_context(
        end_years, ["indicator_id"]
    )
    pairs = canonicalize_pairs(
        tiles.map(compare_tile, f"end_year int, {_build_measure_schema(measure_names)}")
    )
    return drop_self_pairs(pairs).select(*PAIR_KEY, "end_year", *measure_names)
