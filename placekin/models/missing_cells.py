"""Predict the z-score of a cell that a place does not report.

A prediction is the sum of the place's mean level on the indicator and its place-specific series
(breakdown) and period effects. Each of the three terms is a mean shrunk towards 0.
The strength of the two effects varies by indicator, so their weights are fitted per indicator
by ridge regression on leave-one-out estimates for the training cells.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.concurrency import for_each_table
from placekin.joins import lookup_join, copartitioned_lookup_join
from placekin.partitions import repartition_by_keys
from placekin.schema import (
    CELL_KEY,
    CROSS_SECTION_KEY,
    INDICATOR_LOCALE_KEY,
    SERIES_KEY,
)
from placekin.scratch import materialize

# Grouping keys of the training aggregates that the model stores.
SCOPE_KEYS = {
    "place": INDICATOR_LOCALE_KEY,
    "series": SERIES_KEY,
    "period": [*INDICATOR_LOCALE_KEY, "interval_id"],
}
# Default weights for an indicator without training data, and the strength of regularization towards them.
PRIOR_WEIGHTS = {"series_weight": 1.0, "period_weight": 0.5}
RIDGE_PENALTY = 5.0
# Target number of places per join key when building an indicator's grid.
GRID_BLOCK_SIZE = 64


def is_held_out() -> Column:
    """Return a predicate that selects 1/16 of the cells as the test set, based only on a hash of their keys."""
    return F.md5(F.concat_ws("\t", *CELL_KEY)).startswith("0")


def _scope_aggregates(scope: str) -> dict[str, Column]:
    return {f"{scope}_count": F.count("*"), f"{scope}_total": F.sum("zscore")}


def _with_scope_aggregates(training_cells: DataFrame) -> DataFrame:
    """Add each scope's aggregates to the cells. All scope keys include indicator and place, so one shuffle suffices."""
    cells = repartition_by_keys(
        training_cells, INDICATOR_LOCALE_KEY, training_cells.count()
    )
    for scope, key in SCOPE_KEYS.items():
        scope_window = Window.partitionBy(F.xxhash64(*key), *key)
        cells = cells.withColumns(
            {
                name: agg_expr.over(scope_window)
                for name, agg_expr in _scope_aggregates(scope).items()
            }
        )
    return cells


def _with_effects(cells: DataFrame, leave_own_out: bool) -> DataFrame:
    cells = cells.fillna(
        0, [name for scope in SCOPE_KEYS for name in _scope_aggregates(scope)]
    )
    excluded_count, excluded_total = (1, F.col("zscore")) if leave_own_out else (0, 0.0)

    def compute_shrunk_mean(scope: str, offset: Column) -> Column:
        count = F.col(f"{scope}_count") - excluded_count
        return (F.col(f"{scope}_total") - excluded_total - count * offset) / (count + 1)

    level = compute_shrunk_mean("place", F.lit(0.0))
    return cells.withColumns(
        {
            "level": level,
            "series": compute_shrunk_mean("series", level),
            "period": compute_shrunk_mean("period", level),
        }
    )


def _fit_ridge_weights(examples: DataFrame) -> DataFrame:
    """Solve each indicator's two normal equations by Cramer's rule."""
    series = F.col("series")
    period = F.col("period")
    target = F.col("zscore") - F.col("level")
    ss = F.sum(series * series) + RIDGE_PENALTY
    pp = F.sum(period * period) + RIDGE_PENALTY
    sp = F.sum(series * period)
    st = F.sum(series * target) + RIDGE_PENALTY * PRIOR_WEIGHTS["series_weight"]
    pt = F.sum(period * target) + RIDGE_PENALTY * PRIOR_WEIGHTS["period_weight"]
    determinant = ss * pp - sp * sp
    return examples.groupBy("indicator_id").agg(
        ((st * pp - pt * sp) / determinant).alias("series_weight"),
        ((pt * ss - st * sp) / determinant).alias("period_weight"),
    )


@dataclass(frozen=True)
class MissingCellModel:
    """A fitted imputation model. Its size grows with the data, so it is stored as DataFrames and applied with joins."""

    sums: dict[str, DataFrame]
    weights: DataFrame

    @classmethod
    def fit(cls, training_cells: DataFrame) -> Self:
        """Fit the model on cells with a ``zscore`` column."""
        sums = {
            scope: training_cells.groupBy(key).agg(
                *(
                    agg_expr.alias(name)
                    for name, agg_expr in _scope_aggregates(scope).items()
                )
            )
            for scope, key in SCOPE_KEYS.items()
        }
        sums = for_each_table(sums, lambda scope, df: materialize(df, f"{scope}-sums"))
        examples = _with_effects(
            _with_scope_aggregates(training_cells), leave_own_out=True
        )
        return cls(sums, materialize(_fit_ridge_weights(examples), "weights"))

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add the place's mean training z-score as ``baseline`` and the model's prediction as ``predicted``."""
        # Places unseen in training have zero effects and need no weights, so the weights can be joined to the place sums.
        sums = self.sums | {
            "place": lookup_join(self.sums["place"], self.weights, ["indicator_id"])
        }
        lookups = [(sums[scope], key) for scope, key in SCOPE_KEYS.items()]
        n_rows = sum(df.count() for df in (cells, *self.sums.values()))
        enriched = _with_effects(
            copartitioned_lookup_join(cells, lookups, INDICATOR_LOCALE_KEY, n_rows),
            leave_own_out=False,
        )
        baseline = F.coalesce(F.try_divide("place_total", "place_count"), F.lit(0.0))
        predicted = (
            F.col("level")
            + F.col("series_weight") * F.col("series")
            + F.col("period_weight") * F.col("period")
        )
        return enriched.fillna(PRIOR_WEIGHTS).select(
            *cells.columns, baseline.alias("baseline"), predicted.alias("predicted")
        )


def find_missing_cells(cells: DataFrame) -> DataFrame:
    """Return the keys of cells that are missing for a place but reported by another place of the same indicator.

    Places are hashed into blocks and the cross-sections are replicated to each block, which spreads the
    grid of a large indicator over many tasks. The places in a block are compared as arrays, so only the
    missing cells are exploded into rows.
    """
    places = cells.select(INDICATOR_LOCALE_KEY).distinct()
    cross_sections = cells.select(CROSS_SECTION_KEY).distinct()
    block_counts = places.groupBy("indicator_id").agg(
        F.ceil(F.count("*") / GRID_BLOCK_SIZE).alias("n_blocks")
    )
    block_counts = materialize(block_counts.filter(F.col("n_blocks") > 1), "grids")
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("locale"), n_blocks).alias("block")
    all_block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    reported = lookup_join(
        cells.select(CELL_KEY), block_counts, ["indicator_id"]
    ).select(*CELL_KEY, block_id)
    expected = lookup_join(cross_sections, block_counts, ["indicator_id"]).select(
        *CROSS_SECTION_KEY, all_block_ids
    )
    block_key = ["indicator_id", "block"]
    locales = F.collect_list("locale")
    members = (
        lookup_join(places, block_counts, ["indicator_id"])
        .groupBy("indicator_id", block_id)
        .agg(locales.alias("members"))
    )
    grid = repartition_by_keys(
        reported.unionByName(expected, allowMissingColumns=True),
        block_key,
        cells.count(),
    )
    present = lookup_join(
        grid.groupBy(*CROSS_SECTION_KEY, "block").agg(locales.alias("present")),
        members,
        block_key,
        "inner",
    )
    return present.withColumn(
        "locale", F.explode(F.array_except("members", "present"))
    ).select(CELL_KEY)
