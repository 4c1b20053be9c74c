"""Exact ranks and medians within groups of any size.

A window function sorts each group in a single task. Groups too large for that are range-partitioned
into bands at their approximate quantiles, and each band is sorted separately. A row's rank is then
its rank within its band plus the row count of all lower bands.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.operators.groups import MAX_TASK_ROWS
from placekin.scratch import materialize


def _with_window_rank_counts(
    df: DataFrame, partition_cols: Sequence[str], column: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(column)
    size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_below = F.rank().over(window).cast("bigint") - 1
    return df.withColumns(
        {
            "group_size": size,
            "n_below": n_below,
            "n_above": size - F.count("*").over(window),
        }
    )


@dataclass(frozen=True)
class GroupOrderStatistics:
    """Per-group order statistics. Groups larger than ``max_rows`` are split into ``n_bands`` quantile bands."""

    group: Sequence[str]
    max_rows: int
    n_bands: int

    @classmethod
    def sized_for(
        cls, df: DataFrame, group_cols: Sequence[str], max_rows: int = MAX_TASK_ROWS
    ) -> Self:
        """Create an instance with enough bands for the largest group in ``df``."""
        max_group_size = (
            df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 1
        )
        return cls(list(group_cols), max_rows, math.ceil(max_group_size / max_rows))

    def with_standing(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``group_size`` and the group's row counts with a smaller (``n_below``) or greater (``n_above``) value."""
        if self.n_bands == 1:
            return _with_window_rank_counts(df, self.group, column)
        banded = self._banded(df, column)
        cumulative_window = Window.partitionBy(*self.group).orderBy("band")
        total = F.sum("count").over(Window.partitionBy(*self.group))
        band_key = [*self.group, "band"]
        offsets = (
            banded.groupBy(band_key)
            .count()
            .select(
                *band_key,
                total.alias("in_all_bands"),
                (F.sum("count").over(cumulative_window) - F.col("count")).alias(
                    "in_lower_bands"
                ),
                (total - F.sum("count").over(cumulative_window)).alias(
                    "in_higher_bands"
                ),
            )
        )
        return (
            _with_window_rank_counts(banded, [*band_key, "salt"], column)
            .join(offsets, band_key, "left")
            .select(
                *df.columns,
                F.col("in_all_bands").alias("group_size"),
                (F.col("n_below") + F.col("in_lower_bands")).alias("n_below"),
                (F.col("n_above") + F.col("in_higher_bands")).alias("n_above"),
            )
        )

    def with_median(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``group_size`` and the group's exact median of ``column`` as ``output_col``."""
        df = df.drop("group_size")
        if self.n_bands == 1:
            window = Window.partitionBy(*self.group)
            return df.withColumns(
                {
                    "group_size": F.count("*").over(window),
                    output_col: F.median(column).over(window),
                }
            )
        df = materialize(df, "median-input")
        ranked = self.with_standing(df, column)
        middle_rows = ranked.filter(
            2 * F.greatest("n_below", "n_above") <= F.col("group_size")
        )
        medians = middle_rows.groupBy(*self.group, "group_size").agg(
            (F.min(column) / 2 + F.max(column) / 2).alias(output_col)
        )
        return lookup_join(df, medians, self.group)

    def _banded(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``band``, increasing with the value. A frequent value becomes a boundary with its own salted band."""
        fractions = [band / self.n_bands for band in range(1, self.n_bands)]
        quantiles = F.array_distinct(
            F.percentile_approx(column, fractions, 100 * self.n_bands)
        )
        boundaries = df.groupBy(*self.group).agg(
            F.when(F.count("*") > self.max_rows, quantiles).alias("cuts")
        )
        # Approximate quantiles can change on task retry; materialize them so all rows use the same boundaries.
        boundaries = materialize(boundaries.dropna(), "cuts")
        is_boundary = F.array_contains("cuts", F.col(column))
        band = 2 * F.size(
            F.filter("cuts", lambda boundary: boundary < F.col(column))
        ) + is_boundary.cast("int")
        salt = F.when(
            is_boundary, F.pmod(F.xxhash64(*df.columns), self.n_bands)
        ).otherwise(0)
        partition_exprs = {"band": F.coalesce(band, F.lit(0)), "salt": salt}
        return materialize(
            lookup_join(df, boundaries, self.group)
            .withColumns(partition_exprs)
            .drop("cuts"),
            "bands",
        )
