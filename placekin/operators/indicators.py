"""Filter indicators and split them by size to handle data skew.

Every grouping key used in scoring starts with the indicator. Once the data is partitioned by
indicator, cleaning, standardising and packing need no further shuffle. This works for nearly all
indicators; the few large ones are shuffled at each step on finer-grained keys.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.text import all_non_empty
from placekin.joins import broadcast_if_small, lookup_join, with_aggregates
from placekin.partitions import repartition_by_keys
from placekin.schema import CELL_KEY
from placekin.scratch import materialize

# Maximum number of indicator or file keys to push down to a scan as a filter.
MAX_PUSHED_KEYS = 1_000
# Maximum row count of a regular indicator: about 20 MB, a fraction of a typical task's input.
MAX_REGULAR_INDICATOR_ROWS = 150_000
MAX_REGULAR_ROWS_SETTING = "spark.placekin.maxOrdinaryRows"


def select_distinct_indicators(df: DataFrame) -> DataFrame:
    """Return the distinct non-empty indicator ids in ``df``."""
    return df.filter(all_non_empty("indicator_id")).select("indicator_id").distinct()


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` by single-column ``keys`` into (matched, unmatched) rows; matched is None if there are no keys."""
    return _split_by_collected_keys(
        df, keys, [key for (key,) in keys.take(MAX_PUSHED_KEYS + 1)]
    )


def _split_by_collected_keys(
    df: DataFrame, keys: DataFrame, listed: list[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` by ``keys``. ``listed`` must hold either all the keys or more than ``MAX_PUSHED_KEYS`` of them."""
    if not listed:
        return None, df
    if len(listed) <= MAX_PUSHED_KEYS:
        is_listed = F.col(*keys.columns).isin(listed)
        return df.filter(is_listed), df.filter(~is_listed)
    keys = broadcast_if_small(materialize(keys, "keys"))
    return tuple(
        lookup_join(df, keys, keys.columns, how) for how in ("left_semi", "left_anti")
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows matching ``keys``, using predicate pushdown for small key sets and a semi join otherwise."""
    matched, _ = split_by_keys(df, keys)
    return df.filter(F.lit(False)) if matched is None else matched


def filter_by_indicators(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Keep rows belonging to the given indicators."""
    return filter_by_keys(df, indicators.select("indicator_id"))


@dataclass(frozen=True)
class IndicatorSubset:
    """Rows for a subset of indicators, with about ``n_rows`` in total and at most ``max_rows`` per indicator."""

    rows: DataFrame
    max_rows: float = math.inf
    n_rows: int = 0

    @property
    def ordinary(self) -> bool:
        """Whether this subset holds regular indicators, each of which fits in a single task."""
        return self.max_rows < math.inf

    def partitioned(self) -> DataFrame:
        """Repartition the rows by indicator for regular indicators, or by cell key for large ones.

        Duplicate cells are rare, so aggregating before the shuffle would hold a task's entire input in memory.
        """
        return repartition_by_keys(
            self.rows, ["indicator_id"] if self.ordinary else CELL_KEY, self.n_rows
        )

    def attach(
        self, cells: DataFrame, group: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add group-level ``aggregates`` to each cell in this subset.

        For large indicators, a window would send a skewed group to a single task. Their groups are
        instead combined map-side and joined back in evenly sized tasks.
        """
        if self.ordinary:
            # Ids share long prefixes, so a leading hash makes the sort much cheaper.
            group_window = Window.partitionBy(F.xxhash64(*group), *group)
            return cells.withColumns(
                {
                    name: aggregate.over(group_window)
                    for name, aggregate in aggregates.items()
                }
            )
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return with_aggregates(cells, group, agg_exprs, CELL_KEY, self.n_rows)


def split_by_indicator_size(
    df: DataFrame, size_reference: DataFrame
) -> list[IndicatorSubset]:
    """Split ``df`` into regular indicators and large ones, if any, by their row counts in ``size_reference``."""
    max_rows = int(
        df.sparkSession.conf.get(
            MAX_REGULAR_ROWS_SETTING, str(MAX_REGULAR_INDICATOR_ROWS)
        )
    )
    counts = (
        size_reference.filter(all_non_empty("indicator_id"))
        .groupBy("indicator_id")
        .count()
    )
    # Regular indicators are summed under a null id, which sorts first.
    large_indicator_id = F.when(F.col("count") > max_rows, F.col("indicator_id")).alias(
        "indicator_id"
    )
    totals = counts.groupBy(large_indicator_id).agg(F.sum("count"))
    sizes = dict(totals.orderBy("indicator_id").take(MAX_PUSHED_KEYS + 2))
    n_regular = sizes.pop(None, 0)
    large, regular = _split_by_collected_keys(
        df, totals.select("indicator_id").dropna(), list(sizes)
    )
    n_large = (
        sum(sizes.values())
        if len(sizes) <= MAX_PUSHED_KEYS
        else totals.dropna().groupBy().sum().first()[0]
    )
    return [IndicatorSubset(regular, max_rows, n_regular)] + (
        [] if large is None else [IndicatorSubset(large, n_rows=n_large)]
    )


def apply_per_subset(
    subsets: Iterable[IndicatorSubset], func: Callable[[IndicatorSubset], DataFrame]
) -> DataFrame:
    """Apply ``func`` to each subset and union the results last, because a union discards partitioning information."""
    return reduce(DataFrame.unionByName, map(func, subsets))
