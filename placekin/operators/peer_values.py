"""Benchmarking, imputation and gap analysis using the values of each place's nearest peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.numbers import exact_mean
from placekin.joins import lookup_join, copartitioned_lookup_join
from placekin.schema import (
    CELL_KEY,
    CROSS_SECTION_KEY,
    PAIR_KEY,
    INDICATOR_LOCALE_KEY,
    SERIES_KEY,
)
from placekin.scratch import materialize

PEER_KEY = ["indicator_id", "comp_locale"]
# Target number of an indicator's places whose peer values are aggregated together.
LOCALES_PER_COHORT = 10_000
# A cohort with more cells than this is hash-partitioned into slices by cross-section.
CELLS_PER_SLICE = 50_000
# Below this total, a pair's squared gaps are numerical noise and their shares are not meaningful.
SUM_SQUARES_EPSILON = 1e-12


def _plan_cohorts_and_slices(
    cell_counts: DataFrame, peers: DataFrame, cohort_places: int
) -> DataFrame:
    """Return ``n_cohorts`` and ``n_slices`` for indicators that need more than one of either.

    One place can be a peer of all others, so the places referencing it are hashed into bounded cohorts to limit skew.
    """
    list_counts = peers.groupBy("indicator_id").agg(
        F.count_if(F.col("peer_rank") == 1).alias("n_lists")
    )
    n_cohorts = F.floor(F.coalesce("n_lists", F.lit(0)) / cohort_places) + 1
    n_slices = F.ceil(F.col("count") / n_cohorts / CELLS_PER_SLICE)
    large_indicators = lookup_join(cell_counts, list_counts, ["indicator_id"]).filter(
        n_cohorts * n_slices > 1
    )
    return large_indicators.select(
        "indicator_id", n_cohorts.alias("n_cohorts"), n_slices.alias("n_slices")
    )


def _build_peer_links(peers: DataFrame) -> DataFrame:
    """Return the place-to-peer links, plus a self-link with a null rank for every place on either side."""
    locales = peers.select(
        "indicator_id", F.explode(F.array("locale", "comp_locale")).alias("locale")
    ).distinct()
    return peers.unionByName(
        locales.withColumn("comp_locale", F.col("locale")), allowMissingColumns=True
    )


def _aggregate_own_and_peer_values(
    cells: DataFrame, peers: DataFrame, cohort_places: int
) -> DataFrame:
    """Return a place's own ``value`` and peer statistics for every cell that it or one of its peers has.

    Each cell is shuffled once per cohort before fanning out to the places that reference it, so the copies
    are aggregated in the task that creates them. Both inputs are read several times.
    """
    partition_plan = materialize(
        _plan_cohorts_and_slices(
            cells.groupBy("indicator_id").count(), peers, cohort_places
        ),
        "divisions",
    )

    def with_partition_counts(df: DataFrame) -> DataFrame:
        return lookup_join(df, partition_plan, ["indicator_id"]).fillna(
            1, ["n_cohorts", "n_slices"]
        )

    def hash_to_cohort(locale_col: str) -> Column:
        return F.pmod(F.xxhash64(locale_col), F.col("n_cohorts"))

    links = with_partition_counts(_build_peer_links(peers)).withColumn(
        "cohort", hash_to_cohort("locale")
    )
    peer_cohorts = materialize(
        links.filter(F.col("n_cohorts") > 1).select(*PEER_KEY, "cohort").distinct(),
        "routes",
    )
    reverse_links = (
        links.groupBy(*PEER_KEY, "cohort", "n_slices")
        .agg(F.collect_list(F.struct("locale", "peer_rank")).alias("followers"))
        .select(
            *PEER_KEY,
            "cohort",
            "followers",
            F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"),
        )
    )
    values = lookup_join(
        with_partition_counts(
            cells.select(
                *CROSS_SECTION_KEY, F.col("locale").alias("comp_locale"), "value"
            )
        ),
        peer_cohorts,
        PEER_KEY,
    )
    keyed_values = values.select(
        *CROSS_SECTION_KEY,
        "comp_locale",
        "value",
        F.coalesce("cohort", hash_to_cohort("comp_locale")).alias("cohort"),
        F.pmod(F.xxhash64(*CROSS_SECTION_KEY), F.col("n_slices")).alias("slice"),
    )
    partition_cols = ["indicator_id", "cohort", "slice"]
    joined = copartitioned_lookup_join(
        keyed_values,
        [(reverse_links, [*partition_cols, "comp_locale"])],
        partition_cols,
        cells.count(),
    )
    self_link = F.array(
        F.struct(
            F.col("comp_locale").alias("locale"),
            F.lit(None).cast("int").alias("peer_rank"),
        )
    )
    exploded = joined.select(
        *CROSS_SECTION_KEY,
        "cohort",
        "slice",
        "value",
        F.inline(F.coalesce("followers", self_link)),
    )
    own_value = F.when(F.isnull("peer_rank"), F.col("value"))
    peer_value = F.when(F.isnotnull("peer_rank"), F.col("value"))
    summaries = exploded.groupBy(*CELL_KEY, "cohort", "slice").agg(
        F.count("*").alias("n_rows"),
        F.max(own_value).alias("value"),
        F.count(peer_value).alias("n_peers"),
        exact_mean(peer_value).alias("peer_mean"),
        F.min(peer_value).alias("peer_min"),
        F.max(peer_value).alias("peer_max"),
        F.min("peer_rank").alias("peer_rank"),
    )
    return summaries.drop("cohort", "slice")


def benchmark_against_peers(
    cells: DataFrame, peers: DataFrame, cohort_places: int = LOCALES_PER_COHORT
) -> DataFrame:
    """Return each cell with the count, mean, min and max of the same cell across the place's peers."""
    cells = materialize(cells.select(*CELL_KEY, "value"), "cells")
    summaries = _aggregate_own_and_peer_values(
        cells, materialize(peers, "peers"), cohort_places
    )
    return summaries.filter(F.isnotnull("value")).drop("n_rows", "peer_rank")


def impute_from_peers(
    cells: DataFrame, peers: DataFrame, cohort_places: int = LOCALES_PER_COHORT
) -> DataFrame:
    """Impute each place's missing cells with the peer mean, where at least one peer has a value."""
    cells = materialize(cells.select(*CELL_KEY, "value"), "cells")
    peers = materialize(peers, "peers")
    missing = _aggregate_own_and_peer_values(cells, peers, cohort_places).filter(
        F.isnull("value")
    )
    return lookup_join(missing, peers, [*INDICATOR_LOCALE_KEY, "peer_rank"]).select(
        *CELL_KEY,
        F.col("peer_mean").alias("imputed_value"),
        F.col("n_peers").alias("n_donors"),
        F.col("comp_locale").alias("nearest_donor"),
    )


def compute_nearest_peer_gaps(standardised: DataFrame, peers: DataFrame) -> DataFrame:
    """Compute the z-score gap to each place's nearest peer per dimension, and its share of the total squared gap.

    ``standardised`` is counted before it is read, so it should be materialized to avoid recomputation.
    """
    nearest = materialize(
        peers.filter(F.col("peer_rank") == 1).select(*PAIR_KEY, "peer_rank"), "peers"
    )
    cells = standardised.select(*CELL_KEY, F.col("zscore").alias("value"))
    gap = F.col("value") - F.col("peer_min")
    dimension_gaps = materialize(
        _aggregate_own_and_peer_values(cells, nearest, LOCALES_PER_COHORT)
        .filter(F.col("n_rows") > 1)
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("n_intervals"),
            F.avg(gap).alias("mean_gap"),
            F.sum(gap * gap).alias("squared_gap"),
        ),
        "gaps",
    )
    pair_gaps = copartitioned_lookup_join(
        dimension_gaps,
        [(nearest.select(PAIR_KEY), INDICATOR_LOCALE_KEY)],
        INDICATOR_LOCALE_KEY,
        dimension_gaps.count(),
    )
    total = F.sum("squared_gap").over(
        Window.partitionBy(F.xxhash64(*INDICATOR_LOCALE_KEY), *INDICATOR_LOCALE_KEY)
    )
    share = F.when(total >= SUM_SQUARES_EPSILON, F.col("squared_gap") / total).alias(
        "gap_share"
    )
    return pair_gaps.select(
        *PAIR_KEY, "dimension_id", "n_intervals", "mean_gap", "squared_gap", share
    )
