"""Exact and approximate k-nearest-neighbour search within groups, for any symmetric cost function."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.numbers import rounded_sort_key
from placekin.joins import lookup_join
from placekin.operators.groups import split_by_group_keys
from placekin.operators.indicators import MAX_REGULAR_INDICATOR_ROWS
from placekin.operators.tile import Tile
from placekin.operators.tiling import Tiles, Tiling
from placekin.options import ORDER_SCALE
from placekin.partitions import repartition_by_keys
from placekin.scratch import drop_materialized, materialize

# Returns the cost matrix between a tile's left and right members, with NaN for incomparable pairs.
CostFunction = Callable[[Tile], np.ndarray]

# Ball members are selected from strata of this size, so no ranking window spans a whole large group.
MEMBERS_PER_STRATUM = 20_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``rank``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, which keeps skewed groups small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _top_k_indices(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` lowest costs. Members are sorted, so ties break by lowest index."""
    comparable = ~np.isnan(costs)
    if k >= costs.shape[1]:
        return np.nonzero(comparable)
    keys = np.where(comparable, np.rint(costs * ORDER_SCALE), np.inf)
    threshold = np.partition(keys, k - 1, axis=1)[:, [k - 1]]
    below = keys < threshold
    tied = (keys == threshold) & comparable
    return np.nonzero(
        below | tied & (tied.cumsum(axis=1) <= k - below.sum(axis=1, keepdims=True))
    )


def _select_tile_candidates(
    tiles: Tiles, cost_fn: CostFunction, k: int, for_both_sides: bool
) -> DataFrame:
    """Select each tile's ``k`` lowest-cost partners per left member, and per right member if ``for_both_sides``."""

    def select_candidates(tile: Tile) -> Iterator[dict]:
        costs = np.where(tile.is_self_pair(), np.nan, cost_fn(tile))
        i, j = _top_k_indices(costs, k)
        yield tile.name_pairs(i, j) | {"cost": costs[i, j]}
        if for_both_sides and not tile.is_diagonal:
            j, i = _top_k_indices(costs.T, k)
            yield {
                "member": tile.right_members.take(j),
                "partner": tile.left_members.take(i),
                "cost": costs[i, j],
            }

    return tiles.map(select_candidates, "cost double")


def _merge_candidates(candidates: DataFrame, tiling: Tiling, k: int) -> DataFrame:
    return top_n_per_group(
        candidates,
        [*tiling.group, tiling.member],
        [rounded_sort_key("cost"), tiling.partner],
        k,
    )


def nearest(tiles: Tiles, cost_fn: CostFunction, k: int) -> DataFrame:
    """Return each member's ``k`` nearest neighbours with ``cost`` and ``rank``, breaking ties by ascending name."""
    tiling = tiles.tiling
    candidates = _select_tile_candidates(tiles, cost_fn, k, for_both_sides=True)
    return _merge_candidates(
        repartition_by_keys(candidates, [*tiling.group, tiling.member], tiles.n_rows),
        tiling,
        k,
    )


def _union_with_side_flag(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )


@dataclass(frozen=True)
class LandmarkSearch:
    """Approximate k-NN search using random ball cover (Cayton, 2012), refined with two-hop neighbours.

    Some members are sampled as landmarks, each with a *ball* of its nearest members. Each member is compared
    with the ball of its nearest landmark, and then with the two-hop neighbours outside that ball.
    For a group of n members, the landmark count and ball size are both O(sqrt(n)), so these steps score
    O(n^1.5) pairs. A group that fits in a single ball is searched exactly.

    For all other groups, a sample of *trial* members is searched exhaustively. This ground truth determines how
    many landmarks must be probed to reach ``recall``, and every member of the group then probes that many.
    The probe count is not capped, so a group with no structure can cost more than a brute-force search.

    Attributes:
        ball_factor: The ball size as a multiple of the square root of the group size.
        overlap: The average number of balls that contain each member of a large group.
        recall: The fraction of true neighbours that the search must find for a group's trial members.
        n_trials: The number of trial members per group. With the defaults, a group-wide recall of 0.9 is
            more than three standard errors below the sample recall.
    """

    tiling: Tiling
    cost: CostFunction
    ball_factor: float = 16.0
    overlap: float = 8.0
    recall: float = 0.95
    n_trials: int = 400

    def nearest(self, cells: DataFrame, k: int) -> DataFrame:
        """Return a deterministic approximation of :func:`nearest`. Neighbours may be missed, but costs are exact."""
        cells = materialize(
            cells.select(*self._key, *self.tiling.axes, self.tiling.value), "cells"
        )
        members = materialize(self._members(cells), "members")
        is_large = (F.col("size") > F.col("quota")) | (
            F.col("size") * F.col("usual_cells") > MAX_REGULAR_INDICATOR_ROWS
        )
        small_groups, large_groups = split_by_group_keys(
            cells, members.filter(is_large).select(*self.tiling.group).distinct()
        )
        small_group_tiles = self.tiling.within_small(
            repartition_by_keys(small_groups, self.tiling.group, cells.count())
        )
        exact_neighbours = nearest(small_group_tiles, self.cost, k)
        if large_groups is None:
            return exact_neighbours
        search = replace(self, tiling=replace(self.tiling, bundled=True))
        bundles = materialize(self.tiling.bundle(large_groups), "bundles")
        return exact_neighbours.unionByName(
            search._by_landmarks(bundles, members.filter(is_large), k)
        )

    def _by_landmarks(self, cells: DataFrame, members: DataFrame, k: int) -> DataFrame:
        costs = materialize(self._landmark_costs(cells, members), "landmark-costs")
        nearest_landmark = F.min(F.struct("cost", "landmark"))["landmark"].alias(
            "landmark"
        )
        assignments = materialize(
            costs.groupBy(self._key).agg(nearest_landmark), "homes"
        )
        stratum_window = Window.partitionBy(*self._ball, "stratum").orderBy(
            "cost", self.tiling.member
        )
        ball_members = costs.withColumn(
            "rank", F.row_number().over(stratum_window)
        ).filter(F.col("rank") <= F.col("quota"))
        balls = materialize(ball_members.select(assignments.columns), "balls")

        first_pass = materialize(
            self._best(self._compare(cells, assignments, balls, k), k), "neighbours"
        )
        two_hop = materialize(
            self._second_neighbours(first_pass, assignments).subtract(balls),
            "candidates",
        )
        second_pass = self._compare(
            cells,
            lookup_join(assignments, two_hop, self._ball, "left_semi"),
            two_hop,
            k,
        )
        neighbours = self._best(first_pass.drop("rank").unionByName(second_pass), k)

        multi_ball_members = members.filter(F.col("size") > F.col("quota"))
        if not multi_ball_members.isEmpty():
            # A member may be in no ball. Add it to its nearest landmark's ball so every pair is reachable.
            cover = balls.union(assignments).distinct()
            neighbours = self._widen(
                cells, multi_ball_members, costs, cover, neighbours, k
            )
        drop_materialized(costs)
        return neighbours

    @property
    def _key(self) -> list[str]:
        return [*self.tiling.group, self.tiling.member]

    @property
    def _ball(self) -> list[str]:
        return [*self.tiling.group, "landmark"]

    @property
    def _pair(self) -> list[str]:
        return [*self._key, self.tiling.partner]

    def _best(self, candidates: DataFrame, k: int) -> DataFrame:
        return _merge_candidates(candidates, self.tiling, k)

    def _members(self, cells: DataFrame) -> DataFrame:
        """Return each member with its cell count and its group's search parameters."""
        group_cols = list(self.tiling.group)
        group_size = F.count("*")
        members = cells.groupBy(self._key).agg(F.count("*").alias("n_cells"))
        ball_size = self.ball_factor * F.sqrt(group_size)
        n_strata = F.ceil(group_size / MEMBERS_PER_STRATUM)
        group_params = members.groupBy(group_cols).agg(
            group_size.alias("size"),
            F.greatest(
                F.ceil(self.overlap * (group_size / ball_size - 1)), F.lit(0)
            ).alias("last_slot"),
            n_strata.alias("n_strata"),
            F.ceil(ball_size / n_strata).alias("quota"),
            F.avg("n_cells").alias("usual_cells"),
        )
        return lookup_join(members, group_params, group_cols)

    def _landmark_costs(self, cells: DataFrame, members: DataFrame) -> DataFrame:
        """Return each member's ``cost`` sort key per ``landmark``, its ``stratum`` and the stratum's ``quota``."""
        tiling = self.tiling
        group_cols = list(self.tiling.group)
        cost_fn = self.cost
        member_hash = F.xxhash64(F.lit("landmark"), tiling.member)
        # Sparse members appear close to all others, which makes them poor landmarks.
        priority = F.struct(
            F.col("n_cells") < F.col("usual_cells"), member_hash, tiling.member
        )
        buckets = members.groupBy(
            *group_cols, F.pmod(member_hash, F.col("last_slot") + 1).alias("slot")
        )
        landmarks = buckets.agg(F.min(priority)[tiling.member].alias(tiling.member))

        def compute_pairwise_costs(tile: Tile) -> Iterator[dict]:
            i, j = np.indices(tile.shape).reshape(2, -1)
            yield tile.name_pairs(i, j) | {"cost": cost_fn(tile).ravel()}

        tiles = tiling.between(
            _union_with_side_flag(
                cells, lookup_join(cells, landmarks, self._key, "left_semi")
            )
        )
        return lookup_join(
            tiles.map(compute_pairwise_costs, "cost double"), members, self._key
        ).select(
            *self._key,
            F.col(tiling.partner).alias("landmark"),
            F.nanvl(rounded_sort_key("cost"), F.lit(np.inf)).alias("cost"),
            F.pmod(
                F.xxhash64(F.lit("stratum"), tiling.member), F.col("n_strata")
            ).alias("stratum"),
            "quota",
        )

    def _compare(
        self, cells: DataFrame, queries: DataFrame, candidates: DataFrame, k: int
    ) -> DataFrame:
        """Compare each query member with its landmark's candidates, keeping its top ``k`` per tile."""
        replicated_cells = lookup_join(
            cells, _union_with_side_flag(queries, candidates), self._key, "inner"
        )
        tiles = replace(self.tiling, group=self._ball).between(replicated_cells)
        return _select_tile_candidates(tiles, self.cost, k, for_both_sides=False).drop(
            "landmark"
        )

    def _second_neighbours(
        self, neighbours: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Return the two-hop neighbours of the members assigned to each landmark."""
        frontier, tiling = assignments, self.tiling
        for _ in range(2):
            edges = lookup_join(neighbours, frontier, self._key, "inner")
            frontier = edges.select(
                *tiling.group, F.col(tiling.partner).alias(tiling.member), "landmark"
            ).distinct()
        return frontier

    def _widen(
        self,
        cells: DataFrame,
        members: DataFrame,
        costs: DataFrame,
        cover: DataFrame,
        neighbours: DataFrame,
        k: int,
    ) -> DataFrame:
        """Refine ``neighbours`` in the groups of ``members``, using the probe count their trial members require."""
        tiling = self.tiling
        group_cols = list(self.tiling.group)
        sample_order = [F.xxhash64(F.lit("trial"), tiling.member), tiling.member]
        trials = materialize(
            top_n_per_group(members, group_cols, sample_order, self.n_trials).select(
                self._key
            ),
            "trials",
        )
        group_cells = lookup_join(
            cells, trials.select(group_cols).distinct(), group_cols, "left_semi"
        )
        tiles = tiling.between(
            _union_with_side_flag(
                lookup_join(cells, trials, self._key, "left_semi"), group_cells
            )
        )
        ground_truth = self._best(
            _select_tile_candidates(tiles, self.cost, k, for_both_sides=False), k
        )
        ground_truth, neighbours = (
            materialize(df.drop("rank"), "neighbours")
            for df in (ground_truth, neighbours)
        )

        trial_probes = self._in_probing_order(
            lookup_join(costs, trials, self._key, "left_semi")
        )
        probe_counts = materialize(
            self._probes_needed(ground_truth, neighbours, trial_probes, cover, k),
            "probe-counts",
        )
        scored_pairs = neighbours.unionByName(ground_truth)
        if not probe_counts.isEmpty():
            probes = self._in_probing_order(
                lookup_join(costs, probe_counts, group_cols, "inner")
            )
            queries = materialize(
                probes.filter(F.col("probe") <= F.col("n_probes")).select(
                    cover.columns
                ),
                "probes",
            )
            candidates = materialize(
                lookup_join(cover, probe_counts, group_cols, "left_semi"), "candidates"
            )
            scored_pairs = scored_pairs.unionByName(
                self._compare(cells, queries, candidates, k)
            )
        return self._best(
            scored_pairs.groupBy(self._pair).agg(F.min("cost").alias("cost")), k
        )

    def _in_probing_order(self, costs: DataFrame) -> DataFrame:
        return costs.withColumn(
            "probe",
            F.row_number().over(
                Window.partitionBy(self._key).orderBy("cost", "landmark")
            ),
        )

    def _probes_needed(
        self,
        ground_truth: DataFrame,
        neighbours: DataFrame,
        trial_probes: DataFrame,
        cover: DataFrame,
        k: int,
    ) -> DataFrame:
        """Return the minimum probe count to reach ``recall`` for each group whose trial members are below it."""
        partner_balls = cover.withColumnRenamed(self.tiling.member, self.tiling.partner)
        targets = lookup_join(
            trial_probes.select(*self._key, "landmark", "probe"),
            ground_truth,
            self._key,
            "inner",
        )
        probe_hits = lookup_join(
            targets, partner_balls, partner_balls.columns, "left_semi"
        ).select(*self._pair, "probe")
        # A partner tied with the farthest true neighbour also counts as a hit.
        thresholds = ground_truth.groupBy(self._key).agg(
            F.max(rounded_sort_key("cost")).alias("limit")
        )
        initial_hits = lookup_join(neighbours, thresholds, self._key, "inner").filter(
            rounded_sort_key("cost") <= F.col("limit")
        )
        all_hits = probe_hits.unionByName(
            initial_hits.select(*self._pair, F.lit(0).alias("probe"))
        )
        earliest_hits = top_n_per_group(
            all_hits.groupBy(self._pair).agg(F.min("probe").alias("probe")),
            self._key,
            ["probe"],
            k,
        )
        n_probes = F.get(
            F.sort_array(F.collect_list("probe")),
            F.ceil(self.recall * F.count("*")).cast("int") - 1,
        )
        return (
            earliest_hits.groupBy(*self.tiling.group)
            .agg(n_probes.alias("n_probes"))
            .filter(F.col("n_probes") > 0)
        )
