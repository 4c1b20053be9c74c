"""Select representative locales for each panel using k-medoids with best-swap local search.

The search starts from the most central locales and applies the best single swap until none reduces the cost
by more than :data:`MIN_COST_REDUCTION`. Costs are compared at nine decimals, so reruns are deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.functions.numbers import rounded_sort_key
from placekin.joins import lookup_join
from placekin.operators.blocks import EncodedLabels
from placekin.operators.groups import MAX_TASK_ROWS, apply_per_group, split_by_size
from placekin.operators.neighbours import top_n_per_group
from placekin.operators.similarity import symmetrize_pairs
from placekin.options import ORDER_SCALE
from placekin.schema import PANEL_KEY, INDICATOR_LOCALE_KEY
from placekin.scratch import materialize

MIN_COST_REDUCTION = 0.002


def _select_medoids_local(scores: pa.Table, n_medoids: int) -> dict:
    locales, endpoints = EncodedLabels.of(scores["locale"], scores["comp_locale"])
    left, right = endpoints.reshape(2, -1)
    distances = scores["weighted_distance"].to_numpy()
    penalty = 1 + np.fmax.reduce(distances, initial=0.0)
    cost = np.full((len(locales), len(locales)), penalty)
    cost[left, right] = cost[right, left] = np.nan_to_num(distances, nan=penalty)
    np.fill_diagonal(cost, 0.0)
    rounded_cost = np.rint(cost * ORDER_SCALE)

    medoids = np.argsort(rounded_cost.sum(axis=1), kind="stable")[:n_medoids]
    while True:
        fallbacks = [
            rounded_cost[np.delete(medoids, slot)].min(axis=0, initial=np.inf)
            for slot in range(len(medoids))
        ]
        totals = np.array(
            [np.minimum(rounded_cost, fallback).sum(axis=1) for fallback in fallbacks]
        )
        slot, candidate = np.unravel_index(totals.argmin(), totals.shape)
        if totals[slot, candidate] >= (1 - MIN_COST_REDUCTION) * totals[0, medoids[0]]:
            break
        medoids[slot] = candidate

    medoids.sort()
    nearest = medoids[rounded_cost[medoids].argmin(axis=0)]
    nearest[medoids] = medoids
    return {
        "locale": locales,
        "representative": locales.take(nearest),
        "cost": cost[nearest, np.arange(len(locales))],
    }


def _find_best_swaps(
    costs: DataFrame, locales: DataFrame, medoids: DataFrame, n_medoids: int
) -> DataFrame:
    """Return the ``slot`` and ``candidate`` of each panel's best swap, if it reduces the cost enough.

    A locale's fallback for a slot is its cost with that medoid removed. A candidate reduces the cost
    wherever it is cheaper than the fallback, which is never the case for missing pairs.
    """
    slots = range(1, n_medoids + 1)

    def min_cost_where(condition: Column) -> Column:
        return F.least(
            F.min(F.when(condition, F.col("key"))), F.min(rounded_sort_key("penalty"))
        )

    medoid_costs = locales.join(
        costs.join(medoids, [*PANEL_KEY, "comp_locale"]), [*PANEL_KEY, "locale"], "left"
    )
    fallbacks = medoid_costs.groupBy(*PANEL_KEY, "locale").agg(
        min_cost_where(F.lit(True)).alias("now"),
        *(
            min_cost_where(F.col("slot") != slot).alias(f"without{slot}")
            for slot in slots
        ),
    )
    fallbacks = materialize(fallbacks, "fallbacks")
    totals = fallbacks.groupBy(PANEL_KEY).agg(
        *(F.sum(name).alias(name) for name in fallbacks.columns[len(PANEL_KEY) + 1 :])
    )
    cost_reductions = (
        costs.join(fallbacks, [*PANEL_KEY, "locale"], "left")
        .groupBy(*PANEL_KEY, F.col("comp_locale").alias("candidate"))
        .agg(
            *(
                F.sum(F.greatest(F.col(f"without{s}") - F.col("key"), F.lit(0))).alias(
                    f"saves{s}"
                )
                for s in slots
            )
        )
    )
    swaps = [
        F.struct(
            (F.col(f"without{s}") - F.col(f"saves{s}")).alias("total"),
            F.lit(s).alias("slot"),
            "candidate",
        )
        for s in slots
    ]
    best_swap = F.min(F.array_min(F.array(swaps))).alias("swap")
    best_per_panel = (
        lookup_join(cost_reductions, totals, PANEL_KEY)
        .groupBy(*PANEL_KEY, "now")
        .agg(best_swap)
    )
    improving_swaps = best_per_panel.filter(
        F.col("swap.total") < (1 - MIN_COST_REDUCTION) * F.col("now")
    )
    return improving_swaps.select(*PANEL_KEY, "swap.slot", "swap.candidate")


def _select_medoids_distributed(scores: DataFrame, n_medoids: int) -> DataFrame:
    is_self_pair = F.col("locale") == F.col("comp_locale")
    penalties = scores.groupBy(PANEL_KEY).agg(
        (1 + F.max(F.nanvl("weighted_distance", F.lit(0.0)))).alias("penalty")
    )
    locales = materialize(
        lookup_join(
            scores.filter(is_self_pair).select(*PANEL_KEY, "locale"),
            penalties,
            PANEL_KEY,
        ),
        "places",
    )
    costs = (
        symmetrize_pairs(scores)
        .withColumn(
            "cost", F.when(is_self_pair, 0.0).otherwise(F.col("weighted_distance"))
        )
        .filter(~F.isnan("cost"))
        .withColumn("key", rounded_sort_key("cost"))
    )

    centrality = (
        costs.join(locales, [*PANEL_KEY, "locale"], "left")
        .groupBy(*PANEL_KEY, "comp_locale")
        .agg(F.sum(rounded_sort_key("penalty") - F.col("key")).alias("saves"))
    )
    medoids = top_n_per_group(
        centrality, PANEL_KEY, [F.desc("saves"), "comp_locale"], n_medoids
    )
    medoids = materialize(
        medoids.select(*PANEL_KEY, F.col("rank").alias("slot"), "comp_locale"), "chosen"
    )
    while not (
        swaps := materialize(
            _find_best_swaps(costs, locales, medoids, n_medoids), "swaps"
        )
    ).isEmpty():
        swapped = medoids.join(swaps, [*PANEL_KEY, "slot"], "left")
        medoids = materialize(
            swapped.select(
                *PANEL_KEY,
                "slot",
                F.coalesce("candidate", "comp_locale").alias("comp_locale"),
            ),
            "chosen",
        )

    medoid_costs = costs.join(medoids, [*PANEL_KEY, "comp_locale"], "left_semi")
    pairs = lookup_join(locales, medoids, PANEL_KEY, "inner").join(
        medoid_costs, [*PANEL_KEY, "locale", "comp_locale"], "left"
    )
    assignment = F.struct(
        ~is_self_pair,
        rounded_sort_key("cost"),
        F.col("comp_locale").alias("representative"),
        "cost",
    )
    pair_costs = pairs.withColumn("cost", F.coalesce("cost", "penalty"))
    nearest = pair_costs.groupBy(*PANEL_KEY, "locale").agg(
        F.min(assignment).alias("offer")
    )
    return nearest.select(*PANEL_KEY, "locale", "offer.representative", "offer.cost")


def select_medoids(
    scores: DataFrame, n_medoids: int = 5, max_scores: int = MAX_TASK_ROWS
) -> DataFrame:
    """Assign each locale to one of its panel's ``n_medoids`` medoids and report the assignment ``cost``.

    The cost of a missing or NaN pair is the panel's maximum score plus 1.

    Args:
        scores: One row per scored pair, including self-pairs.
    """
    small_panels, large_panels = split_by_size(scores, PANEL_KEY, max_scores)
    schema = "locale string, representative string, cost double"
    assignments = apply_per_group(
        small_panels,
        PANEL_KEY,
        lambda panel: _select_medoids_local(panel, n_medoids),
        schema,
    )
    if large_panels is not None:
        assignments = assignments.unionByName(
            _select_medoids_distributed(large_panels, n_medoids)
        )
    return assignments.select(
        *INDICATOR_LOCALE_KEY, "locale_class", "representative", "cost"
    )
