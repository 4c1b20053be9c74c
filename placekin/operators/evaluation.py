"""Evaluate scores by backtesting peer predictions and checking request coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import calendar_year
from placekin.functions.text import all_non_empty
from placekin.joins import broadcast_if_small, lookup_join
from placekin.operators.cells import (
    aggregate_duplicates,
    filter_scorable,
    with_locale_class,
    filter_yearly,
)
from placekin.operators.peer_values import benchmark_against_peers
from placekin.operators.peers import find_nearest_peers
from placekin.operators.similarity import build_panel_tiles
from placekin.options import NATIONAL_LOCALE, EPSILON, PEER_COUNT
from placekin.partitions import repartition_by_keys
from placekin.schema import (
    CELL_KEY,
    CLASS_CROSS_SECTION_KEY,
    PANEL_KEY,
    INDICATOR_LOCALE_KEY,
)
from placekin.scratch import materialize


def backtest_peers(observations: DataFrame, peer_count: int = PEER_COUNT) -> DataFrame:
    """Backtest peer predictions per indicator and locale class, holding out the latest year from peer selection.

    ``peer_error`` is the mean absolute error of the peer mean. ``class_error`` is the same metric for the
    baseline, the mean of all other locales in the class. ``skill`` is the relative error reduction; at 0 or
    below, the peers do no better than the baseline. It is null when the peers include every other
    locale, because both predictions are then identical by construction.
    """
    yearly = filter_yearly(filter_scorable(observations))
    # Take the max of the numeric year, since a max over strings would make Spark sort all rows.
    latest_interval = F.format_string(
        "Y1:%04d", F.max(calendar_year("interval_id"))
    ).alias("interval_id")
    latest_years = broadcast_if_small(
        materialize(yearly.groupBy("indicator_id").agg(latest_interval), "latest-years")
    )
    train, holdout = (
        lookup_join(yearly, latest_years, latest_years.columns, how)
        for how in ("left_anti", "left_semi")
    )
    cells = materialize(
        aggregate_duplicates(repartition_by_keys(holdout, CELL_KEY, holdout.count())),
        "held-out",
    )
    class_totals = cells.groupBy(CLASS_CROSS_SECTION_KEY).agg(
        F.sum("value").alias("total"), F.count("*").alias("n_places")
    )
    predictions = benchmark_against_peers(
        cells, find_nearest_peers(build_panel_tiles(train), peer_count)
    ).filter(F.col("n_peers") > 0)

    value = F.col("value")
    leave_one_out_mean = F.try_divide(F.col("total") - value, F.col("n_places") - 1)
    peer_error = F.avg(F.abs(value - F.col("peer_mean")))
    class_error = F.avg(F.abs(value - leave_one_out_mean))
    has_non_peers = F.bool_or(F.col("n_peers") < F.col("n_places") - 1)
    has_class_error = class_error > EPSILON * (1 + F.avg(F.abs(value)))
    return (
        lookup_join(
            with_locale_class(predictions), class_totals, CLASS_CROSS_SECTION_KEY
        )
        .groupBy(PANEL_KEY)
        .agg(
            F.count("*").alias("n_cells"),
            peer_error.alias("peer_error"),
            class_error.alias("class_error"),
            F.when(has_non_peers & has_class_error, 1 - peer_error / class_error).alias(
                "skill"
            ),
        )
    )


def find_unmet_requests(
    requests: DataFrame, scored_locales: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the indicator-locale pairs requested by the front end that have no scores, with the ``cause``.

    The cause is the first match among ``unscored_indicator``, ``national``, ``unknown_place`` and
    ``not_reported``. Duplicate deliveries of a request are counted once.
    """
    request_stats = (
        requests.filter(all_non_empty(*INDICATOR_LOCALE_KEY))
        .groupBy(INDICATOR_LOCALE_KEY)
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    scored_indicators = scored_locales.select(
        "indicator_id", F.lit(True).alias("scored")
    ).distinct()
    cause = (
        F.when(F.isnull("scored"), "unscored_indicator")
        .when(F.col("locale") == NATIONAL_LOCALE, "national")
        .when(F.isnull("registered"), "unknown_place")
        .otherwise("not_reported")
    )
    unmet = lookup_join(
        request_stats.join(scored_locales, INDICATOR_LOCALE_KEY, "left_anti"),
        scored_indicators,
        ["indicator_id"],
    )
    enriched = lookup_join(
        unmet, registry.select("locale", F.lit(True).alias("registered")), ["locale"]
    )
    return enriched.select(*request_stats.columns, cause.alias("cause"))
