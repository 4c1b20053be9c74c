"""Data quality, coverage and cardinality reports for the observation archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import (
    clean_dimension,
    dataset_id,
    locale_class,
    parent_locale,
    study_id,
)
from placekin.functions.numbers import is_finite
from placekin.functions.text import all_non_empty, null_if_empty
from placekin.joins import lookup_join
from placekin.operators.cells import (
    has_required_keys,
    filter_scorable,
    filter_valid,
    with_locale_class,
)
from placekin.options import NATIONAL_LOCALE
from placekin.schema import CELL_KEY, PANEL_KEY, INDICATOR_LOCALE_KEY, SERIES_KEY

# 2**14 registers give a standard error of 0.8 %.
HLL_LG_CONFIG_K = 14


def build_quality_report(
    observations: DataFrame, national_locale: str = NATIONAL_LOCALE
) -> DataFrame:
    """Count each indicator's rows by validation outcome, along with its duplicate and conflicting cells."""
    outcomes = [
        "n_missing_key",
        "n_null_value",
        "n_not_finite",
        "n_national",
        "n_scored",
    ]
    outcome = (
        F.when(~has_required_keys(), "n_missing_key")
        .when(F.isnull("value"), "n_null_value")
        .when(~is_finite("value"), "n_not_finite")
        .when(F.col("locale") == national_locale, "n_national")
        .otherwise("n_scored")
    )
    df = observations.fillna({"indicator_id": ""})
    cells = df.groupBy(*CELL_KEY, outcome.alias("outcome")).agg(
        F.count("*").alias("copies"),
        (F.min("value") != F.max("value")).alias("conflicting"),
    )
    is_scored = F.col("outcome") == "n_scored"
    counts = cells.groupBy("indicator_id").agg(
        F.sum("copies").alias("n_rows"),
        *(
            F.sum(F.when(F.col("outcome") == name, F.col("copies")).otherwise(0)).alias(
                name
            )
            for name in outcomes
        ),
        F.count_if(is_scored).alias("n_cells"),
        F.count_if(is_scored & (F.col("copies") > 1)).alias("n_repeated_cells"),
        F.count_if(is_scored & F.col("conflicting")).alias("n_conflicting_cells"),
    )
    file_counts = df.groupBy("indicator_id").agg(
        F.count_distinct("file_id").alias("n_files")
    )
    return counts.join(file_counts, "indicator_id", "left")


def build_locale_directory(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """List each observed locale code with its class, parent, registration status and usage counts."""
    usage = (
        observations.filter(all_non_empty("locale"))
        .groupBy("locale")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(null_if_empty("indicator_id")).alias("n_indicators"),
        )
    )
    return _with_registered_flag(usage, registry).select(
        "locale",
        locale_class("locale").alias("locale_class"),
        parent_locale("locale").alias("parent_locale"),
        "registered",
        "n_rows",
        "n_indicators",
    )


def suggest_locale_codes(directory: DataFrame, registry: DataFrame) -> DataFrame:
    """Suggest a registered code for each unregistered code from :func:`build_locale_directory`.

    Matching ignores case, spaces and punctuation. The fallback also ignores locale types and all but the first
    two letters of the country, so ``US::YC`` matches ``US:ST:YC`` and ``USA`` matches ``US``. The suggestion
    is null if there is no unique match.
    """
    normalized = F.regexp_replace(F.upper("locale"), "[^A-Z0-9:]", "")
    without_types = F.regexp_replace(normalized, ":[^:]*(:[^:]*|$)", ":$1")
    join_keys = {
        "spelling": F.translate(normalized, ":", ""),
        "ids": F.regexp_replace(without_types, "^([^:]{2})[^:]*", "$1"),
    }
    unregistered = directory.filter(~F.col("registered")).withColumns(join_keys)
    for name, key in join_keys.items():
        unique_match = F.when(F.count("*") == 1, F.min("locale")).alias(f"by_{name}")
        unregistered = unregistered.join(
            registry.groupBy(key.alias(name)).agg(unique_match), name, "left"
        )
    suggestion = F.coalesce(*(f"by_{name}" for name in join_keys)).alias(
        "suggested_locale"
    )
    return unregistered.select("locale", suggestion, "n_rows", "n_indicators")


def _with_registered_flag(df: DataFrame, registry: DataFrame) -> DataFrame:
    registered_locales = registry.select("locale", F.lit(True).alias("registered"))
    return df.join(registered_locales, "locale", "left").fillna({"registered": False})


def build_dimension_directory(observations: DataFrame) -> DataFrame:
    """List each indicator's dimensions with the study stripped, and count the ids sharing each resulting path."""
    dimensions = (
        observations.filter(all_non_empty("indicator_id", "dimension_id"))
        .groupBy("indicator_id", "dimension_id")
        .agg(
            clean_dimension("dimension_id").alias("clean_dimension"),
            F.count("*").alias("n_rows"),
        )
    )
    variant_counts = dimensions.groupBy("indicator_id", "clean_dimension").agg(
        F.count("*").alias("n_variants")
    )
    return lookup_join(
        dimensions, variant_counts, ["indicator_id", "clean_dimension"]
    ).select(
        "indicator_id",
        "dimension_id",
        study_id("dimension_id").alias("study_id"),
        "clean_dimension",
        F.split("clean_dimension", ">").alias("path"),
        "n_rows",
        "n_variants",
    )


def compute_panel_coverage(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute panel coverage and the expected number of distance rows per indicator and locale class."""
    scorable = filter_scorable(observations)
    vector_sizes = scorable.groupBy(*INDICATOR_LOCALE_KEY, "interval_id").agg(
        F.count_distinct("dimension_id").alias("cells")
    )
    interval_stats = (
        with_locale_class(vector_sizes)
        .groupBy(*PANEL_KEY, "interval_id")
        .agg(F.sum("cells").alias("cells"), F.count("*").alias("locales"))
        .groupBy(PANEL_KEY)
        .agg(
            F.sum("cells").alias("n_cells"),
            F.count("*").alias("n_intervals"),
            F.sum(F.col("locales") * F.col("locales")).alias("n_distance_rows"),
        )
    )
    locale_counts = (
        with_locale_class(
            _with_registered_flag(
                scorable.select(INDICATOR_LOCALE_KEY).distinct(), registry
            )
        )
        .groupBy(PANEL_KEY)
        .agg(
            F.count("*").alias("n_locales"),
            F.count_if("registered").alias("n_registered"),
        )
    )
    dimension_counts = (
        with_locale_class(scorable)
        .groupBy(PANEL_KEY)
        .agg(F.count_distinct("dimension_id").alias("n_dimensions"))
    )
    class_sizes = (
        with_locale_class(registry)
        .groupBy("locale_class")
        .agg(F.count("*").alias("class_size"))
    )
    grid_size = (
        F.col("n_locales").cast("double") * F.col("n_intervals") * F.col("n_dimensions")
    )
    return (
        interval_stats.join(locale_counts, PANEL_KEY, "left")
        .join(dimension_counts, PANEL_KEY, "left")
        .join(class_sizes, "locale_class", "left")
        .select(
            *PANEL_KEY,
            "n_cells",
            "n_locales",
            "n_intervals",
            "n_dimensions",
            (F.col("n_cells") / grid_size).alias("fill_rate"),
            (F.col("n_registered") / F.col("class_size")).alias("register_share"),
            "n_distance_rows",
        )
    )


def estimate_distinct_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct locales, series and cells per indicator, per dataset and overall in a single pass.

    Only HyperLogLog sketches are shuffled; the per-indicator sketches are merged into the wider scopes.
    """

    def build_scope(scope_kind: str, scope_id: Column) -> Column:
        return F.struct(
            F.lit(scope_kind).alias("scope_kind"), scope_id.alias("scope_id")
        )

    keys = {"n_locales": ["locale"], "n_series": SERIES_KEY, "n_cells": CELL_KEY}
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), HLL_LG_CONFIG_K).alias(name)
        for name, key in keys.items()
    ]
    indicator_sketches = (
        filter_valid(observations)
        .groupBy("indicator_id")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    scopes = F.array(
        build_scope("indicator", F.col("indicator_id")),
        build_scope("dataset", dataset_id("indicator_id")),
        build_scope("all", F.lit("all")),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in keys
    ]
    return (
        indicator_sketches.select(F.inline(scopes), "*")
        .groupBy("scope_kind", "scope_id")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
