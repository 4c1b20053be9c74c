"""Incremental scoring: resume interrupted runs and apply corrections after source files are rewritten.

A new value changes every z-score in its cross-section but does not affect other indicators. Scores are
therefore recomputed and replaced per indicator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.config import JobConfig
from placekin.functions.codes import indicator_bucket
from placekin.functions.text import all_non_empty
from placekin.jobs.intake import parse_once
from placekin.jobs.scoring import result_tables
from placekin.jobs.serving import sync_configured
from placekin.joins import broadcast_if_small
from placekin.operators.cells import accepted, filter_rejected
from placekin.operators.indicators import (
    split_by_keys,
    select_distinct_indicators,
    filter_by_indicators,
)
from placekin.operators.similarity import build_panel_tiles, compute_weighted_distances
from placekin.operators.versions import current_files, from_files
from placekin.options import DEFAULT_SCORING, ScoringOptions
from placekin.schema import CELL_KEY, REJECTS_TABLE, SCORES_TABLE
from placekin.scratch import drop_materialized, materialize
from placekin.session import changed_settings
from placekin.sinks.revisions import RevisedTables
from placekin.sinks.tables import FolderTables
from placekin.sources.tsv import read_tsv

# Lineage table recording the source files of each indicator's stored scores.
SOURCES_TABLE = "scored_files"
# Once a task has this many files open, it sorts its remaining rows by output partition before writing them.
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def score_pending_indicators(
    observations: DataFrame,
    store: RevisedTables,
    n_batches: int = 8,
    options: ScoringOptions = DEFAULT_SCORING,
) -> None:
    """Write both result tables for all indicators not yet in ``store``.

    Indicators are scored in batches, each committed once both its tables are written, so an
    interruption loses at most one batch and partial writes are never visible.
    """
    pending = observations.filter(all_non_empty("indicator_id")).select(
        *CELL_KEY, "value"
    )
    if store.revisions():
        _, pending = split_by_keys(pending, store.indicators().select("indicator_id"))
    # Scan the input once and partition it so that each batch reads only its own files.
    with changed_settings(
        observations.sparkSession, {MAX_FILE_WRITERS_CONF: str(n_batches + 1)}
    ):
        pending = materialize(
            pending.withColumn("wave", indicator_bucket(n_batches)),
            "open",
            partition_by="wave",
        )
    batch_ids = sorted(pending.agg(F.collect_set("wave")).first()[0])
    # A first run with no indicators still creates both tables, empty.
    for batch_id in batch_ids if batch_ids or store.revisions() else [0]:
        batch = pending.filter(F.col("wave") == batch_id)
        store.replace(select_distinct_indicators(batch), result_tables(batch, options))
    drop_materialized(pending)


def resume_source_files(spark: SparkSession, config: JobConfig) -> None:
    """Score the TSV source files in batches, resuming where a previous run stopped."""
    parsed = parse_once(
        read_tsv(spark, config.source.path, config.source.glob), config.source.strict
    )
    root = f"{config.output.path}/resumable"
    FolderTables(root).rewrite(REJECTS_TABLE, filter_rejected(parsed))
    store = RevisedTables(spark, f"{root}/results")
    score_pending_indicators(accepted(parsed), store, options=config.scoring)
    sync_configured(store, config)


def refresh_from_listing(
    observations: DataFrame,
    listing: DataFrame,
    store: RevisedTables,
    options: ScoringOptions = DEFAULT_SCORING,
) -> None:
    """Update the stored scores to reflect the latest version of every object in ``listing``.

    Only indicators with rows in a version that became current or is no longer current are rescored.
    Indicators with no remaining rows are removed.
    """
    current_rows = from_files(
        observations,
        broadcast_if_small(materialize(current_files(listing), "current-files")),
    )
    sources = materialize(
        current_rows.select("indicator_id", "file_id").dropna().distinct(), "sources"
    )
    changes = sources
    if store.revisions():
        combined_sources = sources.unionByName(store.current(SOURCES_TABLE))
        changes = (
            combined_sources.groupBy(sources.columns)
            .count()
            .filter(F.col("count") == 1)
        )
    indicators = materialize(select_distinct_indicators(changes), "changed")
    if store.revisions() and indicators.isEmpty():
        return
    scores = compute_weighted_distances(
        build_panel_tiles(filter_by_indicators(current_rows, indicators), options),
        options,
    )
    store.replace(
        indicators,
        {
            SCORES_TABLE: scores,
            SOURCES_TABLE: filter_by_indicators(sources, indicators),
        },
    )
