"""Streaming ingestion: validate incoming lines and rows, and upsert the latest value of each cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.jobs.intake import ACCEPTED_TABLE, parse_once
from placekin.operators.cells import accepted, filter_rejected
from placekin.operators.indicators import (
    select_distinct_indicators,
    filter_by_indicators,
)
from placekin.operators.versions import latest_values, validate_dated
from placekin.schema import REJECTS_TABLE
from placekin.scratch import materialize
from placekin.sinks.revisions import RevisedTables
from placekin.sources.tsv import parse_tsv
from placekin.streaming.runner import run_available_now

QUARANTINE_TABLE = "quarantine"
LATEST_TABLE = "latest_observations"


class LineIngestionJob:
    """Append each TSV line exactly once to either the accepted table or the quarantine table."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.store = RevisedTables(spark, state_dir)

    def run(self, lines: DataFrame) -> None:
        """Ingest new rows from a stream with columns ``file_id``, ``line_no`` and ``line_text``."""
        run_available_now(parse_tsv(lines), self.store, self._append)

    def accepted(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        return self.store.appended(ACCEPTED_TABLE)

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their reject reason."""
        return self.store.appended(QUARANTINE_TABLE)

    def outcomes(self) -> DataFrame:
        """Return line counts by outcome and the first rejected line number for each file."""
        reason = F.col("reject_reason")
        return (
            self.accepted()
            .unionByName(self.quarantine(), allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.count_if(reason.isNull()).alias("n_accepted"),
                F.count_if(reason == "missing_key").alias("n_missing_key"),
                F.count_if(reason == "bad_value").alias("n_bad_value"),
                F.min(F.when(reason.isNotNull(), F.col("line_no"))).alias(
                    "first_rejected_line"
                ),
            )
        )

    def _append(self, batch_df: DataFrame, batch_token: str) -> None:
        parsed_df = parse_once(batch_df)
        quarantined_df = filter_rejected(parsed_df).select(
            "file_id", "line_no", "line_text", "reject_reason"
        )
        self.store.commit(
            {
                ACCEPTED_TABLE: accepted(parsed_df).drop("line_text"),
                QUARANTINE_TABLE: quarantined_df,
            },
            batch_token,
        )


class LatestValuesUpsertJob:
    """Maintain a table of the latest value per cell by upserting incoming observations.

    The latest value is chosen by file modification time, so the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, state_dir: str, listing: DataFrame) -> None:
        self.store = RevisedTables(spark, state_dir)
        self.listing = listing

    def run(self, observations: DataFrame) -> None:
        """Upsert new rows from a stream of observations."""
        run_available_now(observations, self.store, self.merge)

    def merge(self, batch_df: DataFrame, batch_token: str | None = None) -> None:
        """Upsert ``batch_df``: insert new cells and update revised ones."""
        validated_df = validate_dated(batch_df, self.listing)
        candidates_df = accepted(validated_df)
        affected_indicators = materialize(
            select_distinct_indicators(candidates_df), "touched"
        )
        if self.store.revisions():
            candidates_df = candidates_df.unionByName(
                filter_by_indicators(self.table(), affected_indicators)
            )
        self.store.replace(
            affected_indicators,
            {
                LATEST_TABLE: latest_values(candidates_df),
                REJECTS_TABLE: filter_rejected(validated_df),
            },
            batch_token,
        )

    def table(self) -> DataFrame:
        """Return the latest value of each cell, with its source file and file modification time."""
        return self.store.current(LATEST_TABLE)

    def rejected(self) -> DataFrame:
        """Return invalid rows and rows from unlisted files, with their reject reason."""
        return self.store.appended(REJECTS_TABLE)
