"""Incrementally refresh per-indicator results as source files arrive."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.config import JobConfig
from placekin.functions.codes import indicator_bucket
from placekin.jobs.adjacency import (
    build_adjacency_rows,
    get_export_dir,
    parse_csv_files,
)
from placekin.jobs.intake import parse_once, report_hidden_files
from placekin.jobs.scoring import result_tables
from placekin.jobs.serving import deliver, sync_configured
from placekin.joins import lookup_join
from placekin.operators.cells import accepted, filter_rejected, filter_valid
from placekin.operators.indicators import (
    select_distinct_indicators,
    filter_by_indicators,
)
from placekin.operators.similarity import to_adjacency_layout
from placekin.operators.versions import with_file_time
from placekin.options import DEFAULT_SCORING, ScoringOptions
from placekin.partitions import range_partition_and_sort
from placekin.schema import ADJACENCY_TABLE, BUCKET_COLUMN, CELL_KEY, REJECTS_TABLE
from placekin.scratch import materialize
from placekin.sinks.exports import export_csv
from placekin.sinks.revisions import RevisedTables
from placekin.sources.files import stream_lines
from placekin.sources.tsv import parse_tsv
from placekin.streaming.runner import run_available_now

ROWS_TABLE = "rows"
ARRIVALS_TABLE = "daily_arrivals"
# Number of indicator buckets the archive is partitioned into. Each file is sorted by indicator.
ARCHIVE_BUCKETS = 16


class IndicatorRefreshJob(ABC):
    """Archive each micro-batch, then recompute the affected indicators from their full history.

    Both commits are tagged with the batch token, so a replay repeats only the step that did not finish.
    Late data is never dropped, and no state is held in memory.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.archive = RevisedTables(spark, f"{state_dir}/archive")
        self.results = RevisedTables(spark, f"{state_dir}/results")

    def run(self, stream_df: DataFrame) -> None:
        """Ingest new rows from ``stream_df`` and refresh the results."""
        run_available_now(stream_df, self.results, self._refresh)

    def table(self, name: str) -> DataFrame:
        """Return the current snapshot of a result table."""
        return self.results.current(name)

    def take_in(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the batch's rows to archive, keyed by table name. Results are computed from :data:`ROWS_TABLE`."""
        return {ROWS_TABLE: batch_df}

    @abstractmethod
    def compute(self, history_df: DataFrame) -> dict[str, DataFrame]:
        """Compute the result tables for a set of indicators from all their archived rows."""

    def result_ids(self, indicators: DataFrame) -> DataFrame:
        """Map indicators to the IDs used in the result tables."""
        return indicators

    def _refresh(self, batch_df: DataFrame, batch_token: str) -> None:
        tables = self.take_in(batch_df)
        bucketed_df = tables[ROWS_TABLE].withColumn(
            BUCKET_COLUMN, indicator_bucket(ARCHIVE_BUCKETS)
        )
        partitioned_df = range_partition_and_sort(
            bucketed_df, [BUCKET_COLUMN, "indicator_id"], bucketed_df.count()
        )
        self.archive.commit(tables | {ROWS_TABLE: partitioned_df}, batch_token)

        affected_indicators = materialize(
            select_distinct_indicators(
                self.archive.appended(ROWS_TABLE, batch_token, bucketed_df.schema)
            ),
            "touched",
        )
        affected_buckets = affected_indicators.agg(
            F.collect_set(indicator_bucket(ARCHIVE_BUCKETS))
        ).first()[0]
        pruned_df = self.archive.appended(ROWS_TABLE, schema=bucketed_df.schema).filter(
            F.col(BUCKET_COLUMN).isin(affected_buckets)
        )
        self.results.replace(
            self.result_ids(affected_indicators),
            self.compute(
                filter_by_indicators(pruned_df, affected_indicators).drop(BUCKET_COLUMN)
            ),
            batch_token,
        )


class SimilarityRefreshJob(IndicatorRefreshJob):
    """Refresh both similarity result tables from a stream of observations.

    If a ``listing`` of the source files is given, the scores also include ``data_day``: the latest
    modification date of any file that contains a row for the indicator.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        listing: DataFrame | None = None,
        options: ScoringOptions = DEFAULT_SCORING,
    ) -> None:
        super().__init__(spark, state_dir)
        self.listing = listing
        self.options = options

    def compute(self, history_df: DataFrame) -> dict[str, DataFrame]:
        if self.listing is None:
            return result_tables(history_df, self.options)
        indicator_files = with_file_time(
            history_df.select("indicator_id", "file_id").distinct(), self.listing
        )
        data_days = indicator_files.groupBy("indicator_id").agg(
            F.to_date(F.max("last_modified")).alias("data_day")
        )
        return result_tables(history_df, self.options, score_tags=data_days)


def _split_accepted_and_rejected(
    parsed_df: DataFrame, strict: bool
) -> dict[str, DataFrame]:
    parsed_df = parse_once(parsed_df, strict)
    return {
        ROWS_TABLE: accepted(parsed_df).drop("line_text"),
        REJECTS_TABLE: filter_rejected(parsed_df),
    }


class SourceFileRefreshJob(SimilarityRefreshJob):
    """Refresh both similarity result tables from a stream of TSV lines."""

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        super().__init__(
            spark, f"{config.output.path}/similarity_refresh", options=config.scoring
        )
        self.strict = config.source.strict

    def take_in(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return _split_accepted_and_rejected(
            parse_tsv(batch_df.drop("split_start")), self.strict
        )


class AdjacencyRefreshJob(IndicatorRefreshJob):
    """Refresh the adjacency table from a stream of CSV lines, adding each indicator's source file count."""

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        super().__init__(spark, f"{config.output.path}/adjacency_refresh")
        self.config = config

    def take_in(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return _split_accepted_and_rejected(
            parse_csv_files(batch_df, self.config.source), self.config.source.strict
        )

    def compute(self, history_df: DataFrame) -> dict[str, DataFrame]:
        scores = build_adjacency_rows(history_df, self.config)
        file_counts = history_df.groupBy("indicator_id").agg(
            F.count_distinct("source_file").alias("n_files")
        )
        return {
            ADJACENCY_TABLE: lookup_join(
                scores, self.result_ids(file_counts), ["indicator_id", "ref_location"]
            )
        }

    def result_ids(self, indicators: DataFrame) -> DataFrame:
        return to_adjacency_layout(indicators, self.config.output.reference_locale)


class ArrivalMonitor(IndicatorRefreshJob):
    """Track incoming data volume and counts of new and resent cells per day and indicator.

    A late-arriving file can reclassify cells on a later day from new to resent, so all days of an
    indicator are always recomputed together.
    """

    def __init__(self, spark: SparkSession, state_dir: str, listing: DataFrame) -> None:
        super().__init__(spark, state_dir)
        self.listing = listing

    def take_in(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {ROWS_TABLE: filter_valid(batch_df).select(*CELL_KEY, "file_id")}

    def compute(self, history_df: DataFrame) -> dict[str, DataFrame]:
        daily_key = ["arrival_day", "indicator_id"]
        dated_df = (
            with_file_time(history_df, self.listing)
            .withColumn("arrival_day", F.to_date("last_modified"))
            .dropna()
        )
        daily_volumes = dated_df.groupBy(daily_key).agg(
            F.count("*").alias("n_rows"), F.count_distinct("file_id").alias("n_files")
        )
        # Each collected set is bounded: at most one entry per calendar day.
        cell_arrivals = dated_df.groupBy(CELL_KEY).agg(
            F.sort_array(F.collect_set("arrival_day")).alias("days")
        )
        daily_cell_counts = (
            cell_arrivals.select(
                "indicator_id",
                F.posexplode("days").alias("earlier_days", "arrival_day"),
            )
            .groupBy(daily_key)
            .agg(
                F.count_if(F.col("earlier_days") == 0).alias("n_new_cells"),
                F.count_if(F.col("earlier_days") > 0).alias("n_resent_cells"),
            )
        )
        return {ARRIVALS_TABLE: daily_volumes.join(daily_cell_counts, daily_key)}


def _ingest_source_files(
    spark: SparkSession, job: IndicatorRefreshJob, config: JobConfig
) -> None:
    report_hidden_files(spark, config.source)
    job.run(stream_lines(spark, config.source.path, config.source.glob))


def refresh_scores(spark: SparkSession, config: JobConfig) -> None:
    """Run the daily job: ingest new TSV files and refresh both result tables."""
    job = SourceFileRefreshJob(spark, config)
    _ingest_source_files(spark, job, config)
    sync_configured(job.results, config)


def refresh_adjacency(spark: SparkSession, config: JobConfig) -> None:
    """Ingest new CSV files, then write the current adjacency table to its sink and export it as CSV."""
    job = AdjacencyRefreshJob(spark, config)
    _ingest_source_files(spark, job, config)
    adjacency_df = job.table(ADJACENCY_TABLE).drop("n_files")
    if config.database or config.connector:
        sync_configured(job.results, config, {ADJACENCY_TABLE: adjacency_df})
    else:
        deliver(
            job.results,
            "folder",
            lambda _: config.folder.rewrite(ADJACENCY_TABLE, adjacency_df),
        )
    export_target = f"export-{config.output.export_key}"
    deliver(
        job.results,
        export_target,
        lambda _: export_csv(adjacency_df, get_export_dir(config), header=False),
    )
