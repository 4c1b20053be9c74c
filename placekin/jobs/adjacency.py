"""Score one locale against all locales of its class from CSV source files, then store and export the result."""

from pyspark.sql import DataFrame, SparkSession

from placekin.config import JobConfig, Source
from placekin.jobs.intake import set_rejects_aside
from placekin.operators.similarity import compute_scores_for_locale, to_adjacency_layout
from placekin.schema import ADJACENCY_TABLE
from placekin.scratch import materialize
from placekin.sinks.exports import export_csv
from placekin.sources.csv import CsvFeed
from placekin.sources.files import read_lines, with_unreadable_files


def parse_csv_files(lines: DataFrame, source: Source) -> DataFrame:
    """Parse the lines of CSV files from ``source``, using each file's own header."""
    listing = (
        lines.sparkSession.read.parquet(source.listing) if source.listing else None
    )
    return CsvFeed.from_file_lines(lines, listing).parse()


def build_adjacency_rows(observations: DataFrame, config: JobConfig) -> DataFrame:
    """Return the tagged scores of the configured reference locale in the adjacency layout."""
    locale = config.output.reference_locale
    return to_adjacency_layout(
        compute_scores_for_locale(observations, locale, config.scoring), locale
    )


def get_export_dir(config: JobConfig) -> str:
    """Return the directory where the front end expects the export."""
    return f"{config.output.path}/output/{config.output.export_key}_updated.csv"


def build_adjacency(spark: SparkSession, config: JobConfig) -> None:
    """Append to the adjacency table and export the same rows as headerless CSV."""
    path_and_glob = config.source.path, config.source.glob
    parsed = with_unreadable_files(
        parse_csv_files(read_lines(spark, *path_and_glob), config.source),
        *path_and_glob,
    )
    observations = set_rejects_aside(parsed, config.folder, config.source.strict)
    adjacency = materialize(build_adjacency_rows(observations, config), "adjacency")
    config.destination.append(ADJACENCY_TABLE, adjacency)
    export_csv(adjacency, get_export_dir(config), header=False)
