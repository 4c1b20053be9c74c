"""Queries on the source files and their contents."""

from pyspark.sql import DataFrame, SparkSession

from placekin.jobs.intake import MERGED_TABLE, merge_feeds
from placekin.operators import versions
from placekin.scratch import create_scratch_dir
from placekin.sinks.tables import FolderTables
from placekin.sources.csv import CsvFeed
from placekin.sources.tables import load_observations, load_table
from placekin.sources.tsv import parse_tsv


def _load_csv_feed(spark: SparkSession, data_dir: str) -> CsvFeed:
    lines = load_table(spark, data_dir, "csv_lines")
    source_files = load_table(spark, data_dir, "source_files")
    return CsvFeed.from_numbered_lines(lines, source_files)


def typed_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each TSV line into typed columns, with its position and reject reason, if any."""
    return parse_tsv(load_table(spark, data_dir, "tsv_lines")).drop("line_text")


def typed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV line into typed columns using its file's header, with its position and reject reason, if any."""
    return _load_csv_feed(spark, data_dir).parse().drop("line_text")


def csv_inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from its data to reveal schema drift."""
    return CsvFeed.from_numbered_lines(
        load_table(spark, data_dir, "csv_lines")
    ).infer_types()


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contents of each object in the bucket to check that each file holds one indicator."""
    feeds = [load_table(spark, data_dir, name) for name in ("tsv_lines", "csv_lines")]
    source_files = load_table(spark, data_dir, "source_files")
    return versions.file_inventory(
        source_files, load_observations(spark, data_dir), feeds
    )


def merge_source_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the three feeds and write one typed table of cells that can be queried instead of the raw files."""
    tables = FolderTables(output_dir or create_scratch_dir(spark, "merged"))
    tsv_lines = load_table(spark, data_dir, "tsv_lines")
    merge_feeds(
        load_observations(spark, data_dir),
        tsv_lines,
        _load_csv_feed(spark, data_dir),
        tables,
    )
    return tables.read(spark, MERGED_TABLE)


def observation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every published version of each value with its validity period (SCD Type 2)."""
    history = versions.value_history(
        load_observations(spark, data_dir), load_table(spark, data_dir, "source_files")
    )
    return FolderTables(output_dir or create_scratch_dir(spark, "history")).rewrite(
        "observation_history", history
    )


def source_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts, updates and deletes in each new version of a source object to explain score changes."""
    return versions.version_changes(
        load_observations(spark, data_dir), load_table(spark, data_dir, "source_files")
    )
