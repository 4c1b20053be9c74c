"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from placekin.sources.files import STREAM_OPTIONS

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "observations": (
        "indicator_id string, locale string, interval_id string, dimension_id string, value double, file_id bigint"
    ),
    "tsv_lines": LINES_SCHEMA,
    "csv_lines": LINES_SCHEMA,
    "source_files": "file_id bigint, object_key string, last_modified timestamp_ntz",
    "peer_requests": (
        "request_id bigint, requested_at timestamp_ntz, indicator_id string, locale string, peer_count int"
    ),
    "locales": "locale string, locale_name string",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived observations, typed but not validated."""
    return load_table(spark, data_dir, "observations")


def stream_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir``, using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**STREAM_OPTIONS)
        .parquet(input_dir, recursiveFileLookup=True)
    )
