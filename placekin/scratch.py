"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from placekin import filesystem
from placekin.session import changed_settings, is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placekin-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/placekin-{label}-{uuid.uuid4().hex}"
    )
    filesystem.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer accurate size statistics. Filters on the
    ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    with changed_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    materialized_df.scratch_folder = scratch_dir
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables from :func:`materialize` that are no longer needed. Raise ``ValueError`` for any other table."""
    for table in tables:
        if "scratch_folder" not in vars(table):
            raise ValueError(
                "only a scratch table of this application can be discarded, and only once"
            )
        filesystem.remove_temp_dir(
            table.sparkSession, vars(table).pop("scratch_folder")
        )
