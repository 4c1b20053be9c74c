"""Repartitioning helpers that keep partition sizes stable as the input grows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A stage with several aggregations and sorts uses up to 1 KB of memory per row.
ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.placekin.rowsPerTask"


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for ``n_rows`` rows: 1 or a multiple of the default parallelism."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    n_cores = spark.sparkContext.defaultParallelism
    return 1 if n_partitions <= 1 else math.ceil(n_partitions / n_cores) * n_cores


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from the estimated row count ``n_rows``.

    Spark would size the partitions by compressed bytes. Cells repeat long IDs, so they take many times
    that size in memory.
    """
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 1
        else df.repartition(*keys)
    )


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Split about ``n_rows`` rows into evenly sized partitions and sort each by ``keys``.

    Each partition holds few distinct values of the first key. Skewed keys are split across partitions.
    """
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    if n_partitions == 1:
        return df.hint("rebalance", keys[0]).sortWithinPartitions(*keys)
    return df.repartitionByRange(
        n_partitions, *keys, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*keys)
