"""Join helpers that handle skewed keys and avoid repeated shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.partitions import estimate_partition_count, repartition_by_keys

# Maximum number of indicator or file ids to broadcast: about 100 MB per executor.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of salt buckets per key: one for each bit of a long.
MAX_SALT_BUCKETS = 64


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count ``keys`` and add a broadcast hint if there are at most :data:`MAX_BROADCAST_KEYS`.

    Spark's own threshold ignores the other side of a join, and would sort billions of rows to save a few MB.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table that has few rows per key, keeping the columns of ``df`` first.

    Spark broadcasts the lookup table if its measured size is small. Otherwise it shuffles both sides
    and splits skewed keys, but only if no step before or after the join shares its partitioning; such
    a step would process an entire skewed key in one task. Adding a temporary hash of the keys to the
    join condition prevents that.
    """
    key_casts = ", ".join(f"CAST(`{key}` AS STRING)" for key in keys)
    left, right = (
        side.selectExpr("*", f"xxhash64({key_casts}) AS key_hash")
        for side in (df, lookup)
    )
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in keys]
    )
    return left.join(right, ["key_hash", *keys], how).select(
        *df.columns, *lookup_columns
    )


def with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Add the named per-key ``aggregates`` to each row, with parallelism sized for about ``n_rows`` rows.

    Keys are salted by the ``salt_by`` columns, so a skewed key does not overload a single task.
    Aggregates are combined map-side and replicated only to non-empty salt buckets.
    """
    n_buckets = min(estimate_partition_count(df.sparkSession, n_rows), MAX_SALT_BUCKETS)
    if n_buckets == 1:
        return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)
    salted = df.withColumn(
        "portion", F.pmod(F.xxhash64(*salt_by), n_buckets).cast("int")
    )
    # Track the buckets in a bitmask, because collecting them as a set would make Spark sort the rows.
    aggregated = salted.groupBy(*keys).agg(
        *aggregates, F.bit_or(F.expr("shiftleft(1L, portion)")).alias("portions")
    )
    replicated = aggregated.withColumn(
        "portion", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    replicated = replicated.filter(F.bit_get("portions", "portion") == 1).drop(
        "portions"
    )
    join_keys = ["key_hash", *keys, "portion"]
    key_hash = F.xxhash64(*keys, "portion")
    left, right = (
        repartition_by_keys(side.withColumn("key_hash", key_hash), join_keys, n_rows)
        for side in (salted, replicated)
    )
    return left.join(right, join_keys, "left").select(
        *df.columns, *(name for name in right.columns if name not in join_keys)
    )


def copartitioned_lookup_join(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    partition_keys: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Left-join about ``n_rows`` rows with ``lookups``, given as (table, unique key) pairs, in a single shuffle.

    Every join key must include ``partition_keys``, and the rows for one partition key value must fit in a
    task. They stay co-located, so later groupings that include ``partition_keys`` need no shuffle either.
    """
    struct_names = [f"entry_{index}" for index in range(len(lookups))]
    combined = df.withColumn("is_row", F.lit(True))
    for struct_name, (lookup, keys) in zip(struct_names, lookups):
        payload = F.struct([name for name in lookup.columns if name not in keys]).alias(
            struct_name
        )
        combined = combined.unionByName(
            lookup.dropna(subset=keys).select(*keys, payload), allowMissingColumns=True
        )
    combined = repartition_by_keys(combined, partition_keys, n_rows)
    for struct_name, (_, keys) in zip(struct_names, lookups):
        key_window = Window.partitionBy(F.xxhash64(*keys), *keys)
        combined = combined.withColumn(
            struct_name, F.first(struct_name, ignorenulls=True).over(key_window)
        )
    return combined.filter("is_row").select(
        *df.columns, *(f"{struct_name}.*" for struct_name in struct_names)
    )
