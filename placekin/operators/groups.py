"""Process each small group in a single task, and split off large groups for distributed processing."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.joins import lookup_join
from placekin.scratch import materialize

# Maximum number of rows in a group processed by a single task.
MAX_TASK_ROWS = 2_000_000


def split_by_group_keys(
    df: DataFrame, group_keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` by ``group_keys`` into (unmatched, matched) rows; matched is None if there are no keys."""
    if group_keys.isEmpty():
        return df, None
    group_keys = materialize(group_keys, "groups")
    return lookup_join(df, group_keys, group_keys.columns, "left_anti"), lookup_join(
        df, group_keys, group_keys.columns, "left_semi"
    )


def split_by_size(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``df`` and split it into groups of at most ``max_rows`` rows and larger groups, if any."""
    return split_materialized_by_size(materialize(df, "sized"), group_cols, max_rows)


def split_materialized_by_size(
    df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Like :func:`split_by_size`, but the caller materializes ``df`` and so controls its cleanup."""
    return split_by_group_keys(
        df,
        df.groupBy(*group_cols).count().where(F.col("count") > max_rows).drop("count"),
    )


def apply_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Mapping[str, object]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group and prepend the group key columns. The caller must bound the group size.

    Args:
        func: Returns a mapping of column names to equal-length arrays.
        result_ddl: Schema of the columns returned by ``func``, as a DDL string.
    """
    schema = StructType(
        [*(df.schema[key] for key in group_cols), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_group(table: pa.Table) -> pa.Table:
        result = func(table)
        n_rows = len(next(iter(result.values())))
        return pa.table(
            {key: pa.repeat(table[key][0], n_rows) for key in group_cols} | result,
            schema=arrow_schema,
        )

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def remap_labels(
    df: DataFrame, group_cols: Sequence[str], mapping: DataFrame, *columns: str
) -> DataFrame:
    """Remap labels in ``columns`` from ``old`` to ``new`` using a per-group ``mapping``, keeping unmapped labels."""
    for column in columns:
        replacements = mapping.select(
            *group_cols, F.col("old").alias(column), F.col("new").alias("replacement")
        )
        remapped = df.join(replacements, [*group_cols, column], "left").withColumn(
            column, F.coalesce("replacement", column)
        )
        df = remapped.select(df.columns)
    return df
