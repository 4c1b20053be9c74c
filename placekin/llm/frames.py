"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_LONG = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the ID and text columns, replacing null text with an empty string."""
    return docs.select(
        F.col(id_column).cast("long").alias(id_column), text_or_empty().alias("text")
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return a non-null composite join key that distinguishes documents even with null or duplicate IDs."""
    return {
        "key_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_LONG)),
        "key_text": F.xxhash64(F.col("doc_id").isNull(), text_or_empty()),
    }


def with_passthrough_columns(input_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Add ``new_columns`` and give the input columns temporary names to avoid name collisions."""
    return input_df.select("*", *new_columns.values()).toDF(
        *get_passthrough_names(input_df), *new_columns
    )


def get_passthrough_names(input_df: DataFrame) -> list[str]:
    """Return the temporary names that :func:`with_passthrough_columns` gives to the input columns."""
    return [f"carried_{index}" for index in range(len(input_df.columns))]


def restore_passthrough_columns(
    df: DataFrame, input_df: DataFrame, added_columns: Sequence[str] = ()
) -> DataFrame:
    """Undo :func:`with_passthrough_columns`, keeping ``added_columns`` in place of input columns of the same name."""
    name_pairs = zip(get_passthrough_names(input_df), input_df.columns)
    return df.select(
        *(
            F.col(temp_name).alias(name)
            for temp_name, name in name_pairs
            if name.lower() not in added_columns
        ),
        *added_columns,
    )


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, n_rows: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, deterministically by a hash of ``keys``.

    Most rows are filtered out map-side, so the final sort only processes about twice ``max_rows``.
    """
    fraction = 2 * max_rows / max(df.count() if n_rows is None else n_rows, 1)
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*keys), 1) / float(MAX_LONG)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )
