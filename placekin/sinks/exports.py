"""File exports for the front end. Each export overwrites the previous one in the same directory."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from placekin.functions.text import to_pg_array_literal
from placekin.sinks.parts import rewrite

# Unlike Spark's defaults, escape quotes by doubling them and preserve whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
PUBLISHED_SCORE_COLUMNS = [
    "locale",
    "comp_locale",
    "adjusted_correlation",
    "weighted_distance",
    "indicator_id",
    "compared_intervals",
    "compared_dimensions",
]


def with_array_literals(df: DataFrame) -> DataFrame:
    """Convert each array column to a PostgreSQL array literal such as ``{Y1:2019,Y1:2020}``."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: to_pg_array_literal(name) for name in array_columns})


def export_csv(
    df: DataFrame, output_dir: str, header: bool = True, gzipped: bool = False
) -> DataFrame:
    """Write ``df`` as CSV, with arrays as array literals, and return a DataFrame that reads the files back."""
    options = {"header": header, "compression": "gzip" if gzipped else "none"}
    # Quoted fields may contain newlines. Each task writes its own file, so multiLine reads are still parallel.
    return rewrite(
        with_array_literals(df),
        output_dir,
        "csv",
        **CSV_DIALECT,
        **options,
        multiLine=True
    )


def export_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as JSON Lines and return a DataFrame that reads the files back."""
    return rewrite(df, output_dir, "json")
