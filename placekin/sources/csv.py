"""Parser for CSV files with per-file headers.

Spark's CSV reader applies one header to all files in a scan. This module keeps the headers in a separate
DataFrame and joins them to the lines by file, so any number of schemas can be read in one pass.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import name_stem
from placekin.functions.numbers import INTEGER_PATTERN, parse_decimal
from placekin.functions.text import csv_fields, is_blank, null_if_empty
from placekin.joins import lookup_join
from placekin.operators.cells import reject_reason
from placekin.scratch import materialize

# Maps each key column to its CSV header name.
KEY_HEADERS = {
    "indicator_id": "indicator_id",
    "locale": "locale",
    "interval_id": "interval",
    "dimension_id": "dimension_id",
}
# Column types, ordered from narrowest to widest.
COLUMN_TYPES = ["integer", "double", "string"]


@dataclass(frozen=True)
class CsvFeed:
    """Headers and data lines from multiple CSV files.

    Attributes:
        file_key: Name of the column that identifies the source file.
        headers: One row per file, with its first line as ``header`` and its ``object_key``.
        body: All lines after the header, as ``line_text``.
    """

    file_key: str
    headers: DataFrame
    body: DataFrame

    @classmethod
    def from_numbered_lines(
        cls, lines: DataFrame, source_files: DataFrame | None = None
    ) -> Self:
        """Build a feed from ``file_id``, ``line_no`` and ``line_text`` rows. ``source_files`` supplies file names."""
        is_header = F.col("line_no") == 1
        headers = lines.filter(is_header).select(
            "file_id", F.col("line_text").alias("header")
        )
        return cls(
            "file_id",
            _join_object_keys(headers, source_files, F.lit(None).cast("string")),
            lines.filter(F.col("line_no") > 1),
        )

    @classmethod
    def from_file_lines(
        cls, lines: DataFrame, source_files: DataFrame | None = None
    ) -> Self:
        """Build a feed from ``read_lines`` output. File names come from ``source_files`` if given, else the paths."""
        # A scan preserves line order within a split, so the header has the lowest position in its file.
        first_splits = lines.filter(F.col("split_start") == 0).withColumn(
            "position", F.monotonically_increasing_id()
        )
        first_lines = first_splits.groupBy("source_file", "file_id").agg(
            F.min_by("line_text", "position").alias("header")
        )
        # Materialize the headers so their size is known. If they are small, the join avoids shuffling the lines.
        headers = materialize(
            _join_object_keys(first_lines, source_files, F.col("source_file")).drop(
                "file_id"
            ),
            "csv-headers",
        )

        # Generated positions may differ between scans, so match the header by its text instead. If several
        # lines in a file match, all but one belong to the body.
        line_columns = ["source_file", "file_id", "line_text"]
        is_header = F.col("line_text") == F.col("header")
        lines_with_header = lookup_join(
            lines, headers.select("source_file", "header"), ["source_file"]
        )
        duplicate_counts = (
            lines_with_header.filter(is_header)
            .groupBy(line_columns)
            .count()
            .filter(F.col("count") > 1)
        )
        duplicate_headers = duplicate_counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(2), "count"))
        )
        return cls(
            "source_file",
            headers,
            lines_with_header.filter(~is_header)
            .select(line_columns)
            .union(duplicate_headers.select(line_columns)),
        )

    def _column_names(self) -> DataFrame:
        column_names = F.when(~is_blank("header"), csv_fields(F.col("header")))
        return self.headers.select(
            self.file_key,
            column_names.alias("names"),
            name_stem("object_key").alias("name_stem"),
        )

    def _records(self) -> DataFrame:
        """Split non-blank lines into ``fields``, which is null if the field count does not match the header."""
        split_lines = self.body.filter(~is_blank("line_text")).withColumn(
            "fields", csv_fields(F.col("line_text"))
        )
        valid_fields = F.when(
            F.array_size("fields") == F.array_size("names"), F.col("fields")
        )
        return lookup_join(
            split_lines, self._column_names(), [self.file_key]
        ).withColumn("fields", valid_fields)

    def parse(self) -> DataFrame:
        """Add the five typed columns and ``reject_reason`` to each non-blank line.

        If a file has no indicator column, the indicator is derived from the file name.
        """
        is_well_formed = F.isnotnull("fields")

        def get_field(header: str, default: Column | None = None) -> Column:
            position = F.array_position("names", header).cast("int")
            return F.when(position > 0, F.get("fields", position - 1)).when(
                is_well_formed, default
            )

        defaults = {"indicator_id": F.col("name_stem")}
        key_columns = {
            name: null_if_empty(get_field(header, defaults.get(name)))
            for name, header in KEY_HEADERS.items()
        }
        return (
            self._records()
            .withColumns(key_columns | {"value": parse_decimal(get_field("value"))})
            .withColumn(
                "reject_reason",
                F.when(is_well_formed, reject_reason()).otherwise("malformed"),
            )
            .drop("fields", "names", "name_stem")
        )

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits all non-empty values per file and column, with filled and empty counts."""
        join_keys = [self.file_key, "position"]
        field = F.col("field")
        type_index = (
            F.when(F.trim(field) == "", None)
            .when(field.rlike(INTEGER_PATTERN), COLUMN_TYPES.index("integer"))
            .when(parse_decimal(field).isNotNull(), COLUMN_TYPES.index("double"))
            .otherwise(COLUMN_TYPES.index("string"))
        )
        column_stats = (
            self._records()
            .select(
                self.file_key, F.posexplode_outer("fields").alias("position", "field")
            )
            .withColumn("width", type_index)
            .groupBy(join_keys)
            .agg(
                F.max("width").alias("widest"),
                F.count("width").alias("n_filled"),
                F.count("*").alias("n_fields"),
            )
        )
        header_columns = self._column_names().select(
            self.file_key, F.posexplode("names").alias("position", "column_name")
        )
        return (
            header_columns.join(column_stats, join_keys, "left")
            .fillna(
                {"widest": COLUMN_TYPES.index("string"), "n_filled": 0, "n_fields": 0}
            )
            .select(
                self.file_key,
                (F.col("position") + 1).alias("column_no"),
                "column_name",
                F.get(F.lit(COLUMN_TYPES), "widest").alias("inferred_type"),
                "n_filled",
                (F.col("n_fields") - F.col("n_filled")).alias("n_empty"),
            )
        )


def _join_object_keys(
    headers: DataFrame, source_files: DataFrame | None, default: Column
) -> DataFrame:
    if source_files is None:
        return headers.withColumn("object_key", default)
    return headers.join(source_files.select("file_id", "object_key"), "file_id", "left")
