"""Column expressions for delimited text and PostgreSQL array literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a CSV field and its trailing comma: either quoted with inner quotes doubled, or not starting with a quote.
CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# PostgreSQL quotes an array element that contains one of these characters, is empty, or is the word NULL.
ARRAY_SPECIAL_CHARS_PATTERN = r'[{},"\\ \t\n\x0B\f\r]'
ARRAY_RESERVED_VALUE_PATTERN = r"\A(?i:null)?\z"


def all_non_empty(*columns: str) -> Column:
    """Return whether all the given string columns are non-null and non-empty. The result is never null."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` != ''" for name in columns)
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return F.rlike(line, F.lit(r"\A[ \t]*+\z"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN))
    has_no_quotes = ~line.contains('"')
    return F.when(has_no_quotes, F.split(line, ",")).when(
        F.array_join(fields, ",") == line, F.transform(fields, unquote)
    )


def to_pg_array_literal(elements: Column | str) -> Column:
    """Format an array of strings as a PostgreSQL array literal, e.g. ``{a,"b,c"}``."""

    def format_element(element: Column) -> Column:
        escaped = F.replace(
            F.replace(element, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')
        )
        needs_quotes = element.rlike(ARRAY_SPECIAL_CHARS_PATTERN) | element.rlike(
            ARRAY_RESERVED_VALUE_PATTERN
        )
        return F.when(
            needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"'))
        ).otherwise(element)

    return F.concat(
        F.lit("{"), F.array_join(F.transform(elements, format_element), ","), F.lit("}")
    )
