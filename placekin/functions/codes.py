"""Column expressions for parsing place codes, dimension paths, intervals, indicator ids and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# After the country, a place code alternates kind and id segments; the capture group matches the kind.
KIND_AND_ID_PATTERN = "(:[^:]+):[^:]+"
# Matches the interval label of a single calendar year.
YEARLY_INTERVAL_PATTERN = r"\AY1:[0-9]{4}\z"


def locale_class(locale: Column | str) -> Column:
    """The kind of place: ``US:ST:MN:CO:037`` is a ``US:ST:CO``."""
    return F.regexp_replace(locale, KIND_AND_ID_PATTERN, "$1")


def parent_locale(locale: Column | str) -> Column:
    """Return the parent locale, e.g. ``US`` for ``US:ST:MN``, or null for a country or an incomplete code."""
    segments = F.split(locale, ":")
    length = F.size(segments)
    return F.when(
        (length >= 3) & (length % 2 == 1),
        F.array_join(F.slice(segments, 1, length - 2), ":"),
    )


def study_id(dimension: Column | str) -> Column:
    """Return the study prefix of a dimension path, or null if the id is not a path."""
    return F.when(
        F.contains(dimension, F.lit(">")), F.substring_index(dimension, ">", 1)
    )


def clean_dimension(dimension: Column | str) -> Column:
    """Strip the study prefix from a dimension path: ``S>a>b`` becomes ``a>b``, and ``a`` is unchanged."""
    return F.substr(dimension, F.instr(dimension, ">") + 1)


def calendar_year(interval: Column | str) -> Column:
    """Return the year of a label such as ``Y1:2019``, or null for any other interval type."""
    return F.when(
        F.rlike(interval, F.lit(YEARLY_INTERVAL_PATTERN)),
        F.substring(interval, 4, 4).try_cast("int"),
    )


def dataset_id(indicator: Column | str) -> Column:
    """Extract the dataset from an indicator id of the form ``DATASET:MEASURE``."""
    return F.substring_index(indicator, ":", 1)


def indicator_bucket(
    n_buckets: int, indicator: Column | str = "indicator_id"
) -> Column:
    """Hash the indicator to a deterministic bucket in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(indicator), F.lit(n_buckets)).cast("int")


def name_stem(object_key: Column | str) -> Column:
    """Return the file name up to its first dot, used as the indicator id when the file does not specify one."""
    return F.substring_index(F.substring_index(object_key, "/", -1), ".", 1)
