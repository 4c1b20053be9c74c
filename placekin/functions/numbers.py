"""Column expressions for parsing, sorting and aggregating doubles that tolerate floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placekin.options import EPSILON, ORDER_SCALE

# Stricter than Spark's cast, which also accepts "NaN", "12.5d" and hexadecimal; none are valid source values.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# Up to 18 digits always fit in a 64-bit integer.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, ignoring surrounding spaces. Return null if it is invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def rounded_sort_key(column: str) -> Column:
    """Return a sort key rounded to nine decimal places, so values equal at that precision tie."""
    return F.rint(F.col(column) * ORDER_SCALE) + 0.0


def exact_mean(value: Column | str) -> Column:
    """Return an aggregate mean that has no rounding error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def correlation(
    count: Column, sum_xx: Column, sum_yy: Column, sum_xy: Column
) -> Column:
    """Compute Pearson's r from centred sums of squares and cross products, or NaN if either variable is constant."""
    r = F.try_divide(sum_xy, F.sqrt(sum_xx * sum_yy))
    has_variance = F.least(sum_xx, sum_yy) > EPSILON**2 * (count - 1)
    return F.when(
        has_variance, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    ).otherwise(float("nan"))
