"""Rounding, safe division and exact currency arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, try_divide, when

from staranise.functions.logic import ColumnOrName, as_column


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round a double to ``places`` decimal places, with ties rounded away from zero.

    This operates on the binary value, so 1.005, which is stored as 1.00499..., rounds to 1.0 at two places.
    Spark's ``round`` converts through a decimal string, returns 1.01 and is several times slower.
    """
    scale = 10.0**places
    scaled = as_column(value) * scale
    nearest = rint(scaled)
    rounded = when(
        F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) * 0.5
    ).otherwise(nearest)
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / scale + 0.0


def nearest_int(value: ColumnOrName) -> Column:
    """Round half to even and cast to a 32-bit integer, returning null on overflow."""
    return rint(value).try_cast("int")


def divide_if_positive(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return when(as_column(divisor) > 0, try_divide(dividend, divisor))


def to_cents(dollars: ColumnOrName) -> Column:
    """Convert dollars to integer cents. Unlike doubles, these sum to the same total in any order."""
    return rint(as_column(dollars) * 100).cast("long")


def to_dollars(cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars."""
    return as_column(cents) / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
