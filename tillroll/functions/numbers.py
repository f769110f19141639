"""Numeric expressions that handle null, NaN and infinity consistently across jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    nullifzero,
    rint,
    signum,
    try_divide,
    when,
)

from tillroll.functions import ColumnOrName, as_column


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is finite, propagating nulls. Uses plain comparisons to allow Parquet predicate pushdown."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(column), as_column(column))


def nan_as_null(column: ColumnOrName) -> Column:
    return nanvl(column, lit(None).cast("double"))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` without rounding, or null if ``denominator`` is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_away(column: ColumnOrName) -> Column:
    """Round to the nearest integer with ties away from zero, avoiding ``round``'s decimal conversion."""
    value = as_column(column)
    rounded = rint(value)
    return when(F.abs(value - rounded) == 0.5, value + signum(value) * 0.5).otherwise(
        rounded
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division. Unlike ``/``, this never converts to double."""
    return call_function("div", dividend, divisor)


def scale_half_up(
    value: ColumnOrName, numerator: Column | int, denominator: Column | int
) -> Column:
    """Compute ``value * numerator / denominator`` exactly for non-negative integers, rounding half up.

    Only the remainder is scaled before dividing, so large values do not overflow. Returns null if ``denominator`` is 0.
    """
    value = as_column(value)
    divisor = nullifzero(lit(denominator))
    return integer_divide(value, divisor) * numerator + integer_divide(
        value % divisor * numerator * 2 + divisor, divisor * 2
    )


def stable_stddev(
    std: Column, count: ColumnOrName, min_value: ColumnOrName, max_value: ColumnOrName
) -> Column:
    """Return the sample standard deviation, forced to null for fewer than two values and to 0 if all are equal."""
    return when(
        as_column(count) > 1,
        when(as_column(min_value) == as_column(max_value), 0.0).otherwise(std),
    )


def row_count(weight_col: str | None = None) -> Column:
    """Count rows, weighted by ``weight_col`` if given."""
    return F.sum(weight_col) if weight_col else F.count("*")
