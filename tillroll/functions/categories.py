"""Expressions that clean, bin and encode categorical values."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import array_position, when

from tillroll.functions import ColumnOrName, as_column, constant_array
from tillroll.functions.numbers import finite_or_null, nan_as_null

# Age bins used in reports. Each includes its upper edge but not its lower one.
AGE_EDGES = (16, 20, 30, 40, 50, 60, 70, math.inf)
AGE_GROUPS = ("16-20", "20-30", "30-40", "40-50", "50-60", "60-70", "70+")

OTHER = "other"


def to_binary_flag(column: ColumnOrName) -> Column:
    """Return 0 for null, NaN and zero, and 1 for any other number."""
    return when(nan_as_null(column) != 0, 1).otherwise(0)


def normalize_category(
    column: ColumnOrName, fill_value: str, replacements: Mapping[str, str] | None = None
) -> Column:
    """Fill nulls with ``fill_value`` and apply ``replacements``, leaving other values unchanged."""
    category = as_column(column)
    result = when(category.isNull(), fill_value)
    for variant, canonical in (replacements or {}).items():
        result = result.when(category == variant, canonical)
    return result.otherwise(category)


def bucketize(
    column: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    include_lowest: bool = False,
) -> Column:
    """Return the label of the right-closed bin containing the value, or null if it is outside all bins."""
    value = finite_or_null(column)
    result = when(value == edges[0], labels[0] if include_lowest else None)
    for (low, high), label in zip(pairwise(edges), labels, strict=True):
        result = result.when((value > low) & (value <= high), label)
    return result


def age_group(age: ColumnOrName, include_lowest: bool = False) -> Column:
    """Return the age group label. An age of exactly 16 maps to null unless ``include_lowest`` is set."""
    return bucketize(age, AGE_EDGES, AGE_GROUPS, include_lowest)


def collapse_unlisted(column: ColumnOrName, allowed_values: Sequence[str]) -> Column:
    """Replace values not in ``allowed_values`` with ``other``, preserving nulls."""
    category = as_column(column)
    return when(category_index(category, allowed_values) > 0, category).when(
        category.isNotNull(), OTHER
    )


def category_index(column: ColumnOrName, values: Sequence[str]) -> Column:
    """Return the category's 1-based index in ``values``, 0 if it is not listed, or null for null input."""
    return array_position(constant_array(values), as_column(column))


def one_hot(column: ColumnOrName, values: Sequence[str]) -> list[Column]:
    """Return one 0/1 indicator column per listed value. Nulls and unlisted values encode as all zeros."""
    return [as_column(column).eqNullSafe(value).cast("int") for value in values]
