"""Counts and percentages of categorical values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from tillroll.functions.numbers import percent


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``attributes`` into ``(attribute, value)`` rows so they can all be aggregated in one pass."""
    string_df = df.selectExpr(
        *keep, *[f"string(`{name}`) AS `{name}`" for name in attributes]
    )
    return string_df.unpivot(list(keep), list(attributes), "attribute", "value")


def value_counts(df: DataFrame, attributes: Sequence[str], count_col: str) -> DataFrame:
    """Count the rows for each non-null value of each attribute, as ``count_col``."""
    values = unpivot_attributes(df, attributes).filter(isnotnull("value"))
    return values.groupBy("attribute", "value").agg(count("*").alias(count_col))


def value_shares(df: DataFrame, attributes: Sequence[str], count_col: str) -> DataFrame:
    """Return ``value_counts`` with each value's ``pct`` of the rows where its attribute is not null."""
    return with_percent(
        value_counts(df, attributes, count_col), count_col, by=["attribute"]
    )


def with_percent(totals: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Add ``pct``, each row's percentage of ``measure`` within its group. Intended for pre-aggregated rows."""
    return totals.withColumn(
        "pct", percent(measure, F.sum(measure).over(Window.partitionBy(*by)))
    )
