"""Data profiling: column sizes, missing values, distinct counts and numeric summaries."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tillroll.functions import constant_array
from tillroll.functions.numbers import percent
from tillroll.operators.buyers import purchases_per_customer
from tillroll.operators.distributions import describe, count_values
from tillroll.operators.sales import units_per_article
from tillroll.session import create_small_df
from tillroll.sources.readers import nan_to_null

_FIXED_WIDTHS = {"date": 4, "int": 4, "bigint": 8, "double": 8}


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's type, row count and missing (null or NaN) count in one pass, without shuffling rows."""
    missing_counts = array([count_if(isnull(name)) for name in df.columns])
    counts = nan_to_null(df).agg(
        count("*").alias("n_rows"), missing_counts.alias("missing")
    )
    return _with_column_names(
        df,
        counts.select("n_rows", posexplode("missing").alias("position", "n_missing")),
    )


def column_profile(
    df: DataFrame, grouped_counts: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return ``column_overview`` plus each column's exact number of distinct non-missing values.

    Values are unpivoted into one narrow column per data type and counted in a single aggregation. Multiple
    ``count_distinct`` calls would instead expand each full-width row once per column.

    Pass ``grouped_counts`` to avoid scanning ``df``: aggregates of ``df`` with a ``count`` column, whose grouping
    keys together cover each column exactly once.
    """
    sources = grouped_counts or [df.withColumn("count", lit(1))]
    unpivoted = reduce(
        DataFrame.union, [_cells(nan_to_null(source), df) for source in sources]
    )
    value_cols = unpivoted.drop("count", "position").columns
    is_present = reduce(operator.or_, map(isnotnull, value_cols)).alias("present")
    value_counts = unpivoted.groupBy("position", *value_cols).agg(
        F.sum("count").alias("count")
    )
    flagged = value_counts.select("position", "count", is_present)
    # Add a zero-count row per column so that an empty table still gets a profile.
    placeholders = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).selectExpr("int(id)", "0", "false")
    counts = (
        flagged.union(placeholders)
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("present"), 0).otherwise(col("count"))).alias("n_missing"),
            count_if("present").alias("n_distinct"),
        )
    )
    return _with_column_names(df, counts, "n_distinct")


def numeric_summary(purchases: DataFrame) -> DataFrame:
    """Run ``describe`` on price, sales channel, units sold per article and purchases per customer."""
    value_counts = {
        "price": count_values(purchases, "price"),
        "sales_channel_id": count_values(purchases, "sales_channel_id"),
        "sold_qty": count_values(units_per_article(purchases), "sold_qty"),
        "customer_purchases": count_values(
            purchases_per_customer(purchases), "n_purchases"
        ),
    }
    labelled = [
        counts.withColumn("measure", lit(measure))
        for measure, counts in value_counts.items()
    ]
    stats = describe(reduce(DataFrame.unionByName, labelled), ["measure"])
    measures = create_small_df(
        purchases.sparkSession,
        [(measure,) for measure in value_counts],
        "measure string",
    )
    return measures.join(stats, "measure", "left").fillna({"n_values": 0})


def column_footprint(purchases: DataFrame) -> DataFrame:
    """Compute each column's payload size in bytes before and after key compaction.

    A compact customer key takes 8 bytes. Article ids take 4 bytes if they all fit in 32 bits.
    """
    before = {field.name: _payload_bytes(field) for field in purchases.schema}
    fits_int32 = every(col("article_id").between(-(2**31), 2**31 - 1))
    after = before | {
        "customer_id": count("customer_id") * 8,
        "article_id": count("article_id") * when(fits_int32, 4).otherwise(8),
    }
    sizes = [
        struct(
            lit(name).alias("column_name"),
            size.alias("bytes_before"),
            after[name].alias("bytes_after"),
        )
        for name, size in before.items()
    ]
    saved_pct = percent(col("bytes_before") - col("bytes_after"), "bytes_before")
    return (
        purchases.agg(array(sizes).alias("sizes"))
        .select(inline("sizes"))
        .withColumn("saved_pct", saved_pct)
    )


def _cells(counts: DataFrame, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column's ``position`` in ``df`` and one value column per data type."""
    types = sorted({data_type for _, data_type in df.dtypes})
    rows = [
        ", ".join(
            [
                str(position),
                *[
                    f"`{name}`" if dtype == col_type else f"cast(null AS {dtype})"
                    for dtype in types
                ],
            ]
        )
        for position, (name, col_type) in enumerate(df.dtypes)
        if name in counts.columns
    ]
    value_cols = [f"slot_{index}" for index in range(len(types))]
    return counts.select(
        "count",
        expr(f"stack({len(rows)}, {', '.join(rows)})").alias("position", *value_cols),
    )


def _payload_bytes(field: StructField) -> Column:
    width = _FIXED_WIDTHS.get(field.dataType.simpleString())
    return (
        count(field.name) * width
        if width
        else zeroifnull(F.sum(octet_length(field.name)))
    )


def _with_column_names(df: DataFrame, counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Label each row of ``counts`` with the name and type of the ``df`` column at its ``position``."""
    names, types = zip(*df.dtypes, strict=True)
    return counts.select(
        constant_array(names)[col("position")].alias("column_name"),
        constant_array(types)[col("position")].alias("data_type"),
        "n_rows",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_pct"),
        *extra_cols,
    )
