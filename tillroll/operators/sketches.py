"""Approximate aggregates using fixed-size sketches. Purchases are scanned once and only sketches are shuffled.

Each input partition produces a sketch. These are merged in two stages so that no single task receives them all.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import is_finite
from tillroll.operators.distributions import QUARTILES

_PARTIAL_MERGE_BUCKETS = 256


def distinct_counts(purchases: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct buyers and articles per month and overall. 14-bit HyperLogLog has a 0.8% standard error."""
    partial_sketches = _group_by_merge_bucket(purchases, _month()).agg(
        count("*").alias("n_purchases"),
        hll_sketch_agg(xxhash64("customer_id"), precision_bits).alias("customers"),
        hll_sketch_agg("article_id", precision_bits).alias("articles"),
    )
    periods = partial_sketches.rollup("month").agg(
        F.sum("n_purchases").alias("n_purchases"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("articles")).alias("approx_articles"),
    )
    return periods.select(
        _period(), "n_purchases", "approx_customers", "approx_articles"
    )


def price_quartiles(purchases: DataFrame, sketch_size: int = 2048) -> DataFrame:
    """Estimate price quartiles per month and overall. A KLL sketch of size 2048 has about 0.1% rank error."""
    partial_sketches = _group_by_merge_bucket(
        purchases.filter(is_finite("price")), _month()
    ).agg(
        count("*").alias("n_prices"),
        kll_sketch_agg_double("price", sketch_size).alias("sketch"),
    )
    periods = partial_sketches.rollup("month").agg(
        F.sum("n_prices").alias("n_prices"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quartiles = [
        kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
        for name, q in QUARTILES.items()
    ]
    return periods.select(_period(), "n_prices", *quartiles)


def frequent_articles(purchases: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every article with at least ``min_share`` of total units, and none with less than half that share.

    A frequent-items sketch tracking ``12 / min_share`` articles has an error below ``min_share / 4``,
    so filtering the estimates at ``0.75 * min_share`` satisfies both guarantees.
    """
    max_items = math.ceil(12 / min_share)
    partial_sketches = _group_by_merge_bucket(purchases).agg(
        count("*").alias("n"),
        expr(f"approx_top_k_accumulate(article_id, {max_items})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n").alias("n_purchases"),
        expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    items = inline(expr(f"approx_top_k_estimate(sketch, {max_items})")).alias(
        "article_id", "approx_units"
    )
    estimates = merged.select(items, "n_purchases")
    return estimates.filter(
        col("approx_units") >= 0.75 * min_share * col("n_purchases")
    )


def _group_by_merge_bucket(purchases: DataFrame, *keys: Column) -> GroupedData:
    return purchases.withColumn(
        "merger", spark_partition_id() % _PARTIAL_MERGE_BUCKETS
    ).groupBy("merger", *keys)


def _month() -> Column:
    return month_start("t_dat").alias("month")


def _period() -> Column:
    """Return the month as YYYY-MM, or ``all`` for the grand total row of a rollup."""
    return coalesce(month_label("month"), lit("all")).alias("period")
