"""Unscaled selling prices of articles and their discounts from list price.

``list_prices`` has ``article_id`` and ``list_cents`` columns. If omitted, an article's list price is its highest
selling price. Sales are pre-aggregated to one row per article and price before any window or join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    isnotnull,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import is_finite
from tillroll.functions.prices import (
    DISCOUNT_STEP,
    discount_band,
    apply_discount,
    price_cents,
)
from tillroll.operators.shares import with_percent


def price_points(purchases: DataFrame) -> DataFrame:
    """Count purchases per article and unscaled price, with each price's ``pct`` and ``rank`` within the article."""
    counts = sales_per_price(purchases).select(
        "article_id", "price_cents", "n_purchases"
    )
    rank_window = Window.partitionBy("article_id").orderBy(
        desc("n_purchases"), "price_cents"
    )
    ranked = counts.withColumn("rank", row_number().over(rank_window))
    return with_percent(ranked, "n_purchases", by=["article_id"]).select(
        *counts.columns, "pct", "rank"
    )


def discount_ladder(
    purchases: DataFrame,
    step: int = DISCOUNT_STEP,
    list_prices: DataFrame | None = None,
) -> DataFrame:
    """Return each article's price at every discount step below 100%, and the units sold at exactly that price."""
    # The collected list is bounded: at most one price per step.
    ladder_entry = when(_is_on_ladder(step), struct("price_cents", "n_purchases"))
    articles = (
        _with_list_price(purchases, list_prices)
        .groupBy("article_id", "list_cents")
        .agg(map_from_entries(collect_list(ladder_entry)).alias("units_at"))
    )
    ladder_cents = apply_discount("list_cents", col("discount_pct"))
    return articles.withColumn("discount_pct", explode(_steps(step))).select(
        "article_id",
        "discount_pct",
        "list_cents",
        ladder_cents.alias("ladder_cents"),
        zeroifnull(try_element_at("units_at", ladder_cents)).alias("n_purchases"),
    )


def discount_band_sales(
    purchases: DataFrame,
    step: int = DISCOUNT_STEP,
    list_prices: DataFrame | None = None,
) -> DataFrame:
    """Aggregate units sold, their ``pct`` and their date range by article and nearest discount step.

    A price above the list price counts as a 0% discount.
    """
    band = discount_band(least("price_cents", "list_cents"), "list_cents", step).alias(
        "discount_pct"
    )
    band_sales = (
        _with_list_price(purchases, list_prices)
        .filter("n_purchases > 0 AND list_cents > 0")
        .groupBy("article_id", band, "list_cents")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    return with_percent(band_sales, "n_purchases", by=["article_id"]).select(
        "article_id",
        "discount_pct",
        "list_cents",
        "n_purchases",
        "pct",
        "first_day",
        "last_day",
    )


def sales_vs_list_price(
    purchases: DataFrame, list_prices: DataFrame, step: int = DISCOUNT_STEP
) -> DataFrame:
    """Return each listed article's mean discount and units sold above list, at list, and on or off the ladder."""
    price = col("price_cents")
    list_price = col("list_cents")
    units = col("n_purchases")
    rules = {
        "above_list": price > list_price,
        "at_list": price == list_price,
        "on_ladder": _is_on_ladder(step),
    }
    bucket = coalesce(
        *[when(condition, name) for name, condition in rules.items()], lit("off_ladder")
    )
    counts = [
        zeroifnull(F.sum(when(bucket == name, units))).alias(f"n_{name}")
        for name in [*rules, "off_ladder"]
    ]
    total_discount = F.sum(units * (list_price.cast("double") - price))
    return (
        _with_list_price(purchases, list_prices)
        .groupBy("article_id", "list_cents")
        .agg(
            zeroifnull(F.sum(units)).alias("n_purchases"),
            *counts,
            try_divide(
                100 * total_discount, F.sum(units) * list_price.cast("double")
            ).alias("mean_discount_pct"),
        )
    )


def sales_per_price(purchases: DataFrame) -> DataFrame:
    """Aggregate units sold and the first and last sale dates by article and unscaled price."""
    return (
        purchases.filter(is_finite("price"))
        .groupBy("article_id", price_cents("price").alias("price_cents"))
        .agg(
            count("*").alias("n_purchases"),
            F.min("t_dat").alias("first_day"),
            F.max("t_dat").alias("last_day"),
        )
        .filter(isnotnull("price_cents"))
    )


def _with_list_price(purchases: DataFrame, list_prices: DataFrame | None) -> DataFrame:
    """Add ``list_cents`` to ``sales_per_price``. A listed article with no sales gets one row with a null price."""
    sales = sales_per_price(purchases).filter(col("price_cents") > 0)
    if list_prices is None:
        return sales.withColumn(
            "list_cents", F.max("price_cents").over(Window.partitionBy("article_id"))
        )
    max_list_prices = list_prices.groupBy("article_id").agg(
        F.max("list_cents").alias("list_cents")
    )
    return max_list_prices.join(sales, "article_id", "left")


def _steps(step: int) -> Column:
    return sequence(lit(step), lit(99), lit(step))


def _is_on_ladder(step: int) -> Column:
    return exists(
        _steps(step),
        lambda discount: apply_discount("list_cents", discount) == col("price_cents"),
    )
