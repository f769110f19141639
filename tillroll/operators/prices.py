"""Distribution of stored (scaled) prices. Null, NaN and infinite prices are ignored throughout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    month,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
)

from tillroll.functions import ColumnOrName
from tillroll.functions.numbers import stable_stddev, finite_or_null, is_finite
from tillroll.functions.prices import unscale_price
from tillroll.operators import distributions
from tillroll.operators.skew import join_dimension
from tillroll.session import materialize

# Bin count of the full histogram, the long-tail cutoff, and bin count of the histogram below that cutoff.
ALL_PRICES_BINS = 50
TAIL_START = 0.1
NO_TAIL_BINS = 30


def price_moments(purchases: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    """Compute mergeable price aggregates per group: counts, min, max, mean and sum of squared deviations."""
    price = finite_or_null("price")
    return purchases.groupBy(*by).agg(
        count("*").alias("n_purchases"),
        count(price).alias("n_prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        avg(price).alias("mean_price"),
        (var_pop(price) * count(price)).alias("squares"),
    )


def merge_moments(
    moments: DataFrame, by: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Merge rows of ``price_moments`` as if their purchases had been aggregated together.

    Uses the numerically stable parallel variance algorithm of Chan, Golub and LeVeque (1979).
    """
    n = col("n_prices")
    mean = col("mean_price")
    window = Window.partitionBy(*by)
    pooled = moments.withColumn(
        "pooled_mean", try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    )
    return pooled.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in ("n_purchases", *also_sum, "n_prices")],
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("pooled_mean").alias("mean_price"),
        F.sum(col("squares") + n * F.pow(mean - col("pooled_mean"), 2)).alias(
            "squares"
        ),
    )


def with_std(moments: DataFrame) -> DataFrame:
    """Add the sample standard deviation, ``std_price``, to rows of ``price_moments``."""
    std = sqrt(try_divide("squares", col("n_prices") - 1))
    return moments.withColumn(
        "std_price", stable_stddev(std, "n_prices", "min_price", "max_price")
    )


def monthly_stats(purchases: DataFrame) -> DataFrame:
    """Compute the min, max, mean and standard deviation of price by year and month."""
    by = [year("t_dat").alias("sale_year"), month("t_dat").alias("sale_month")]
    return with_std(price_moments(purchases, by)).drop("n_purchases", "squares")


def monthly_stats_of_counts(counts: DataFrame, weight: str) -> DataFrame:
    """Compute ``monthly_stats`` from pre-aggregated rows of ``weight`` purchases each. Scans the input twice."""
    month_cols = {"sale_year": year("t_dat"), "sale_month": month("t_dat")}
    with_month = counts.withColumns(month_cols)
    price = finite_or_null("price")
    n_prices = F.sum(when(price.isNotNull(), col(weight)).otherwise(0))
    stats = with_month.groupBy(*month_cols).agg(
        n_prices.alias("n_prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        try_divide(F.sum(col(weight) * price), n_prices).alias("mean_price"),
    )
    sum_squares = F.sum(col(weight) * F.pow(price - col("mean_price"), 2)).alias(
        "squares"
    )
    moments = (
        with_month.join(broadcast(stats), list(month_cols))
        .groupBy(stats.columns)
        .agg(sum_squares)
    )
    return with_std(moments).drop("squares")


def seasonal_stats(purchases: DataFrame) -> DataFrame:
    """Compute the same statistics as ``monthly_stats`` by calendar month, across all years."""
    by = [month("t_dat").alias("sale_month")]
    return with_std(price_moments(purchases, by)).drop("n_purchases", "squares")


def price_counts(purchases: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per distinct price. The result is materialised because the functions below scan it repeatedly."""
    return materialize(distributions.count_values(purchases, "price", weight=weight))


def histograms(prices: DataFrame) -> DataFrame:
    """Compute two histograms from ``price_counts``: one of all prices and one excluding the long tail."""
    full = distributions.histogram(prices, ALL_PRICES_BINS)
    no_tail = distributions.histogram(
        prices.filter(col("value") < TAIL_START), NO_TAIL_BINS
    )
    combined = full.select(lit("all").alias("scope"), "*").union(
        no_tail.select(lit("below_0_1"), "*")
    )
    return combined.withColumnRenamed("n", "n_purchases")


def box_stats(prices: DataFrame) -> DataFrame:
    return distributions.box_stats(prices).withColumnRenamed("n_values", "n_prices")


def density(prices: DataFrame) -> DataFrame:
    return distributions.density(prices).withColumnRenamed("grid_value", "grid_price")


def find_outliers(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return purchases priced outside the IQR fences, with the article name and type where available."""
    quartile_cols = distributions.quartiles(
        distributions.count_values(purchases, "price")
    )
    side = distributions.outlier_side("price", quartile_cols["q1"], quartile_cols["q3"])
    outliers = purchases.filter(is_finite("price") & side.isNotNull())
    article_names = articles.select("article_id", "prod_name", "product_type_name")
    return join_dimension(outliers, article_names, "article_id", "left").select(
        "t_dat",
        "customer_id",
        "article_id",
        "price",
        unscale_price("price").alias("real_price"),
        side.alias("side"),
        "prod_name",
        "product_type_name",
    )
