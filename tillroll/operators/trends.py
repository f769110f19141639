"""Trends in unscaled article prices over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillroll.functions import constant_array
from tillroll.functions.dates import epoch_seconds
from tillroll.functions.numbers import is_finite
from tillroll.functions.prices import unscale_price

# Slopes below this magnitude (price change per second) are treated as floating-point noise.
SLOPE_TOLERANCE = 1e-16
# The z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def price_history(purchases: DataFrame, article_ids: Sequence[int]) -> DataFrame:
    """Return the unscaled price history of the given articles; ``rank`` is the position in ``article_ids``."""
    position = array_position(constant_array(article_ids, "bigint"), col("article_id"))
    article_purchases = purchases.filter(col("article_id").isin(list(article_ids)))
    return dated_prices(article_purchases).select(
        position.cast("int").alias("rank"), "*"
    )


def dated_prices(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        "article_id",
        "t_dat",
        epoch_seconds("t_dat").alias("epoch_seconds"),
        unscale_price("price").alias("real_price"),
    )


def price_trends(purchases: DataFrame) -> DataFrame:
    """Fit a least-squares line of unscaled price on epoch seconds per article; null if sold on only one day."""
    return _fit_lines(purchases).select(
        "article_id",
        "n_points",
        "first_day",
        "last_day",
        "mean_price",
        "slope",
        (col("mean_price") - col("slope") * col("mean_seconds")).alias("intercept"),
    )


def trend_bands(
    purchases: DataFrame, article_ids: Sequence[int], grid_size: int = 100
) -> DataFrame:
    """Evaluate the given articles' trend lines at evenly spaced times, with the 95% confidence band of the mean.

    An article needs at least three priced sales across at least two days to have a band.
    """
    trend_lines = _fit_lines(
        purchases.filter(col("article_id").isin(list(article_ids)))
    )
    n = col("n_points")
    slope = col("slope")
    sxx = col("sxx")
    start = epoch_seconds("first_day")
    end = epoch_seconds("last_day")
    seconds = start + (end - start) * col("point") / (grid_size - 1)
    offset = seconds - col("mean_seconds")
    fitted = col("mean_price") + slope * offset
    residual_variance = greatest(col("syy") - slope * slope * sxx, lit(0.0)) / (n - 2)
    half_width = CONFIDENCE_Z_SCORE * sqrt(
        residual_variance * (1 / n + offset * offset / sxx)
    )
    return (
        trend_lines.filter((n > 2) & slope.isNotNull())
        .withColumn("point", explode(sequence(lit(0), lit(grid_size - 1))))
        .select(
            "article_id",
            "point",
            seconds.alias("epoch_seconds"),
            fitted.alias("fitted_price"),
            (fitted - half_width).alias("band_low"),
            (fitted + half_width).alias("band_high"),
        )
    )


def _fit_lines(purchases: DataFrame) -> DataFrame:
    points = purchases.filter(is_finite("price")).select(
        "article_id",
        "t_dat",
        epoch_seconds("t_dat").cast("double").alias("x"),
        unscale_price("price").alias("y"),
    )
    moments = points.groupBy("article_id").agg(
        count("*").alias("n_points"),
        F.min("t_dat").alias("first_day"),
        F.max("t_dat").alias("last_day"),
        avg("x").alias("mean_seconds"),
        avg("y").alias("mean_price"),
        regr_sxx("y", "x").alias("sxx"),
        regr_sxy("y", "x").alias("sxy"),
        regr_syy("y", "x").alias("syy"),
    )
    slope = when(col("first_day") < col("last_day"), try_divide("sxy", "sxx"))
    return moments.withColumn(
        "slope", when(F.abs(slope) < SLOPE_TOLERANCE, 0.0).otherwise(slope)
    )
