"""Purchase volume over time. All but the first two functions take the output of ``daily_counts``.

The first two take raw purchases, or pre-aggregated rows with a purchase count in the ``weight`` column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    percentile,
    when,
    year,
)

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import row_count
from tillroll.operators.distributions import QUARTILES, iqr_fences, outlier_side
from tillroll.operators.shares import with_percent


def channel_shares(purchases: DataFrame, weight: str | None = None) -> DataFrame:
    """Count purchases per sales channel, with their ``pct`` of purchases that have a non-null channel."""
    non_null_df = purchases.filter(isnotnull("sales_channel_id"))
    counts = non_null_df.groupBy("sales_channel_id").agg(
        row_count(weight).alias("n_purchases")
    )
    return with_percent(counts, "n_purchases", by=[])


def daily_counts(purchases: DataFrame, weight: str | None = None) -> DataFrame:
    """Count purchases per day. Days without sales are omitted."""
    daily_df = purchases.groupBy("t_dat").agg(row_count(weight).alias("n_purchases"))
    return daily_df.select(
        "t_dat", month_start("t_dat").alias("month_start"), "n_purchases"
    )


def yearly_counts(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(year("t_dat").alias("sale_year")).agg(
        F.sum("n_purchases").alias("n_purchases")
    )


def boundary_and_extreme_days(daily_df: DataFrame) -> DataFrame:
    """Return the first and last days with sales, and every day tied for the most or fewest purchases."""
    day = col("t_dat")
    volume = col("n_purchases")
    global_window = Window.partitionBy()
    labels = array(
        when(day == F.min(day).over(global_window), "first_day"),
        when(day == F.max(day).over(global_window), "last_day"),
        when(volume == F.max(volume).over(global_window), "busiest_day"),
        when(volume == F.min(volume).over(global_window), "quietest_day"),
    )
    return daily_df.withColumn("kinds", array_compact(labels)).select(
        explode("kinds").alias("kind"), day, volume
    )


def monthly_box_stats(daily_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of daily purchase volume for each month."""
    inlier_volume = when(isnull("side"), col("n_purchases"))
    return (
        _with_monthly_outlier_side(daily_df)
        .groupBy("month_start")
        .agg(
            count("*").cast("int").alias("n_days"),
            *[F.min(name).alias(name) for name in QUARTILES],
            F.min(inlier_volume).alias("whisker_low"),
            F.max(inlier_volume).alias("whisker_high"),
            count("side").cast("int").alias("n_outlier_days"),
        )
    )


def outlier_days(daily_df: DataFrame) -> DataFrame:
    """Return the days with volume outside their month's IQR fences, labelled ``spike`` or ``slump``."""
    lower_fence, upper_fence = iqr_fences("q1", "q3")
    is_spike = col("side") == "high"
    return (
        _with_monthly_outlier_side(daily_df)
        .filter(isnotnull("side"))
        .select(
            "t_dat",
            when(is_spike, "spike").otherwise("slump").alias("kind"),
            "n_purchases",
            col("median").alias("month_median"),
            when(is_spike, upper_fence).otherwise(lower_fence).alias("fence"),
        )
    )


def _with_monthly_outlier_side(daily_df: DataFrame) -> DataFrame:
    """Add monthly quartiles and each day's outlier ``side``. Exact ``percentile`` is safe with at most 31 rows."""
    month_window = Window.partitionBy("month_start")
    quartiles = {
        name: percentile("n_purchases", q).over(month_window)
        for name, q in QUARTILES.items()
    }
    return daily_df.withColumns(quartiles).withColumn(
        "side", outlier_side("n_purchases", "q1", "q3")
    )
