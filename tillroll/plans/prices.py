"""Price analysis jobs: distributions, markdowns and trends.

The ``list_prices`` argument is a DataFrame or table path with ``article_id`` and ``list_cents`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import markdowns, prices, sketches, trends
from tillroll.operators.sales import best_sellers
from tillroll.operators.skew import join_dimension
from tillroll.session import job_dir, materialize
from tillroll.sources.readers import read_articles, read_as, read_purchases, read_source
from tillroll.sources.tables import write_tables

# Number of best sellers shown in the price charts.
CHARTED_ARTICLES = 4


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of price by year and month."""
    return prices.monthly_stats(read_purchases(spark, data_dir))


def seasonal_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by calendar month across all years."""
    return prices.seasonal_stats(read_purchases(spark, data_dir))


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price histograms with and without the long tail."""
    return prices.histograms(prices.price_counts(read_purchases(spark, data_dir)))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price: exact quartiles, whiskers and outlier counts."""
    return prices.box_stats(prices.price_counts(read_purchases(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with outlier prices, joined to the catalogue."""
    return prices.find_outliers(
        read_purchases(spark, data_dir), read_articles(spark, data_dir)
    )


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of price."""
    return prices.density(prices.price_counts(read_purchases(spark, data_dir)))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per month and overall, with bounded rank error."""
    return sketches.price_quartiles(read_purchases(spark, data_dir))


def article_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by article and unscaled price."""
    return markdowns.price_points(read_purchases(spark, data_dir))


def discount_ladder(
    spark: SparkSession, data_dir: str, list_prices: DataFrame | str | None = None
) -> DataFrame:
    """Return each article's 19 markdown prices (5% to 95% off) with the purchase count at each."""
    return markdowns.discount_ladder(
        read_purchases(spark, data_dir),
        list_prices=_read_list_prices(spark, list_prices),
    )


def discount_band_sales(
    spark: SparkSession, data_dir: str, list_prices: DataFrame | str | None = None
) -> DataFrame:
    """Compute the purchase count and date range per article and 5% discount band."""
    return markdowns.discount_band_sales(
        read_purchases(spark, data_dir),
        list_prices=_read_list_prices(spark, list_prices),
    )


def list_price_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_prices: DataFrame | str | None = None,
) -> DataFrame:
    """Write a report comparing sales to list prices, with price history, trends and discount ladders.

    Covers the articles in ``list_prices``, which defaults to the source of the same name in ``data_dir``.
    """
    list_df = (
        read_source(spark, data_dir, "list_prices")
        if list_prices is None
        else _read_list_prices(spark, list_prices)
    )
    list_df = materialize(list_df)
    selected_ids = list_df.select("article_id").distinct()
    purchases = join_dimension(
        read_purchases(spark, data_dir), selected_ids, "article_id", "left_semi"
    )
    selected_purchases = materialize(purchases.select("article_id", "t_dat", "price"))
    report = write_tables(
        f"{job_dir(spark, output_dir)}/list_price_report",
        sales=markdowns.sales_vs_list_price(selected_purchases, list_df),
        prices=trends.dated_prices(selected_purchases),
        trends=trends.price_trends(selected_purchases),
        ladders=markdowns.discount_ladder(selected_purchases, list_prices=list_df),
    )
    return report["sales"].join(
        report["trends"].select("article_id", "slope"), "article_id", "left"
    )


def article_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of unscaled price on time for each article."""
    return trends.price_trends(read_purchases(spark, data_dir))


def best_seller_price_history(
    spark: SparkSession, data_dir: str, article_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the full price history for ``article_ids``, defaulting to the four best sellers."""
    purchases = read_purchases(spark, data_dir)
    return trends.price_history(
        purchases, article_ids or _get_charted_article_ids(purchases)
    )


def price_trend_bands(
    spark: SparkSession, data_dir: str, article_ids: Sequence[int] = ()
) -> DataFrame:
    """Fit price trend lines with 95% confidence bands for ``article_ids``, defaulting to the four best sellers."""
    purchases = read_purchases(spark, data_dir)
    return trends.trend_bands(
        purchases, article_ids or _get_charted_article_ids(purchases)
    )


def _read_list_prices(
    spark: SparkSession, list_prices: DataFrame | str | None
) -> DataFrame | None:
    return None if list_prices is None else read_as(spark, list_prices, "list_prices")


def _get_charted_article_ids(purchases: DataFrame) -> list[int]:
    ranked = (
        best_sellers(purchases, CHARTED_ARTICLES).select("rank", "article_id").collect()
    )
    return [article_id for _, article_id in sorted(ranked)]
