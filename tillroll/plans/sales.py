"""Jobs for best sellers and sales volume over time."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales, sketches, volume
from tillroll.sources.readers import read_articles, read_customers, read_purchases


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, rank and share of total units for each purchased article."""
    return sales.ranked_units(read_purchases(spark, data_dir))


def best_seller_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 150 best-selling articles with their name, type, group, colour and index."""
    return sales.best_seller_details(
        read_purchases(spark, data_dir), read_articles(spark, data_dir)
    )


def age_group_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 best-selling articles for each age group."""
    purchases = read_purchases(spark, data_dir)
    customers = read_customers(spark, data_dir)
    return sales.age_group_best_sellers(
        purchases, customers, read_articles(spark, data_dir)
    )


def daily_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per day."""
    return volume.daily_counts(read_purchases(spark, data_dir))


def monthly_volume_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily purchase volume for each month."""
    return volume.monthly_box_stats(daily_purchase_counts(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose purchase volume is a high or low outlier within their month."""
    return volume.outlier_days(daily_purchase_counts(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and article counts per month and overall, without shuffling IDs."""
    return sketches.distinct_counts(read_purchases(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that account for at least 0.1% of units sold, with approximate counts."""
    return sketches.frequent_articles(read_purchases(spark, data_dir))
