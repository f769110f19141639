"""Jobs for customer demographics and purchase volume per customer."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import buyers, customers
from tillroll.sources.readers import read_customers, read_purchases


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the customer table for reporting: fill missing flags, normalize spellings and add an age group."""
    return customers.clean(read_customers(spark, data_dir))


def age_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age distribution, overall and by activity, news flag, club status and news frequency."""
    return customers.age_histograms(read_customers(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300,000 customers, ranked by purchase count."""
    return buyers.top_buyers(
        buyers.purchases_per_customer(read_purchases(spark, data_dir))
    )


def purchase_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full curve of purchase count against customer rank, with cumulative percentages."""
    return buyers.rank_curve(
        buyers.purchases_per_customer(read_purchases(spark, data_dir))
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few customers make 80% of all purchases."""
    return buyers.purchase_concentration(
        buyers.purchases_per_customer(read_purchases(spark, data_dir))
    )
