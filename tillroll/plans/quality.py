"""Data quality jobs that profile the sources and audit downstream data loss."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.features.audit import purchase_outcomes
from tillroll.features.pivots import CUTOFF
from tillroll.operators import compaction, profiling
from tillroll.sources.readers import (
    MAIN_SOURCES,
    read_articles,
    read_customers,
    read_purchases,
    read_source,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the three sources: data type, row count, missing count and exact distinct count."""
    profiles = [
        profiling.column_profile(read_source(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in MAIN_SOURCES
    ]
    return reduce(DataFrame.union, profiles)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for price, channel, and units per article and per customer."""
    return profiling.numeric_summary(read_purchases(spark, data_dir))


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payload size in bytes of each purchase column before and after key compaction."""
    return profiling.column_footprint(read_purchases(spark, data_dir))


def compact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs with colliding or unparseable compact keys. An empty result means the keys are safe."""
    return compaction.find_invalid_keys(
        read_purchases(spark, data_dir), read_customers(spark, data_dir)
    )


def dropped_purchase_audit(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Count the purchases dropped during training data preparation, by reason."""
    purchases = read_purchases(spark, data_dir)
    customers = read_customers(spark, data_dir)
    return purchase_outcomes(
        purchases, customers, read_articles(spark, data_dir), cutoff
    )
