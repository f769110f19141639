"""Streaming jobs that update sales aggregates as purchases arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import finite_or_null
from tillroll.operators.customers import age_groups
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sales import (
    SHORT_LIST_SIZE,
    best_seller_order,
    units_per_article,
    with_product_names,
)
from tillroll.operators.shares import with_percent
from tillroll.operators.skew import join_dimension
from tillroll.session import job_dir
from tillroll.sources.readers import read_articles, read_customers, read_stream
from tillroll.sources.tables import Table
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_DAILY = "t_dat date, n_purchases bigint, n_channel_1 bigint, n_channel_2 bigint, mean_price double"
_BEST_SELLERS = (
    "month_start date, rank int, article_id bigint, prod_name string, sold_qty bigint"
)
_MIX = "age_group string, index_group_name string, units bigint, pct double"


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily purchase counts by channel and the daily mean price. Streaming state is one row per day."""
    table = Table(spark, f"{job_dir(spark, output_dir)}/daily_counts", _DAILY)

    def write_daily_counts(daily_counts: DataFrame, batch_id: int) -> None:
        table.replace(daily_counts.repartition(1), batch_id)

    purchases = read_stream(spark, data_dir, "purchases", pace.files_per_batch)
    counts = purchases.groupBy("t_dat").agg(
        count("*").alias("n_purchases"),
        *[
            count_if(col("sales_channel_id") == channel).alias(f"n_channel_{channel}")
            for channel in (1, 2)
        ],
        avg(finite_or_null("price")).alias("mean_price"),
    )
    run_stream(counts, write_daily_counts, f"{table.path}/checkpoint", pace, "complete")
    return table.read()


def stream_best_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the 15 best-selling articles for each month.

    Counts never decrease, so each batch only needs to rank the previous top articles and those it updated.
    """
    table = Table(spark, f"{job_dir(spark, output_dir)}/best_sellers", _BEST_SELLERS)
    articles = read_articles(spark, data_dir)

    def update_rankings(updated_counts: DataFrame, batch_id: int) -> None:
        previous_top = table.read(before=batch_id)
        candidates = previous_top.select(updated_counts.columns).union(updated_counts)
        counts = candidates.groupBy("month_start", "article_id").agg(
            F.max("sold_qty").alias("sold_qty")
        )
        top_articles = top_per_group(
            counts, ["month_start"], best_seller_order(), SHORT_LIST_SIZE
        )
        table.replace(
            with_product_names(top_articles, articles).select(previous_top.columns),
            batch_id,
        )

    purchases = read_stream(spark, data_dir, "purchases", pace.files_per_batch)
    units = units_per_article(
        purchases.withColumn("month_start", month_start("t_dat")), by=["month_start"]
    )
    run_stream(units, update_rankings, f"{table.path}/checkpoint", pace, "update")
    return table.read()


def stream_age_group_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each index group's share of units sold within each age group.

    Enrichment runs per micro-batch, because a stream-static join could not spread a hot key across tasks.
    """
    table = Table(spark, f"{job_dir(spark, output_dir)}/age_group_mix", _MIX)
    ages = age_groups(read_customers(spark, data_dir))
    index_groups = (
        read_articles(spark, data_dir).select("article_id", "index_group_name").dropna()
    )

    def update_mix(purchases: DataFrame, batch_id: int) -> None:
        ids = purchases.select("customer_id", "article_id")
        enriched = join_dimension(
            join_dimension(ids, ages, "customer_id"),
            index_groups,
            "article_id",
            probe=ids,
        )
        batch_counts = enriched.groupBy("age_group", "index_group_name").count()
        combined_counts = table.read(before=batch_id).drop("pct").union(batch_counts)
        units = combined_counts.groupBy("age_group", "index_group_name").agg(
            F.sum("units").alias("units")
        )
        table.replace(with_percent(units, "units", by=["age_group"]), batch_id)

    purchases = read_stream(spark, data_dir, "purchases", pace.files_per_batch)
    run_stream(purchases, update_mix, f"{table.path}/checkpoint", pace)
    return table.read()
