"""The four standard reports. Each writes a directory of tables and returns the main table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.numbers import percent
from tillroll.operators import buyers, catalogue, prices, sales, volume
from tillroll.operators.customers import age_histograms, attribute_shares
from tillroll.operators.profiling import column_overview, column_profile
from tillroll.operators.ranking import top_rows
from tillroll.session import run_concurrently, job_dir, materialize
from tillroll.sources.readers import (
    read_articles,
    read_customers,
    read_main_sources,
    read_purchases,
)
from tillroll.sources.tables import write_tables

BIGGEST_BUYERS = 10


def article_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of articles by index, product group, type, colour and pattern."""
    return _write_article_report(
        read_articles(spark, data_dir), job_dir(spark, output_dir)
    )


def index_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by index group and index."""
    return catalogue.hierarchy_counts(read_articles(spark, data_dir))


def customer_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of customers by news flag, activity, club status, news frequency and age."""
    return _write_customer_report(
        read_customers(spark, data_dir), job_dir(spark, output_dir)
    )


def purchase_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the date range, volume by year and channel, busiest and quietest days, top customers and price stats."""
    return _write_purchase_report(
        read_purchases(spark, data_dir), job_dir(spark, output_dir)
    )


def combined_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report purchases by age group, the top 15 products and an attribute breakdown of the 150 best sellers."""
    return _write_combined_report(
        *read_main_sources(spark, data_dir), job_dir(spark, output_dir)
    )


def all_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sources once, write all four reports and return the union of their main tables."""
    folder = job_dir(spark, output_dir)
    purchases, customers, articles = read_main_sources(spark, data_dir)
    writers = {
        "article_report": partial(_write_article_report, articles, folder),
        "customer_report": partial(_write_customer_report, customers, folder),
        "purchase_report": partial(_write_purchase_report, purchases, folder),
        "combined_report": partial(
            _write_combined_report, purchases, customers, articles, folder
        ),
    }
    reports = zip(writers, run_concurrently(spark, *writers.values()), strict=True)
    report_dfs = [df.drop("rank").select(lit(name), "*") for name, df in reports]
    return reduce(DataFrame.union, report_dfs).toDF(
        "report", "section", "item", "n", "pct"
    )


def _write_article_report(articles: DataFrame, folder: str) -> DataFrame:
    report = write_tables(
        f"{folder}/article_report",
        shares=catalogue.category_shares(articles),
        columns=column_overview(articles),
        index_hierarchy=catalogue.hierarchy_counts(articles),
    )
    return report["shares"]


def _write_customer_report(customers: DataFrame, folder: str) -> DataFrame:
    report = write_tables(
        f"{folder}/customer_report",
        shares=attribute_shares(customers),
        columns=column_overview(customers),
        ages=age_histograms(customers),
    )
    return report["shares"]


def _write_purchase_report(purchases: DataFrame, folder: str) -> DataFrame:
    """Write the purchase report from three count aggregations that together scan each column only once."""
    spark = purchases.sparkSession
    groupings = (
        ["t_dat", "sales_channel_id", "price"],
        ["customer_id"],
        ["article_id"],
    )
    counts = run_concurrently(
        spark,
        *[partial(materialize, purchases.groupBy(keys).count()) for keys in groupings],
    )
    sales_counts = counts[0]
    customer_counts = counts[1].dropna().withColumnRenamed("count", "n_purchases")
    daily_counts, price_counts = run_concurrently(
        spark,
        lambda: materialize(volume.daily_counts(sales_counts, "count")),
        lambda: prices.price_counts(sales_counts, "count"),
    )
    histograms, box_stats, density = run_concurrently(
        spark,
        *[
            partial(stats_fn, price_counts)
            for stats_fn in (prices.histograms, prices.box_stats, prices.density)
        ],
    )
    report = write_tables(
        f"{folder}/purchase_report",
        sections=_purchase_sections(
            daily_counts, customer_counts, volume.channel_shares(sales_counts, "count")
        ),
        columns=column_profile(purchases, counts),
        daily_volumes=daily_counts,
        monthly_prices=prices.monthly_stats_of_counts(sales_counts, "count"),
        price_histograms=histograms,
        price_box=box_stats,
        price_density=density,
        concentration=buyers.purchase_concentration(customer_counts),
    )
    return report["sections"]


def _write_combined_report(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame, folder: str
) -> DataFrame:
    best_sellers = materialize(sales.best_seller_details(purchases, articles))
    sections = [
        sales.age_group_mix(purchases, customers),
        sales.attribute_mix(
            best_sellers.filter(col("rank") <= sales.SHORT_LIST_SIZE), ["prod_name"]
        ),
        sales.attribute_mix(best_sellers),
    ]
    combined = reduce(DataFrame.unionByName, sections).toDF(
        "section", "item", "units", "pct"
    )
    return write_tables(
        f"{folder}/combined_report", sections=combined, best_sellers=best_sellers
    )["sections"]


def _purchase_sections(
    days: DataFrame, customer_counts: DataFrame, channel_shares: DataFrame
) -> DataFrame:
    def build_section(
        df: DataFrame, name: ColumnOrName, item: ColumnOrName, *extra_cols: str
    ) -> DataFrame:
        label_cols = [
            lit(name).alias("section"),
            as_column(item).cast("string").alias("item"),
        ]
        return df.select(*label_cols, "n_purchases", *extra_cols)

    total = days.agg(F.sum("n_purchases").alias("n_purchases"))
    top_customers = top_rows(
        customer_counts, [desc("n_purchases"), "customer_id"], BIGGEST_BUYERS
    )
    sections = [
        build_section(total.dropna(), "total", lit("all")),
        build_section(volume.yearly_counts(days), "year", "sale_year"),
        build_section(volume.boundary_and_extreme_days(days), col("kind"), "t_dat"),
        build_section(top_customers, "top_customer", "customer_id"),
    ]
    shares = reduce(DataFrame.union, sections).withColumn(
        "pct", percent("n_purchases", lit(total.first()[0]))
    )
    return shares.union(
        build_section(channel_shares, "channel", "sales_channel_id", "pct")
    )
