"""Ingestion jobs that load CSV files into tables and apply incremental updates as new files arrive.

Rerunning a job with the same ``output_dir`` resumes from the state stored there.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, zeroifnull

from tillroll.functions.dates import month_label, month_start
from tillroll.operators.prices import merge_moments, price_moments, with_std
from tillroll.operators.skew import join_dimension
from tillroll.session import run_concurrently, job_dir, materialize
from tillroll.sources.deliveries import Deliveries, in_export_order
from tillroll.sources.readers import MAIN_SOURCES, read_csv, read_purchases, read_source
from tillroll.sources.records import ARTICLE_RECORD, CUSTOMER_RECORD, PURCHASE_RECORD
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Table
from tillroll.sources.updates import source_table, update_source, update_sources


def import_csv_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three CSV sources into tables, partitioning purchases by month, and return their control totals.

    The output directory can be used as the input directory of any other batch job.
    """
    base_dir = job_dir(spark, output_dir)
    # Validate all headers before writing any table.
    sources = run_concurrently(
        spark,
        *[
            partial(read_csv, spark, f"{data_dir}/{name}.csv", name)
            for name in MAIN_SOURCES
        ],
    )

    def write_source(name: str, df: DataFrame) -> DataFrame:
        return _control_totals(
            _with_sizes(source_table(spark, base_dir, name).replace(df), name), name
        )

    write_tasks = [
        partial(write_source, *source)
        for source in zip(MAIN_SOURCES, sources, strict=True)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *write_tasks))


def apply_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all delivered files to the purchases, customers and articles tables.

    Purchases are appended, and the latest record for each customer or article is upserted. The output directory
    can be used as the input directory for reports and training. Returns control totals for the three tables,
    including the number of purchases that still have no matching customer or article.
    """
    base_dir = job_dir(spark, output_dir)
    updated = update_sources(spark, data_dir, base_dir)
    tables = {
        name: _with_sizes(df, name)
        for name, df in zip(MAIN_SOURCES, updated, strict=True)
    }
    purchases = tables["purchases"]
    for name, join_key in (("articles", "article_id"), ("customers", "customer_id")):
        # Merging a table's versions is expensive, so materialize once for both the totals and the key lookup.
        tables[name] = materialize(
            tables[name].select(join_key, "outcome", "is_repeat", "n_nulls", "n_chars")
        )
        dimension_keys = (
            tables[name]
            .filter("NOT is_repeat")
            .select(join_key, lit(True).alias(f"in_{name}"))
        )
        tables["purchases"] = join_dimension(
            tables["purchases"], dimension_keys, join_key, "left", probe=purchases
        )

    def compute_totals(name: str) -> DataFrame:
        is_unmatched = (
            isnull("in_articles") | isnull("in_customers")
            if name == "purchases"
            else lit(False)
        )
        change_counts = [
            count_if(col("outcome") == kind).alias(f"n_{kind}")
            for kind in ("inserted", "updated")
        ]
        return _control_totals(
            tables[name],
            name,
            *change_counts,
            count_if(is_unmatched).alias("n_unmatched"),
        )

    return reduce(DataFrame.union, map(compute_totals, tables)).select(
        "table_name",
        "period",
        "n_rows",
        "n_inserted",
        "n_updated",
        "n_nulls",
        "n_chars",
        "n_unmatched",
    )


def load_purchase_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate delivered purchase records, load valid records idempotently and quarantine the rest."""
    deliveries = Deliveries(
        spark, f"{job_dir(spark, output_dir)}/delivered_purchases", PURCHASE_RECORD
    )
    deliveries.load(read_source(spark, data_dir, "purchase_csv"))
    return deliveries.outcomes()


def load_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate delivered customer records, load valid records idempotently and quarantine the rest."""
    deliveries = Deliveries(
        spark, f"{job_dir(spark, output_dir)}/delivered_customers", CUSTOMER_RECORD
    )
    deliveries.load(read_source(spark, data_dir, "customer_csv"))
    return deliveries.outcomes()


def load_article_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate delivered article records, load valid records idempotently and quarantine the rest."""
    deliveries = Deliveries(
        spark, f"{job_dir(spark, output_dir)}/delivered_articles", ARTICLE_RECORD
    )
    deliveries.load(read_source(spark, data_dir, "article_csv"))
    return deliveries.outcomes()


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered record for each customer into the customers table.

    Each stored row tracks its source record, so a late-arriving older file cannot overwrite newer data.
    Returns each customer with their change status relative to the original table.
    """
    return update_source(spark, data_dir, job_dir(spark, output_dir), "customers").drop(
        "is_repeat"
    )


def merge_monthly_price_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Incrementally update stored monthly price statistics from purchase files, including late-arriving rows.

    Historical purchases are scanned once. Each batch then reads only its own rows and one aggregate row per month.
    """
    base_dir = job_dir(spark, output_dir)
    table = Table(spark, f"{base_dir}/monthly_price_stats")
    group_cols = [month_start("t_dat").alias("month_start")]
    if not table.exists():
        history = price_moments(read_purchases(spark, data_dir), group_cols)
        table.replace(
            with_std(history.withColumn("n_delivered", lit(0).cast("bigint"))),
            version=0,
        )

    deliveries = Deliveries(spark, f"{base_dir}/delivered_purchases", PURCHASE_RECORD)
    for batch in in_export_order(
        read_source(spark, data_dir, "purchase_csv"), n_batches
    ):
        deliveries.load(batch)
        # The table version is a high-water mark of merged loads, so each load is merged exactly once.
        increment = price_moments(
            deliveries.accepted.appended_after(table.version()), group_cols
        )
        combined = (
            table.read()
            .drop("std_price")
            .unionByName(increment.withColumn("n_delivered", col("n_purchases")))
        )
        merged = merge_moments(combined, ["month_start"], also_sum=["n_delivered"])
        table.replace(with_std(merged), version=deliveries.accepted.version())
    return table.read().drop("n_prices", "squares")


def _with_sizes(df: DataFrame, table_name: str) -> DataFrame:
    """Add per-row null and character counts over the columns in the table's schema."""
    schema = SCHEMAS[table_name]
    null_count = sum(isnull(field.name).cast("bigint") for field in schema)
    lengths = [
        zeroifnull(length(field.name))
        for field in schema
        if field.dataType.typeName() == "string"
    ]
    return df.withColumns({"n_nulls": null_count, "n_chars": sum(lengths)})


def _control_totals(df: DataFrame, table_name: str, *extra_aggs: Column) -> DataFrame:
    """Count rows, nulls and characters (per month for purchases) to detect data loss or corruption on import."""
    period = month_label("t_dat") if table_name == "purchases" else lit("all")
    return df.groupBy(lit(table_name).alias("table_name"), period.alias("period")).agg(
        count("*").alias("n_rows"),
        F.sum("n_nulls").alias("n_nulls"),
        F.sum("n_chars").alias("n_chars"),
        *extra_aggs,
    )
