"""Streaming ingestion of purchase files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.session import job_dir
from tillroll.sources.deliveries import Deliveries
from tillroll.sources.readers import read_stream
from tillroll.sources.records import PURCHASE_RECORD
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_purchase_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest valid purchase records exactly once, quarantine invalid ones, and return per-file statistics.

    Records are deduplicated against the stored tables rather than streaming state, which would have to hold
    every record ever seen.
    """
    base_dir = f"{job_dir(spark, output_dir)}/streamed_purchases"
    deliveries = Deliveries(spark, base_dir, PURCHASE_RECORD)
    records = read_stream(spark, data_dir, "purchase_csv", pace.files_per_batch)
    run_stream(records, deliveries.load, f"{base_dir}/checkpoint", pace)

    tables = {
        "n_accepted": deliveries.accepted,
        "n_rejected": deliveries.quarantine,
        "n_skipped": deliveries.skipped,
    }
    tagged_dfs = [
        table.read().withColumn("counted_in", lit(name))
        for name, table in tables.items()
    ]
    all_records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return all_records.groupBy("file_name").agg(
        *[count_if(col("counted_in") == name).alias(name) for name in tables],
        F.min("t_dat").alias("first_day"),
        F.max("t_dat").alias("last_day"),
    )
