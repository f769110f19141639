"""Jobs that sample, split, sort or compact purchases for downstream use."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.draws import DEFAULT_SEED
from tillroll.operators import compaction, sampling
from tillroll.operators.buyers import purchases_per_customer
from tillroll.operators.ranking import sort_key_to_row_number, with_sort_key
from tillroll.session import job_dir
from tillroll.sources.readers import read_purchases
from tillroll.sources.tables import Table, write_tables

PREVIEW_ROWS = 5


def sort_purchases_by_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all purchases sorted by customer and date, print a preview, and return them with row numbers."""
    sort_cols = ["customer_id", "t_dat", "article_id", "price", "sales_channel_id"]
    sorted_df = with_sort_key(read_purchases(spark, data_dir), sort_cols)
    exported = Table(spark, f"{job_dir(spark, output_dir)}/sorted_purchases").replace(
        sorted_df
    )
    # Look up the first keys from the sort key column alone so the preview avoids a full scan of the export.
    preview_keys = [
        row.sort_key
        for row in exported.select("sort_key").orderBy("sort_key").take(PREVIEW_ROWS)
    ]
    exported.filter(exported.sort_key.isin(preview_keys)).orderBy("sort_key").drop(
        "sort_key"
    ).show(truncate=False)
    return sort_key_to_row_number(exported, "row_no")


def compact_purchase_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchases with 8-byte customer keys, plus a table mapping the keys back to the full ids."""
    purchases = read_purchases(spark, data_dir)
    tables = write_tables(
        job_dir(spark, output_dir),
        compact_purchases=compaction.compact_purchases(purchases),
        customer_keys=compaction.build_key_mapping(purchases),
    )
    return tables["compact_purchases"]


def sample_purchases(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of exactly 0.1% of the purchase rows."""
    return sampling.sample_rows(read_purchases(spark, data_dir), seed=seed)


def sample_customer_histories(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the full histories of 0.1% of buyers, so that follow-up purchases are preserved."""
    return sampling.sample_groups(
        read_purchases(spark, data_dir), "customer_id", seed=seed
    )


def split_by_customer(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split buyers 80/20 into training and validation sets, so that no customer appears in both."""
    buyers = purchases_per_customer(read_purchases(spark, data_dir))
    return sampling.with_split(buyers, ["customer_id"], seed=seed)
