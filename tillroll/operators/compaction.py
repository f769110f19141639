"""Replace 64-character customer ids in purchases with 8-byte keys, and validate those keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit

from tillroll.functions.keys import format_article_id, compact_key
from tillroll.operators.skew import join_dimension
from tillroll.session import materialize


def compact_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases with compact customer keys and article ids formatted for display."""
    return purchases.select(
        "t_dat",
        compact_key("customer_id").alias("customer_key"),
        format_article_id("article_id").alias("article_code"),
        "price",
        "sales_channel_id",
    )


def build_key_mapping(purchases: DataFrame) -> DataFrame:
    """Build a lookup table from the customer keys in ``compact_purchases`` to the full customer ids."""
    ids = purchases.select("customer_id").distinct()
    return ids.select(compact_key("customer_id").alias("customer_key"), "customer_id")


def find_invalid_keys(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ids whose compact key is null (``unreadable``) or shared with another id (``collision``)."""
    occurrences = purchases.select("customer_id", lit(1).alias("n")).union(
        customers.select("customer_id", lit(0))
    )
    purchase_counts = occurrences.groupBy("customer_id").agg(
        F.sum("n").alias("n_purchases")
    )
    ids = materialize(
        purchase_counts.withColumn("customer_key", compact_key("customer_id"))
    )
    parsed = ids.filter(isnotnull("customer_key"))
    duplicate_keys = materialize(
        parsed.groupBy("customer_key")
        .agg(count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    collisions = join_dimension(parsed, duplicate_keys, "customer_key").withColumn(
        "problem", lit("collision")
    )
    unparseable = ids.filter(isnull("customer_key")).withColumn(
        "problem", lit("unreadable")
    )
    invalid = collisions.unionByName(unparseable, allowMissingColumns=True)
    return invalid.select(
        "customer_id", "customer_key", "problem", "n_ids", "n_purchases"
    )
