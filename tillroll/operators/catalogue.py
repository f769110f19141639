"""Distribution of catalogue articles across categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, row_number

from tillroll.operators.shares import value_shares, with_percent

# Placeholder for null categories in reports.
MISSING_CATEGORY = "NA"

REPORT_ATTRIBUTES = (
    "index_group_name",
    "index_name",
    "product_group_name",
    "product_type_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "colour_group_name",
    "graphical_appearance_name",
)


def category_shares(
    articles: DataFrame, attributes: Sequence[str] = REPORT_ATTRIBUTES
) -> DataFrame:
    """Count articles per attribute value, with each value's ``pct`` of the catalogue and its ``rank``."""
    shares = value_shares(
        articles.fillna(MISSING_CATEGORY, list(attributes)), attributes, "n_articles"
    )
    rank_window = Window.partitionBy("attribute").orderBy(desc("n_articles"), "value")
    return shares.withColumn("rank", row_number().over(rank_window))


def hierarchy_counts(
    articles: DataFrame,
    parent_col: str = "index_group_name",
    child_col: str = "index_name",
) -> DataFrame:
    """Count articles per parent and child category, with each child's percentage of its parent."""
    levels = articles.select(parent_col, child_col).fillna(MISSING_CATEGORY)
    counts = levels.groupBy(parent_col, child_col).agg(count("*").alias("n_articles"))
    return with_percent(counts, "n_articles", by=[parent_col]).withColumnRenamed(
        "pct", "pct_of_group"
    )
