"""Distribution of purchases across buyers.

Ranks are computed over the distinct purchase counts to avoid a window over all buyers. That table is
small: d distinct counts need at least 1 + 2 + ... + d purchases, so n purchases give d < sqrt(2n).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from tillroll.functions.numbers import percent, integer_divide, scale_half_up
from tillroll.operators.ranking import with_row_number
from tillroll.session import materialize


def purchases_per_customer(purchases: DataFrame) -> DataFrame:
    """Count the units bought by each customer as ``n_purchases``."""
    return purchases.groupBy("customer_id").agg(count("*").alias("n_purchases"))


def top_buyers(buyers: DataFrame, n: int = 300_000) -> DataFrame:
    """Return the top ``n`` rows of ``purchases_per_customer`` by purchase count, breaking ties by lowest id.

    A plain limit this large would send ``n`` rows from every partition to one task. Instead, the rank curve
    gives the minimum qualifying purchase count, and only buyers at or above it are sorted.
    """
    buyers = materialize(buyers)
    min_purchases = (
        _rank_ranges(buyers)
        .filter(col("first_rank") <= n)
        .agg(F.min("n_purchases"))
        .first()[0]
    )
    candidates = buyers.filter(col("n_purchases") >= lit(min_purchases))
    ranked = with_row_number(candidates, [desc("n_purchases"), "customer_id"], "rank")
    return ranked.filter(col("rank") <= n)


def rank_curve(buyers: DataFrame) -> DataFrame:
    """Return the buyer rank range for each purchase count, with percentages accumulated from the highest count."""
    return _rank_ranges(buyers).select(
        "n_purchases",
        "n_customers",
        "first_rank",
        "last_rank",
        percent("last_rank", "all_buyers").alias("cum_customer_pct"),
        percent("purchases_so_far", "all_purchases").alias("cum_purchase_pct"),
    )


def purchase_concentration(buyers: DataFrame, share_pct: int = 80) -> DataFrame:
    """Return one row with the minimum number of top buyers who make at least ``share_pct`` percent of purchases."""
    n_purchases = col("n_purchases")
    # Scale by 100 so that the cutoff is decided in exact integer arithmetic.
    surplus = 100 * col("purchases_so_far") - share_pct * col("all_purchases")
    excess_buyers = least(
        integer_divide(surplus, 100 * n_purchases), col("n_customers")
    )
    summary = (
        _rank_ranges(buyers)
        .filter(surplus >= 0)
        .agg(
            F.min("all_purchases").alias("n_purchases"),
            F.min("all_buyers").alias("n_buyers"),
            F.min(col("last_rank") - excess_buyers).alias("n_top_buyers"),
            F.min(col("purchases_so_far") - excess_buyers * n_purchases).alias(
                "top_purchases"
            ),
        )
    )
    basis_points = scale_half_up("n_top_buyers", 10_000, col("n_buyers"))
    return summary.fillna(0).withColumn("top_buyer_pct", basis_points / 100)


def _rank_ranges(buyers: DataFrame) -> DataFrame:
    frequencies = buyers.groupBy("n_purchases").agg(count("*").alias("n_customers"))
    running_window = Window.orderBy(desc("n_purchases"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    customer_sum = F.sum("n_customers")
    purchase_sum = F.sum(col("n_customers") * col("n_purchases"))
    return frequencies.select(
        "n_purchases",
        "n_customers",
        (customer_sum.over(running_window) - col("n_customers") + 1).alias(
            "first_rank"
        ),
        customer_sum.over(running_window).alias("last_rank"),
        purchase_sum.over(running_window).alias("purchases_so_far"),
        customer_sum.over(total_window).alias("all_buyers"),
        purchase_sum.over(total_window).alias("all_purchases"),
    )
