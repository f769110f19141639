"""A training-free baseline that predicts customers will keep buying from their most purchased index groups."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from tillroll.features.pivots import CUTOFF, WEEKLY, Periods
from tillroll.models.metrics import log_loss
from tillroll.operators.skew import join_dimension
from tillroll.session import materialize

GROUP_COLUMN = "index_group_name"


def evaluate_taste_baseline(
    purchases: DataFrame,
    articles: DataFrame,
    pivot_date: dt.date = CUTOFF,
    periods: Periods = WEEKLY,
) -> DataFrame:
    """Compute accuracy and log loss per index group for customers active in the follow-up period after ``pivot_date``.

    The label is whether the customer bought from the group in that period; the logit is the group's smoothed log-odds
    in their purchase history. Groups a customer never bought from are all predicted correctly with the same loss,
    so only observed customer-group pairs are evaluated, which avoids a cross join.
    """
    with_pivot = purchases.select(
        "customer_id", "article_id", "t_dat", lit(pivot_date).alias("pivot_date")
    )
    article_groups = articles.select("article_id", GROUP_COLUMN)
    follow_up_purchases = join_dimension(
        with_pivot.filter(periods.is_follow_up), article_groups, "article_id"
    )
    active_customers = materialize(follow_up_purchases.select("customer_id").distinct())
    active_customer_purchases = join_dimension(
        with_pivot, active_customers, "customer_id", "left_semi"
    )
    pairs = materialize(
        join_dimension(
            active_customer_purchases, article_groups, "article_id", probe=purchases
        )
        .groupBy("customer_id", GROUP_COLUMN)
        .agg(
            count_if(periods.in_history).alias("in_group"),
            F.max(periods.is_follow_up).cast("int").alias("label"),
        )
        .withColumn("n_rows", F.sum("in_group").over(Window.partitionBy("customer_id")))
    )

    logit = _log_odds(col("in_group"))
    no_purchase_loss = log_loss(_log_odds(lit(0)), lit(0))
    customers = pairs.select("customer_id", "n_rows").distinct()
    n_customers, total_no_purchase_loss = customers.agg(
        count("*"), F.sum(no_purchase_loss)
    ).first()
    corrections = pairs.groupBy(GROUP_COLUMN).agg(
        F.sum("label").alias("n_positive"),
        count_if((logit > 0).cast("int") != col("label")).alias("n_wrong"),
        F.sum(log_loss(logit, "label") - no_purchase_loss).alias("further_loss"),
    )
    groups = (
        articles.select(GROUP_COLUMN).dropna().distinct().filter(lit(n_customers > 0))
    )
    return (
        groups.join(corrections, GROUP_COLUMN, "left")
        .fillna(0)
        .select(
            GROUP_COLUMN,
            lit(n_customers).cast("bigint").alias("n_examples"),
            "n_positive",
            (1 - col("n_wrong") / n_customers).alias("accuracy"),
            ((col("further_loss") + total_no_purchase_loss) / n_customers).alias(
                "log_loss"
            ),
        )
    )


def _log_odds(n_group_purchases: Column) -> Column:
    return log((n_group_purchases + 1) / (col("n_rows") - n_group_purchases + 1))
