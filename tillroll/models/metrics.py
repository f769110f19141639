"""Classification and ranking metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    zeroifnull,
)

from tillroll.functions import ColumnOrName, as_column


def log_loss(logit: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute binary cross-entropy in a form that is numerically stable for large logits."""
    logit = as_column(logit)
    return (
        greatest(logit, lit(0.0)) - logit * as_column(label) + log1p(exp(-F.abs(logit)))
    )


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts and ``accuracy`` per group, plus mean ``log_loss`` if a ``logit`` column is present."""
    is_correct = (col("prediction") == col("label")).cast("int")
    metrics = [
        count("*").alias("n_examples"),
        count_if(col("label") == 1).alias("n_positive"),
        F.sum(is_correct).alias("n_correct"),
        avg(is_correct).alias("accuracy"),
    ]
    if "logit" in predictions.columns:
        metrics.append(avg(log_loss("logit", "label")).alias("log_loss"))
    return predictions.groupBy(*group_cols).agg(*metrics)


def evaluate_rankings(
    rankings: DataFrame, ground_truth: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Return a single row with the hit rate and mean average precision (MAP@k) over ``customers``.

    ``ground_truth`` holds the distinct customer-article pairs to predict, and ``customers`` holds their count per
    customer as ``n_bought``.
    """
    hits = rankings.join(ground_truth, ["customer_id", "article_id"], "left_semi")
    precision = row_number().over(
        Window.partitionBy("customer_id").orderBy("rank")
    ) / col("rank")
    per_customer = (
        hits.withColumn("precision", precision)
        .groupBy("customer_id")
        .agg(count("*").alias("n_hits"), F.sum("precision").alias("precisions"))
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .fillna(0)
        .agg(
            count("*").alias("n_customers"),
            zeroifnull(F.sum("n_hits")).alias("n_hits"),
            avg((col("n_hits") > 0).cast("int")).alias("hit_rate"),
            avg(col("precisions") / least("n_bought", lit(k))).alias(
                "mean_average_precision"
            ),
        )
    )


def with_prediction(df: DataFrame, score_col: str, threshold: float) -> DataFrame:
    """Add ``prediction``: 1 where the score is strictly above the threshold, else 0."""
    return df.withColumn("prediction", (col(score_col) > threshold).cast("int"))
