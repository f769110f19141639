"""Build labelled examples and join them to their features to form the training set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.features.articles import one_hot_vector
from tillroll.features.layout import TOTAL_COLUMNS, FeatureLayout
from tillroll.features.negatives import sample_unpurchased_articles, index_catalogue
from tillroll.features.pivots import WEEKLY, Periods, join_articles_and_pivots
from tillroll.features.profiles import build_vectors_at_pivot
from tillroll.functions.draws import DEFAULT_SEED
from tillroll.operators.sampling import VALIDATION_FRACTION, with_split
from tillroll.operators.skew import cluster_by, join_dimension, repeat_rows
from tillroll.session import run_concurrently, materialize

# Repeat purchases of an article produce examples that are identical in these columns; `copy` distinguishes them.
EXAMPLE_COLUMNS = ["customer_id", "pivot_date", "article_id", "label"]


def positive_examples(
    purchases_with_pivot: DataFrame, periods: Periods = WEEKLY
) -> DataFrame:
    """Return one row with label 1 per purchase in the follow-up period, including repeat purchases."""
    return purchases_with_pivot.filter(periods.is_follow_up).select(
        "customer_id",
        "pivot_date",
        "article_id",
        periods.days_after.alias("days_after"),
        lit(1).alias("label"),
    )


def negative_examples(
    purchases: DataFrame,
    pivots: DataFrame,
    articles: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one negative example (label 0) per positive example from articles the customer never purchased."""
    quotas = pivots.filter("n_positive > 0")
    cohort_purchases = join_dimension(
        purchases, quotas.select("customer_id"), "customer_id", "left_semi"
    )
    negatives = sample_unpurchased_articles(
        quotas, cohort_purchases, index_catalogue(articles), seed
    )
    return negatives.select(
        "customer_id", "slot", "pivot_date", "n_positive", "article_id", "label"
    )


def assemble_training_set(
    purchases: DataFrame,
    pivots: DataFrame,
    encoded_articles: DataFrame,
    imputed_customers: DataFrame,
    layout: FeatureLayout,
    seed: int = DEFAULT_SEED,
    periods: Periods = WEEKLY,
    validation_fraction: float = VALIDATION_FRACTION,
    split_by_customer: bool = False,
) -> DataFrame:
    """Build positive and negative examples for the given customers, with both feature vectors and a ``split``.

    A row-level split leaks a customer's profile across training and validation, which inflates validation accuracy.
    ``split_by_customer`` holds out whole customers instead. ``pivots`` must be built with the same ``periods``.
    The first join restricts purchases to the cohort of customers who bought in the follow-up period.
    """
    customers = materialize(
        pivots.filter("n_positive > 0").join(imputed_customers, "customer_id")
    )
    quotas = customers.select(pivots.columns)
    cohort_ids = customers.select("customer_id")

    def build_cohort_purchases() -> DataFrame:
        # Partition by customer so that each wide profile is shuffled once, rather than once from every task.
        purchases_with_pivot = join_articles_and_pivots(
            purchases, encoded_articles, quotas
        )
        return materialize(
            cluster_by(purchases_with_pivot, "customer_id", probe=purchases)
        )

    cohort_purchases, catalogue = run_concurrently(
        purchases.sparkSession,
        build_cohort_purchases,
        lambda: index_catalogue(encoded_articles),
    )

    def build_split_examples() -> DataFrame:
        follow_ups = positive_examples(cohort_purchases, periods)
        positives = repeat_rows(
            follow_ups.groupBy(EXAMPLE_COLUMNS).count(), "count", "copy"
        ).drop("count")
        negatives = sample_unpurchased_articles(
            quotas, cohort_purchases, catalogue, seed
        ).select(*EXAMPLE_COLUMNS, lit(1).alias("copy"))
        examples = positives.unionByName(negatives)
        if not split_by_customer:
            return with_split(
                examples,
                ["customer_id", "article_id", "copy"],
                validation_fraction,
                seed,
            )
        customer_splits = with_split(
            cohort_ids, ["customer_id"], validation_fraction, seed
        )
        return join_dimension(materialize(examples), customer_splits, "customer_id")

    def build_customer_vectors() -> DataFrame:
        return materialize(
            build_vectors_at_pivot(cohort_purchases, customers, layout, periods)
        )

    examples, vectors = run_concurrently(
        purchases.sparkSession, build_split_examples, build_customer_vectors
    )
    # Join the wide customer vectors last to avoid shuffling them with every example.
    enriched = join_dimension(examples, encoded_articles, "article_id")
    training_set = join_dimension(enriched, vectors, "customer_id", probe=examples)
    return training_set.select(
        *examples.columns,
        *TOTAL_COLUMNS,
        "customer_features",
        one_hot_vector(layout.targets)
    )
