"""Feature engineering jobs, one per preparation step.

The ``pivots`` argument is a DataFrame or table path with ``customer_id`` and ``pivot_date`` columns.
If omitted, the pivot date is each customer's median purchase date before ``cutoff``.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, isnull, lit

from tillroll.features import examples, profiles
from tillroll.features.articles import (
    ARTICLE_FEATURES,
    COLLAPSIBLE_ATTRIBUTES,
    build_article_vectors,
    code_articles,
    get_most_frequent_values,
    fit_article_vocabulary,
    collapse_rare_categories,
)
from tillroll.features.customers import impute_customers, fit_statuses
from tillroll.features.layout import (
    FeatureColumn,
    fit_layout,
    sanitize_name,
    deduplicate_names,
)
from tillroll.features.pivots import (
    CUTOFF,
    WEEKLY,
    filter_catalogue_purchases,
    build_pivots_from_dates,
    build_median_pivots,
    join_articles_and_pivots,
    sample_random_pivots,
)
from tillroll.features.vocabulary import vocabulary_from_entries, vocabulary_to_df
from tillroll.functions.categories import one_hot
from tillroll.functions.draws import DEFAULT_SEED
from tillroll.operators.shares import value_shares
from tillroll.session import run_concurrently, job_dir, materialize
from tillroll.sources.deliveries import newest_records
from tillroll.sources.readers import (
    read_articles,
    read_as,
    read_customers,
    read_purchases,
    read_source,
)
from tillroll.sources.records import ARTICLE_RECORD, accepted_rows
from tillroll.sources.tables import Table


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 values of each high-cardinality article attribute, flagging those not collapsed as rare."""
    return get_most_frequent_values(read_articles(spark, data_dir))


def folded_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per feature value after collapsing rare categories, showing the share grouped as ``other``."""
    return value_shares(
        collapse_rare_categories(read_articles(spark, data_dir)),
        ARTICLE_FEATURES,
        "n_articles",
    )


def prepare_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven model features of each catalogue article, with rare categories collapsed."""
    collapsed = collapse_rare_categories(read_articles(spark, data_dir))
    return Table(spark, f"{job_dir(spark, output_dir)}/prepared_articles").replace(
        collapsed
    )


def prepare_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customers with missing values imputed and club status one-hot encoded."""
    customers = read_customers(spark, data_dir)
    imputed = impute_customers(customers)
    statuses = fit_statuses(customers)
    status_cols = deduplicate_names(
        [sanitize_name(f"status_{status}") for status in statuses]
    )
    indicators = dict(zip(status_cols, one_hot("status", statuses), strict=True))
    stored = Table(spark, f"{job_dir(spark, output_dir)}/prepared_customers").replace(
        imputed.withColumns(indicators)
    )
    return stored.select(
        *imputed.columns,
        array(status_cols).cast("array<int>").alias("status_indicators"),
    )


def prepare_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Write the purchases joined with article features and one randomly sampled pivot date per customer."""
    purchases = read_purchases(spark, data_dir)
    articles = read_articles(spark, data_dir)
    collapsed, pivots = run_concurrently(
        spark,
        lambda: collapse_rare_categories(articles),
        lambda: sample_random_pivots(purchases, articles, cutoff, seed),
    )
    joined = join_articles_and_pivots(purchases, collapsed, pivots)
    prepared = joined.withColumn(
        "sales_channel_id", col("sales_channel_id").cast("string")
    )
    return Table(spark, f"{job_dir(spark, output_dir)}/prepared_purchases").replace(
        prepared
    )


def feature_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Write the vocabulary that defines and names the training set's share and indicator columns."""
    layout = fit_layout(
        read_purchases(spark, data_dir), read_articles(spark, data_dir), cutoff=cutoff
    )
    categorical = (
        layout.to_table(spark).filter(isnotnull("value")).select(*FeatureColumn._fields)
    )
    return Table(spark, f"{job_dir(spark, output_dir)}/vocabulary").replace(categorical)


def encode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each catalogue article as a candidate feature vector for the models."""
    articles = read_articles(spark, data_dir)
    return build_article_vectors(articles, fit_article_vocabulary(articles)).drop(
        "n_unknown"
    )


def encode_delivered_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the latest delivered version of each article using the stored catalogue vocabulary.

    The vocabulary is fitted only if none exists in ``output_dir``, so feature indices stay stable across deliveries.
    """
    articles = read_articles(spark, data_dir)
    vocabulary_table = Table(spark, f"{job_dir(spark, output_dir)}/article_vocabulary")
    if not vocabulary_table.exists():
        vocabulary_table.replace(
            vocabulary_to_df(spark, fit_article_vocabulary(articles))
        )
    vocabulary = vocabulary_from_entries(
        vocabulary_table.read().collect(), ARTICLE_FEATURES
    )

    accepted = accepted_rows(
        read_source(spark, data_dir, "article_csv"), ARTICLE_RECORD
    )
    encoded = build_article_vectors(newest_records(accepted, "article_id"), vocabulary)
    catalogue_ids = articles.select("article_id", lit(True).alias("listed"))
    return encoded.join(catalogue_ids, "article_id", "left").select(
        "article_id", isnull("listed").alias("is_new"), "article_features", "n_unknown"
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Compute historical, trailing 7-day and label-window aggregates per customer and candidate pivot date."""
    purchases = filter_catalogue_purchases(
        read_purchases(spark, data_dir), read_articles(spark, data_dir)
    )
    return profiles.compute_rolling_totals(purchases, cutoff)


def history_profiles(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    pivots: DataFrame | str | None = None,
) -> DataFrame:
    """Compute each customer's purchase shares by sales channel and article attribute as of their pivot date."""
    return _build_profile_rows(spark, data_dir, cutoff, pivots, WEEKLY.in_history)


def recent_profiles(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    pivots: DataFrame | str | None = None,
) -> DataFrame:
    """Compute the ``history_profiles`` metrics over the 7-day window ending on the pivot date."""
    recent = _build_profile_rows(spark, data_dir, cutoff, pivots, WEEKLY.is_recent)
    return recent.withColumnsRenamed(
        {name: f"{name}_7d" for name in ("share", "num_purchase", "avg_price")}
    )


def customer_feature_vectors(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Build each customer's feature vector for scoring, as of the latest date in the data."""
    purchases = read_purchases(spark, data_dir)
    articles = read_articles(spark, data_dir)
    customers = read_customers(spark, data_dir)
    layout = fit_layout(purchases, articles, customers, cutoff=cutoff)
    encoded = code_articles(articles, layout.targets)
    vectors = profiles.build_vectors_as_of(
        purchases, encoded, impute_customers(customers, layout.filling), layout
    )
    return vectors.select(
        "customer_id", "as_of", "num_purchase", "num_purchase_7d", "customer_features"
    )


def positive_examples(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    pivots: DataFrame | str | None = None,
) -> DataFrame:
    """Return the articles each customer purchased in the six days after their pivot date."""
    purchases = read_purchases(spark, data_dir)
    catalogue = read_articles(spark, data_dir).select("article_id")
    pivots_with_positives = _resolve_pivots(
        purchases, catalogue, cutoff, pivots
    ).filter("n_positive > 0")
    return examples.positive_examples(
        join_articles_and_pivots(purchases, catalogue, pivots_with_positives)
    )


def negative_examples(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    cutoff: dt.date = CUTOFF,
    pivots: DataFrame | str | None = None,
) -> DataFrame:
    """Sample articles each customer never purchased, one for each of their rows in ``positive_examples``."""
    purchases = read_purchases(spark, data_dir)
    catalogue = read_articles(spark, data_dir).select("article_id")
    return examples.negative_examples(
        purchases,
        _resolve_pivots(purchases, catalogue, cutoff, pivots),
        catalogue,
        seed,
    )


def _resolve_pivots(
    purchases: DataFrame,
    articles: DataFrame,
    cutoff: dt.date,
    pivots: DataFrame | str | None,
) -> DataFrame:
    if pivots is None:
        return build_median_pivots(purchases, articles, cutoff)
    return build_pivots_from_dates(
        purchases, articles, read_as(purchases.sparkSession, pivots, "pivots")
    )


def _build_profile_rows(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date,
    pivots: DataFrame | str | None,
    period: Column,
) -> DataFrame:
    purchases = read_purchases(spark, data_dir)
    articles = read_articles(spark, data_dir)
    vocabulary, pivot_dates = run_concurrently(
        spark,
        lambda: fit_article_vocabulary(articles, COLLAPSIBLE_ATTRIBUTES),
        lambda: _resolve_pivots(purchases, articles, cutoff, pivots),
    )
    joined = join_articles_and_pivots(
        purchases, code_articles(articles, vocabulary), pivot_dates
    )
    return profiles.build_long_profiles(
        materialize(joined.filter(period).drop("t_dat", "article_id")), vocabulary
    )
