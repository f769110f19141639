"""Uniform negative sampling from the articles that a customer never purchased.

Rejection sampling avoids a cross join of customers and the catalogue: oversample catalogue indices for each
customer, drop duplicates and purchased articles, and keep a random subset of the rest. The full catalogue is
enumerated for customers whose purchase count is a large fraction of its size, so that cost stays linear
in the number of purchases.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, log, when

from tillroll.functions.draws import DEFAULT_SEED, seeded_randint, seeded_uniform
from tillroll.operators.ranking import with_random_rank, with_row_number
from tillroll.operators.skew import join_dimension, repeat_rows
from tillroll.session import materialize

# At or above this rejection rate, enumerate the full catalogue for the customer instead of sampling.
DENSE_REJECTION_RATE = 0.25
# Acceptable probability that a customer gets too few candidates and needs a second, exhaustive pass.
MAX_SHORTFALL_PROBABILITY = 1e-12

_CUSTOMER_ARTICLE_KEY = ["customer_id", "article_id"]


class IndexedCatalogue(NamedTuple):
    """Article ids indexed by a ``number`` column that runs from 1 to ``size``."""

    rows: DataFrame
    size: int


def index_catalogue(articles: DataFrame) -> IndexedCatalogue:
    indexed_articles = with_row_number(
        articles.select("article_id"), ["article_id"], "number"
    )
    return IndexedCatalogue(indexed_articles, articles.count())


def sample_unpurchased_articles(
    quotas: DataFrame,
    purchases: DataFrame,
    catalogue: IndexedCatalogue,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n_positive`` distinct unpurchased articles per customer, or all of them if there are fewer.

    ``quotas`` has one row per customer, with their number of catalogue purchases as ``n_bought``. The result
    has the columns of ``quotas`` plus ``article_id``, a 1-based ``slot`` and a ``label`` of 0.
    """
    draw_counts = quotas.withColumn("n_draws", _required_draws(catalogue.size))
    candidates = _sample_candidates(draw_counts, purchases, catalogue, seed)
    undersampled = _find_undersampled_customers(
        draw_counts.filter(col("n_draws") < catalogue.size), candidates
    )
    if not undersampled.isEmpty():
        exhaustive = quotas.join(undersampled, "customer_id", "left_semi").withColumn(
            "n_draws", lit(catalogue.size)
        )
        fully_sampled = join_dimension(
            candidates, undersampled, "customer_id", "left_anti"
        )
        candidates = fully_sampled.unionByName(
            _sample_candidates(exhaustive, purchases, catalogue, seed)
        )
    ranked = with_random_rank(
        candidates,
        "customer_id",
        seeded_uniform(seed, "slot", *_CUSTOMER_ARTICLE_KEY),
        "n_draws",
        "slot",
    )
    return (
        ranked.filter("slot <= n_positive").drop("n_draws").withColumn("label", lit(0))
    )


def _sample_candidates(
    draw_counts: DataFrame, purchases: DataFrame, catalogue: IndexedCatalogue, seed: int
) -> DataFrame:
    """Draw ``n_draws`` articles per customer, then drop duplicates and articles the customer purchased."""
    random_index = seeded_randint(
        catalogue.size, seed, "negative", "customer_id", "draw"
    )
    index = when(col("n_draws") == catalogue.size, col("draw")).otherwise(random_index)
    draws = (
        repeat_rows(draw_counts, "n_draws", "draw")
        .withColumn("number", index)
        .join(catalogue.rows, "number")
    )
    deduplicated = draws.select(*draw_counts.columns, "article_id").dropDuplicates(
        _CUSTOMER_ARTICLE_KEY
    )
    return materialize(
        deduplicated.join(
            purchases.select(_CUSTOMER_ARTICLE_KEY).distinct(),
            _CUSTOMER_ARTICLE_KEY,
            "left_anti",
        )
    )


def _find_undersampled_customers(quotas: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the customers in ``quotas`` with fewer than ``n_positive`` candidates."""
    deltas = quotas.select("customer_id", "n_positive").union(
        candidates.select("customer_id", lit(-1))
    )
    return (
        deltas.groupBy("customer_id")
        .agg(F.sum("n_positive").alias("lacking"))
        .filter("lacking > 0")
    )


def _required_draws(catalogue_size: int) -> Column:
    """Return the number of draws per customer: twice the quota plus a margin, capped at the catalogue size.

    The margin is the length of a run of rejections with probability at most ``MAX_SHORTFALL_PROBABILITY``.
    Customers at or above ``DENSE_REJECTION_RATE`` get the full catalogue size.
    """
    rejection_rate = (col("n_positive") + col("n_bought")) / catalogue_size
    n_draws = 2 * col("n_positive") + ceil(
        math.log(MAX_SHORTFALL_PROBABILITY) / log(rejection_rate)
    )
    return least(
        when(rejection_rate < DENSE_REJECTION_RATE, n_draws), lit(catalogue_size)
    )
