"""Select pivot dates, define the time windows around them, and join them to purchases.

A *pivot summary* has one row per customer with a pivot date: the ``pivot_date``, the number of catalogue purchases
in the follow-up period (``n_positive``), and the total number of catalogue purchases (``n_bought``). These counts
let downstream steps filter out customers with no follow-up purchases before reading the purchases themselves.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillroll.features.articles import ARTICLE_FEATURES
from tillroll.functions.draws import DEFAULT_SEED, seeded_randint
from tillroll.operators.skew import fits_broadcast, join_dimension, salted_join
from tillroll.session import materialize

# Exclusive upper bound on pivot dates. Leaves a week of follow-up in a dataset that ends on 2020-09-22.
CUTOFF = dt.date(2020, 9, 15)

# The categorical features of a purchase, in vector order.
PURCHASE_FEATURES = ("sales_channel_id", *ARTICLE_FEATURES)

# Surrogate key column that replaces the long ``customer_id`` in shuffles.
SHORT_KEY = "_customer"


@dataclass(frozen=True)
class Periods:
    """Time window predicates that compare a purchase's ``t_dat`` with its customer's ``pivot_date``.

    The history and recent windows both end on the pivot date, inclusive; the follow-up starts the day after.
    """

    recent_days: int = 7
    follow_up_days: int = 6

    @property
    def days_after(self) -> Column:
        return datediff("t_dat", "pivot_date")

    @property
    def in_history(self) -> Column:
        return col("t_dat") <= col("pivot_date")

    @property
    def is_recent(self) -> Column:
        return self.in_history & (
            col("t_dat") > date_sub("pivot_date", self.recent_days)
        )

    @property
    def is_follow_up(self) -> Column:
        return ~self.in_history & (
            col("t_dat") <= date_add("pivot_date", self.follow_up_days)
        )


WEEKLY = Periods()


def filter_catalogue_purchases(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the purchases whose article is in the catalogue.

    If the catalogue is too large to broadcast, anti-join the unmatched article ids instead, as there are usually few.
    """
    catalogue_ids = articles.select("article_id")
    if fits_broadcast(catalogue_ids):
        return purchases.join(broadcast(catalogue_ids), "article_id", "left_semi")
    unmatched_ids = materialize(
        purchases.select("article_id").distinct().exceptAll(catalogue_ids)
    )
    return join_dimension(
        purchases.filter(isnotnull("article_id")),
        unmatched_ids,
        "article_id",
        "left_anti",
    )


def with_article_columns(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Inner-join purchases to articles, placing the article columns after the purchase columns."""
    columns = [*purchases.columns, *articles.drop("article_id").columns]
    return join_dimension(purchases, articles, "article_id").select(columns)


def with_surrogate_keys(
    purchases: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a collision-free surrogate key, ``SHORT_KEY``, to both tables and drop ``customer_id`` from the purchases.

    The collision check costs a pass over the ids, so this is worthwhile if the purchases are shuffled more than once.
    """
    key = _choose_surrogate_key(
        purchases.select("customer_id").union(customers.select("customer_id"))
    )
    return purchases.withColumn(SHORT_KEY, key).drop(
        "customer_id"
    ), customers.withColumn(SHORT_KEY, key)


def join_articles_and_pivots(
    purchases: DataFrame, articles: DataFrame, pivots: DataFrame
) -> DataFrame:
    """Inner-join purchases to their article columns and ``pivot_date``, dropping customers with no pivot date."""
    pivot_dates = pivots.select("customer_id", "pivot_date")
    if lookups := _broadcast_lookups(articles):
        enriched = join_dimension(purchases, pivot_dates, "customer_id")
        for join_key, lookup in lookups.items():
            enriched = enriched.join(broadcast(lookup), join_key)
    else:
        enriched = _join_on_surrogate_key(purchases, articles, pivot_dates)
    return enriched.select(
        *purchases.columns, *articles.drop("article_id").columns, "pivot_date"
    )


def sample_random_pivots(
    purchases: DataFrame,
    articles: DataFrame,
    cutoff: dt.date = CUTOFF,
    seed: int = DEFAULT_SEED,
    periods: Periods = WEEKLY,
) -> DataFrame:
    """Use the date of one uniformly sampled catalogue purchase before the cutoff as each customer's pivot date.

    Days with more purchases are more likely to be selected.
    """
    position = seeded_randint(col("n_rows"), seed, "pivot", "customer_id")
    return _build_pivot_summary(
        _with_pivot_at(_count_daily_purchases(purchases, articles), cutoff, position),
        periods,
    )


def build_median_pivots(
    purchases: DataFrame, articles: DataFrame, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Use the lower median of each customer's catalogue purchase dates before the cutoff as their pivot date."""
    return _build_pivot_summary(
        _with_pivot_at(
            _count_daily_purchases(purchases, articles), cutoff, ceil(col("n_rows") / 2)
        ),
        WEEKLY,
    )


def build_fixed_pivots(
    purchases: DataFrame,
    articles: DataFrame,
    pivot_date: dt.date,
    periods: Periods = WEEKLY,
) -> DataFrame:
    """Assign ``pivot_date`` to every customer who bought a catalogue article on or before that date."""
    first_date = F.min("t_dat").over(Window.partitionBy("customer_id"))
    return _build_pivot_summary(
        _count_daily_purchases(purchases, articles).withColumn(
            "pivot_date", when(first_date <= pivot_date, pivot_date)
        ),
        periods,
    )


def build_pivots_from_dates(
    purchases: DataFrame,
    articles: DataFrame,
    pivot_dates: DataFrame,
    periods: Periods = WEEKLY,
) -> DataFrame:
    """Build a pivot summary from each purchasing customer's earliest ``pivot_date`` in ``pivot_dates``."""
    earliest = pivot_dates.groupBy("customer_id").agg(
        F.min("pivot_date").alias("pivot_date")
    )
    return _build_pivot_summary(
        _count_daily_purchases(purchases, articles).join(earliest, "customer_id"),
        periods,
    )


def _broadcast_lookups(articles: DataFrame) -> dict[str, DataFrame]:
    """Return the catalogue as broadcastable lookup tables, keyed by join key in join order.

    Many articles share the same attribute combination, so a large catalogue is normalized to store each one once.
    Returns an empty dict if the tables are still too large to broadcast.
    """
    if fits_broadcast(articles):
        return {"article_id": articles}
    if not fits_broadcast(articles.select("article_id", lit(0).alias("_look"))):
        return {}
    packed = articles.select(
        "article_id", struct(*articles.drop("article_id").columns).alias("_attributes")
    )
    indexed = materialize(
        packed.select("_attributes")
        .distinct()
        .withColumn("_look", monotonically_increasing_id())
    )
    combinations = indexed.select("_look", "_attributes.*")
    if not fits_broadcast(combinations):
        return {}
    return {
        "article_id": packed.join(broadcast(indexed), "_attributes").drop(
            "_attributes"
        ),
        "_look": combinations,
    }


def _join_on_surrogate_key(
    purchases: DataFrame, articles: DataFrame, pivot_dates: DataFrame
) -> DataFrame:
    """Shuffle-join articles and pivot dates using a surrogate for ``customer_id``, which dominates the row size.

    The customer join runs last, so that each customer's rows are co-located and their id compresses well when stored.
    """
    if fits_broadcast(pivot_dates):
        purchases = purchases.join(broadcast(pivot_dates), "customer_id", "left_semi")
    key = _choose_surrogate_key(
        purchases.select("customer_id").union(pivot_dates.select("customer_id"))
    )
    keyed_purchases = purchases.withColumn("_customer", key).drop("customer_id")
    enriched = salted_join(keyed_purchases, articles, ["article_id"])
    return salted_join(
        enriched,
        pivot_dates.withColumn("_customer", key),
        ["_customer"],
        probe=keyed_purchases,
    )


def _choose_surrogate_key(customer_ids: DataFrame) -> Column:
    """Return the hash of ``customer_id``, falling back to the id itself if any hashes collide."""
    hashed_id = when(isnotnull("customer_id"), _id_hash())
    collisions = customer_ids.distinct().groupBy(hashed_id).count().filter("count > 1")
    return hashed_id if collisions.isEmpty() else col("customer_id")


def _id_hash() -> Column:
    return xxhash64("customer_id")


def _count_daily_purchases(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Count catalogue purchases per customer and day, limiting skew from shared accounts in windows and joins."""
    return (
        filter_catalogue_purchases(purchases, articles)
        .groupBy("customer_id", "t_dat")
        .count()
    )


def _with_pivot_at(days: DataFrame, cutoff: dt.date, position: Column) -> DataFrame:
    """Add ``pivot_date``: the date at 1-based ``position`` among a customer's ``n_rows`` pre-cutoff purchases."""
    running_window = Window.partitionBy("customer_id").orderBy("t_dat")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_eligible = F.sum(when(col("t_dat") < cutoff, col("count")))
    counts = days.withColumns(
        {
            "so_far": n_eligible.over(running_window),
            "n_rows": n_eligible.over(full_window),
        }
    )
    return counts.withColumn(
        "pivot_date",
        F.min(when(col("so_far") >= position, col("t_dat"))).over(full_window),
    )


def _build_pivot_summary(days: DataFrame, periods: Periods) -> DataFrame:
    customers = days.filter(isnotnull("pivot_date")).groupBy(
        "customer_id", "pivot_date"
    )
    follow_up_count = when(periods.is_follow_up, col("count")).otherwise(0)
    return materialize(
        customers.agg(
            F.sum(follow_up_count).alias("n_positive"), F.sum("count").alias("n_bought")
        )
    )
