"""Point-in-time customer profiles, aggregated only from purchases on or before each customer's pivot date.

Shares are computed from purchases joined to the encoded columns from ``code_articles``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    unix_date,
    zeroifnull,
)

from tillroll.features.layout import TOTAL_COLUMNS, FeatureLayout
from tillroll.features.pivots import (
    CUTOFF,
    PURCHASE_FEATURES,
    SHORT_KEY,
    WEEKLY,
    Periods,
    with_article_columns,
    with_surrogate_keys,
)
from tillroll.features.vocabulary import Vocabulary, flatten_vocabulary
from tillroll.functions import constant_array
from tillroll.functions.categories import one_hot
from tillroll.functions.numbers import finite_or_null, ratio_or_zero
from tillroll.operators.shares import unpivot_attributes
from tillroll.operators.skew import cluster_by, fits_broadcast

SUM_COLUMNS = ("units", "n_prices", "price_sum")


def build_profiles(
    purchases: DataFrame, layout: FeatureLayout, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute each customer's ``num_purchase``, ``avg_price`` and ``shares`` (fraction of rows per feature value).

    One conditional count per value is several times faster than exploding each purchase into its values.
    """
    share_exprs = [
        f"count(if({feature} = {code}, 1, null)) / count(*)"
        for feature, code in layout.share_codes
    ]
    return purchases.groupBy(*by).agg(
        count("*").alias("num_purchase"),
        zeroifnull(avg(finite_or_null("price"))).alias("avg_price"),
        expr(f"array({', '.join(share_exprs)})").cast("array<double>").alias("shares"),
    )


def build_long_profiles(
    purchases_with_pivot: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build profiles in long format, with one row per customer and feature value in their purchases.

    Features in ``vocabulary`` are counted by code. The rest have unbounded cardinality, so they are unpivoted
    and grouped.
    """
    group_keys = ["customer_id", "pivot_date"]
    features, values = (
        constant_array([entry[index] for entry in flatten_vocabulary(vocabulary)])
        for index in (0, 1)
    )
    profiles = build_profiles(
        purchases_with_pivot, FeatureLayout(vocabulary, vocabulary), by=group_keys
    )
    shares = profiles.select(
        "*", posexplode_outer("shares").alias("entry", "share")
    ).filter("share > 0")
    vocabulary_shares = shares.withColumns(
        {"feature": features[col("entry")], "value": values[col("entry")]}
    )

    other_features = [
        feature for feature in PURCHASE_FEATURES if feature not in vocabulary
    ]
    unpivoted = unpivot_attributes(
        purchases_with_pivot, other_features, keep=[*group_keys, "price"]
    ).withColumnRenamed("attribute", "feature")
    units, n_prices, price_sum = (
        F.sum(name).over(Window.partitionBy("customer_id", "feature"))
        for name in SUM_COLUMNS
    )
    metrics = {
        "share": col("units") / units,
        "num_purchase": units,
        "avg_price": ratio_or_zero(price_sum, n_prices),
    }
    other_shares = (
        _aggregate_purchases(unpivoted, [*group_keys, "feature", "value"])
        .withColumns(metrics)
        .filter(isnotnull("value"))
    )

    columns = [
        "customer_id",
        "feature",
        "value",
        "pivot_date",
        "share",
        "num_purchase",
        "avg_price",
    ]
    return vocabulary_shares.select(columns).union(other_shares.select(columns))


def build_vectors_at_pivot(
    purchases_with_pivot: DataFrame,
    imputed_customers: DataFrame,
    layout: FeatureLayout,
    periods: Periods = WEEKLY,
) -> DataFrame:
    """Build ``customer_features`` and the ``TOTAL_COLUMNS`` for every given customer, as of their own pivot date."""
    return _assemble_vectors(
        purchases_with_pivot.filter(periods.in_history),
        purchases_with_pivot.filter(periods.is_recent),
        imputed_customers,
        layout,
    )


def build_vectors_as_of(
    purchases: DataFrame,
    encoded_articles: DataFrame,
    imputed_customers: DataFrame,
    layout: FeatureLayout,
    as_of_date: dt.date | None = None,
    periods: Periods = WEEKLY,
) -> DataFrame:
    """Like ``build_vectors_at_pivot``, but with one shared ``as_of`` date, which defaults to the latest purchase date.

    A small catalogue is joined after the shuffle by customer, so its codes are not shuffled. A large one needs
    its own shuffle, so the purchases use a surrogate customer key in both shuffles.
    """
    as_of = lit(as_of_date or purchases.agg(F.max("t_dat")).first()[0]).cast("date")
    key, can_broadcast = "customer_id", fits_broadcast(encoded_articles)
    if not can_broadcast:
        key = SHORT_KEY
        purchases, imputed_customers = with_surrogate_keys(purchases, imputed_customers)

    def get_purchases(period_filter: Column) -> DataFrame:
        filtered = purchases.withColumn("pivot_date", as_of).filter(period_filter)
        if can_broadcast:
            return with_article_columns(cluster_by(filtered, key), encoded_articles)
        return cluster_by(
            with_article_columns(filtered, encoded_articles), key, probe=filtered
        )

    vectors = _assemble_vectors(
        get_purchases(periods.in_history),
        get_purchases(periods.is_recent),
        imputed_customers,
        layout,
        key,
    )
    return vectors.withColumn("as_of", as_of)


def compute_daily_totals(purchases: DataFrame) -> DataFrame:
    """Compute the unit count and the count and sum of finite prices per customer and day."""
    return _aggregate_purchases(purchases, ["customer_id", "t_dat"])


def compute_rolling_totals(
    purchases: DataFrame, cutoff: dt.date = CUTOFF, periods: Periods = WEEKLY
) -> DataFrame:
    """Compute history, recent and follow-up totals for each customer and purchase date before the cutoff.

    The windows run over one row per customer and day, which limits skew from shared accounts.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    history_window = customer_window.rangeBetween(Window.unboundedPreceding, 0)
    recent_window = customer_window.rangeBetween(1 - periods.recent_days, 0)
    follow_up_window = customer_window.rangeBetween(1, periods.follow_up_days)

    def mean_price(window: WindowSpec) -> Column:
        return ratio_or_zero(
            F.sum("price_sum").over(window), F.sum("n_prices").over(window)
        )

    daily_totals = compute_daily_totals(purchases).withColumn(
        "day_number", unix_date("t_dat")
    )
    return daily_totals.select(
        "customer_id",
        col("t_dat").alias("pivot_date"),
        col("units").alias("n_on_day"),
        F.sum("units").over(history_window).alias("num_purchase"),
        mean_price(history_window).alias("avg_price"),
        F.sum("units").over(recent_window).alias("num_purchase_7d"),
        mean_price(recent_window).alias("avg_price_7d"),
        zeroifnull(F.sum("units").over(follow_up_window)).alias("n_future"),
    ).filter(col("pivot_date") < cutoff)


def _aggregate_purchases(purchases: DataFrame, by: Sequence[str]) -> DataFrame:
    price = finite_or_null("price")
    return (
        purchases.groupBy(*by)
        .agg(count("*"), count(price), F.sum(price))
        .toDF(*by, *SUM_COLUMNS)
    )


def _assemble_vectors(
    history: DataFrame,
    recent: DataFrame,
    imputed_customers: DataFrame,
    layout: FeatureLayout,
    key: str = "customer_id",
) -> DataFrame:
    # Use two aggregations so that each stays below Spark's field limit for whole-stage code generation.
    history_profiles = build_profiles(history, layout, by=[key])
    recent_profiles = build_profiles(recent, layout, by=[key]).toDF(
        key, "num_purchase_7d", "avg_price_7d", "shares_7d"
    )
    profiles = imputed_customers.join(history_profiles, key, "left").join(
        recent_profiles, key, "left"
    )
    zero_shares = array_repeat(lit(0.0), len(layout.share_codes))
    vector = concat(
        coalesce("shares", zero_shares),
        (
            array("num_purchase", "avg_price")
            if layout.with_avg_price
            else array("num_purchase")
        ),
        coalesce("shares_7d", zero_shares),
        array(
            "num_purchase_7d",
            "avg_price_7d",
            "active",
            "age",
            *one_hot("status", layout.statuses),
        ),
    )
    return profiles.fillna(0).select(
        "customer_id", *TOTAL_COLUMNS, vector.alias("customer_features")
    )
