"""Tests that purchase joins give the same result at any catalogue size without needlessly shuffling long IDs."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.shuffles import measure_shuffle_bytes
from tillroll.features import pivots
from tillroll.operators import skew

N_PURCHASES = 40_000


@pytest.fixture
def tables(spark):
    """Return purchases, articles and pivot dates with null, duplicate and unmatched join keys."""
    customer_id_expr = "sha2(string(nullif(id % 1999, 7)), 256) AS customer_id"
    purchases = spark.range(N_PURCHASES, numPartitions=1).selectExpr(
        customer_id_expr, "nullif(id * 7 % 1020, 3) AS article_id"
    )
    attributes = [
        f"concat('kind ', nullif(id % {n_categories}, 1)) AS attribute_{n_categories}"
        for n_categories in (2, 3, 5)
    ]
    articles = spark.range(1010).selectExpr(
        "nullif(id % 1000, 5) AS article_id", *attributes
    )
    return (
        purchases,
        articles,
        spark.range(1900).selectExpr(
            customer_id_expr, "date_from_unix_date(id) AS pivot_date"
        ),
    )


@pytest.fixture
def limit_broadcasts(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "0")
    return lambda n_bytes: monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", n_bytes)


def collect_sorted_rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize(
    "max_bytes", [50_000, 0], ids=["only looks fit", "nothing fits"]
)
def test_join_does_not_shuffle_customer_ids_twice(
    spark, tables, limit_broadcasts, max_bytes
):
    (purchases, articles, pivot_dates), actual = tables, []
    limit_broadcasts(max_bytes)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(pivots.join_articles_and_pivots(*tables))
        ),
    )
    assert actual == collect_sorted_rows(
        purchases.join(pivot_dates, "customer_id").join(articles, "article_id")
    )
    assert 0 < shuffle_bytes < 80 * N_PURCHASES


def test_join_handles_customer_id_hash_collisions(
    tables, limit_broadcasts, monkeypatch
):
    purchases, articles, pivot_dates = tables
    limit_broadcasts(0)
    monkeypatch.setattr(pivots, "_id_hash", lambda: xxhash64("customer_id") % 100)
    expected = purchases.join(pivot_dates, "customer_id").join(articles, "article_id")
    assert collect_sorted_rows(
        pivots.join_articles_and_pivots(*tables)
    ) == collect_sorted_rows(expected)


def test_unknown_articles_are_filtered_without_shuffling_purchases(
    spark, tables, limit_broadcasts
):
    (purchases, articles, _), actual = tables, []
    limit_broadcasts(5000)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(pivots.filter_catalogue_purchases(purchases, articles))
        ),
    )
    assert actual == collect_sorted_rows(
        purchases.join(articles, "article_id", "left_semi")
    )
    assert 0 < shuffle_bytes < 5 * N_PURCHASES
