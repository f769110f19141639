import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tillroll.operators import sampling
from tillroll.plans import extracts
from tillroll.sources.readers import read_purchases


def to_multiset(df):
    """Collect the rows into a multiset in which NaN equals NaN and zero equals negative zero."""
    return Counter(repr(row).replace("-0.0,", "0.0,") for row in df.collect())


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 0), (500, 0), (501, 1), (1500, 2), (2500, 2), (40_000, 40)]
)
def test_sample_size_is_rounded_half_to_even(spark, n_rows, size):
    assert sampling.sample_rows(spark.range(n_rows)).distinct().count() == size


def test_sample_is_deterministic_for_a_given_seed(spark, odd_dir):
    purchases = read_purchases(spark, odd_dir)
    sample = to_multiset(sampling.sample_rows(purchases, 0.3, seed=1))
    assert sample.total() == round(0.3 * purchases.count())
    assert sample <= to_multiset(purchases)
    assert sample == to_multiset(
        sampling.sample_rows(
            purchases.orderBy(desc("price")).repartition(3), 0.3, seed=1
        )
    )
    assert sample != to_multiset(sampling.sample_rows(purchases, 0.3, seed=2))
    assert to_multiset(sampling.sample_rows(purchases, 1)) == to_multiset(purchases)


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    value_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 12 ELSE id END"
    df = spark.range(300_000).selectExpr("id % 3 AS kind", f"{value_expr} AS value")
    sample = sampling.sample_rows(df, 0.1)
    assert dict(sample.groupBy("kind").count().collect()) == pytest.approx(
        dict.fromkeys(range(3), 10_000), rel=0.04
    )
    # Of 25,000 rows with four copies each, the number sampled exactly twice should match the binomial expectation.
    n_sampled_twice = (
        sample.filter("kind = 1").groupBy("value").count().filter("count = 2").count()
    )
    assert n_sampled_twice == pytest.approx(25_000 * 6 * 0.1**2 * 0.9**2, rel=0.12)


def test_sample_purchases_returns_one_in_a_thousand_rows(spark, sample_dir):
    purchases = to_multiset(read_purchases(spark, sample_dir))
    sample = to_multiset(extracts.sample_purchases(spark, sample_dir))
    assert sample <= purchases and sample.total() == round(purchases.total() / 1000)


def test_customer_sample_preserves_full_purchase_history(spark, odd_dir):
    purchases = read_purchases(spark, odd_dir)
    sample = extracts.sample_customer_histories(spark, odd_dir)
    (customer_id,) = {row.customer_id for row in sample.collect()}
    assert to_multiset(sample) == to_multiset(
        purchases.filter(col("customer_id") == customer_id)
    )
    resampled = sampling.sample_groups(
        purchases.distinct().repartition(3), "customer_id"
    )
    assert {row.customer_id for row in resampled.collect()} == {customer_id}


@pytest.mark.parametrize("n_rows", [0, 1, 15, 16, 20_001])
def test_validation_split_is_20_percent_rounded_up(spark, monkeypatch, n_rows):
    monkeypatch.setattr(sampling, "_SEARCH_BINS", 16)
    split_counts = Counter(
        row.split for row in sampling.with_split(spark.range(n_rows), ["id"]).collect()
    )
    assert (
        split_counts["validation"] == math.ceil(n_rows / 5)
        and split_counts.total() == n_rows
    )


def test_customer_split_is_independent_of_row_order_and_purchase_count(spark, odd_dir):
    split_by_id = {
        row.customer_id: row.split
        for row in extracts.split_by_customer(spark, odd_dir).collect()
    }
    customer_ids = (
        read_purchases(spark, odd_dir).select("customer_id").distinct().repartition(3)
    )
    assert split_by_id == dict(
        sampling.with_split(customer_ids, ["customer_id"]).collect()
    )


def test_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(spark.range(10), 20)
