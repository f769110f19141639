"""Test analytics operator edge cases and options not covered by the SQL comparison tests."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import run_sql
from tests.shops import parse_date
from tillroll.operators import buyers, distributions, sales, sketches, trends
from tillroll.plans.prices import approx_price_quartiles
from tillroll.plans.sales import approx_best_sellers, approx_distinct_counts
from tillroll.session import create_small_df
from tillroll.sources.schemas import PURCHASES

PERIOD_SQL = "coalesce(strftime(month, '%Y-%m'), 'all') AS period"
PURCHASES_WITH_MONTH_SQL = (
    "(SELECT *, date_trunc('month', t_dat) AS month FROM purchases)"
)


def make_value_counts(spark, values, group_by=()):
    return distributions.count_values(
        create_small_df(spark, [("a", v) for v in values], "g string, x double"),
        "x",
        group_by,
    )


@settings(max_examples=8, database=None, deadline=None)
@given(st.lists(st.integers(-20, 20).map(lambda n: n / 7), min_size=2, max_size=60))
def test_describe_matches_numpy(spark, values):
    row = distributions.describe(
        make_value_counts(spark, [*values, math.nan, None], ["g"]), ["g"]
    ).first()
    expected = [
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, np.arange(5) / 4),
    ]
    assert list(row[1:]) == pytest.approx(expected, abs=1e-12)


def test_box_stats_match_hand_computed_values(spark):
    prices = [0.01, 0.02, 0.03, 0.06, 0.02, 0.02, 0.02, 0.05, 0.04, 0.50, 0.01]
    stats = distributions.box_stats(make_value_counts(spark, prices)).first()
    assert list(stats) == pytest.approx([11, 0.02, 0.02, 0.045, 0.01, 0.06, 0, 1])


def test_constant_column_has_one_bin_zero_stddev_and_no_density(spark):
    value_counts = make_value_counts(spark, [0.1] * 3, ["g"])
    assert [
        tuple(row) for row in distributions.histogram(value_counts, 50).collect()
    ] == [(0, 0.1, 0.1, 3, 100.0)]
    assert distributions.describe(value_counts, ["g"]).first().std_value == 0
    assert distributions.density(value_counts).isEmpty()


def test_bin_edge_values_fall_in_upper_bin_despite_rounding_error(spark):
    bins = distributions.histogram(
        make_value_counts(spark, [n / 10 for n in range(11)]), 10
    )
    assert [row.n for row in sorted(bins.collect())] == [1] * 9 + [2]


def test_density_is_exactly_zero_between_data_and_distant_outlier(spark):
    values = np.array([0.0] * 30_000 + [1.0] * 30_000 + [900.0])
    curve = sorted(
        distributions.density(make_value_counts(spark, values.tolist())).collect()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = [
        np.exp(-0.5 * ((row.grid_value - values) / bandwidth) ** 2).mean()
        for row in curve
    ]
    expected = np.array(kernel_means) / (bandwidth * math.sqrt(2 * math.pi))
    assert [row.density for row in curve] == pytest.approx(
        expected, rel=1e-9, abs=1e-12
    )
    assert len(curve) == 200 and curve[100].density == 0


def test_top_buyers_breaks_ties_by_customer_id(spark, as_if_large):
    counts = create_small_df(
        spark,
        zip("edcba", [5, 2, 2, 2, 1], strict=True),
        "customer_id string, n_purchases bigint",
    )
    assert sorted(map(tuple, buyers.top_buyers(counts, 3).collect())) == [
        (1, "e", 5),
        (2, "b", 2),
        (3, "c", 2),
    ]


def test_concentration_counts_only_tied_buyers_needed_to_reach_share(spark):
    counts = create_small_df(spark, [(4,), *[(1,)] * 6], "n_purchases bigint")
    assert tuple(buyers.purchase_concentration(counts).first()) == (10, 7, 5, 8, 71.43)
    assert buyers.purchase_concentration(counts, share_pct=40).first().n_top_buyers == 1


def test_age_group_mix_supports_weight_and_include_lowest(spark):
    purchases = create_small_df(
        spark, [("a", 3), ("b", 9)], "customer_id string, quantity int"
    )
    customers = create_small_df(
        spark, [("a", 16.0), ("b", 25.0)], "customer_id string, age double"
    )
    mix = sales.age_group_mix(
        purchases, customers, weight="quantity", include_lowest=True
    ).collect()
    assert len(mix) == 7 and {row.value: row.pct for row in mix if row.units} == {
        "16-20": 25,
        "20-30": 75,
    }


def test_trends_handle_constant_price_and_single_day_articles(spark):
    article_dates = [
        (1, "2020-01-01"),
        (1, "2020-03-01"),
        (1, "2020-04-04"),
        (2, "2020-01-01"),
        (2, "2020-01-01"),
    ]
    purchases = create_small_df(
        spark,
        [
            (parse_date(date), "c", article_id, 0.1, 1)
            for article_id, date in article_dates
        ],
        PURCHASES,
    )
    assert dict(
        trends.price_trends(purchases).select("article_id", "slope").collect()
    ) == {1: 0.0, 2: None}
    bands = trends.trend_bands(purchases, [1, 2]).collect()
    assert len(bands) == 100 and all(
        row.band_low == row.band_high == pytest.approx(59) for row in bands
    )


@pytest.mark.parametrize("tables", ["odd_dir", "larger_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = "count(*) AS n, count(DISTINCT customer_id) AS customers, count(DISTINCT article_id) AS articles"
    exact_counts = run_sql(
        f"SELECT {PERIOD_SQL}, {counts_sql} FROM {PURCHASES_WITH_MONTH_SQL} GROUP BY ROLLUP (month)",
        data_dir,
    ).to_pylist()
    estimates = {
        row.period: row for row in approx_distinct_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["period"]]
        assert estimate.n_purchases == expected["n"]
        assert estimate[2:] == pytest.approx(
            (expected["customers"], expected["articles"]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["odd_dir", "larger_dir"])
def test_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT {PERIOD_SQL}, list(price ORDER BY price) AS prices
              FROM {PURCHASES_WITH_MONTH_SQL} WHERE isfinite(price) GROUP BY ROLLUP (month)"""
    prices_by_period = {
        row["period"]: row["prices"] for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = approx_price_quartiles(spark, data_dir).collect()
    assert {row.period: row.n_prices for row in estimates} == {
        key: len(prices) for key, prices in prices_by_period.items()
    }
    for period, n, *quartiles in estimates:
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                bisect_left(prices_by_period[period], value)
                <= (fraction + 0.005) * n + 1
            )
            assert (
                bisect_right(prices_by_period[period], value)
                >= (fraction - 0.005) * n - 1
            )


def test_frequent_articles_when_cardinality_exceeds_sketch_capacity(spark):
    # Articles -1, -2 and -3 account for 30%, exactly 0.1% and 0.049% of the rows; all others appear once.
    article_id_sql = "CASE WHEN id % 10 > 6 THEN -1 WHEN id % 1000 = 0 THEN -2 WHEN id % 2040 = 1 THEN -3 ELSE id END"
    purchases = spark.range(0, 1_000_000, numPartitions=7).selectExpr(
        f"{article_id_sql} AS article_id"
    )
    actual = sketches.frequent_articles(purchases).collect()
    assert {row.article_id: row.approx_units for row in actual} == pytest.approx(
        {-1: 300_000, -2: 1000}, abs=500
    )
    assert {row.n_purchases for row in actual} == {1_000_000}


@pytest.mark.parametrize(
    "job", [approx_distinct_counts, approx_price_quartiles, approx_best_sellers]
)
def test_approximate_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
