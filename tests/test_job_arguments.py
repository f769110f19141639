"""Tests for jobs run with a custom cutoff, pivot dates, article IDs or list prices."""

import datetime as dt

import pytest

from tests import shops
from tests.comparison import assert_matches_sql
from tests.test_results_against_sql import SQL_BY_JOB
from tillroll.cli import JOBS
from tillroll.features.pivots import CUTOFF
from tillroll.plans import features, prices, prices_sql
from tillroll.session import create_small_df
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Table

DATE_SHIFT = dt.timedelta(days=1500)


def make_sales(*rows):
    return [
        (shops.parse_date(f"2024-03-{day:02d}"), "c", article_id, cents / 59000, 1)
        for day, article_id, cents in rows
    ]


@pytest.fixture(scope="module")
def later_dir(tmp_path_factory):
    shop = shops.make_edge_case_shop()
    shop["purchases"] = [(row[0] + DATE_SHIFT, *row[1:]) for row in shop["purchases"]]
    shop["list_prices"] = [
        (row[0], [1999, 1000, 3][row[0] % 3])
        for row in [*shop["articles"][::2], (404,), (405,)]
    ]
    return shops.write(tmp_path_factory.mktemp("later"), shop)


@pytest.mark.parametrize(
    "job", ["recent_profiles", "point_in_time_features", "dropped_purchase_audit"]
)
def test_custom_cutoff_matches_sql_on_shifted_dates(spark, later_dir, job):
    cutoff = CUTOFF + DATE_SHIFT
    result = JOBS[job](spark, later_dir, cutoff=cutoff)
    assert not result.isEmpty()
    assert_matches_sql(
        result, SQL_BY_JOB[job].replace(str(CUTOFF), str(cutoff)), later_dir
    )


def test_reads_pivot_dates_from_csv(spark, tmp_path):
    shop = {
        "articles": [shops.make_article(n) for n in (1, 2, 3)],
        "purchases": make_sales((1, 1, 5), (9, 1, 5), (12, 2, 5)),
    }
    data_dir = shops.write(tmp_path, shop)
    pivots_path = tmp_path / "days.csv"
    pivots_path.write_text("customer_id,pivot_date\nc,2024-03-10\nnobody,2024-03-10\n")
    pivot_date = shops.parse_date("2024-03-10")
    assert features.positive_examples(
        spark, data_dir, pivots=str(pivots_path)
    ).collect() == [("c", pivot_date, 2, 2, 1)]
    assert features.negative_examples(
        spark, data_dir, pivots=str(pivots_path)
    ).collect() == [("c", 1, pivot_date, 1, 3, 0)]
    profiles = features.history_profiles(
        spark, data_dir, pivots=str(pivots_path)
    ).collect()
    assert len(profiles) == 8 and {row[3:6] for row in profiles} == {
        (pivot_date, 1.0, 2)
    }


def test_price_jobs_filter_by_article_ids(spark, tmp_path):
    data_dir = shops.write(
        tmp_path,
        {
            "purchases": make_sales(
                *[(day, n, 100) for n in range(9) for day in (1, 2, 3)]
            )
        },
    )
    history = prices.best_seller_price_history(
        spark, data_dir, article_ids=[8, 6]
    ).collect()
    assert sorted(row[:2] for row in history) == [(1, 8)] * 3 + [(2, 6)] * 3
    assert {
        row.article_id
        for row in prices.price_trend_bands(spark, data_dir, article_ids=[7]).collect()
    } == {7}


def test_list_price_jobs_match_hand_computed_results(spark, tmp_path):
    data_dir = shops.write(
        tmp_path,
        {
            "purchases": make_sales(
                (1, 1, 2100), (2, 1, 1999), (3, 1, 1000), (4, 1, 999)
            )
        },
    )
    list_prices = create_small_df(spark, [(1, 1999), (2, 500)], SCHEMAS["list_prices"])
    sold, unsold = sorted(
        prices.list_price_report(
            spark, data_dir, f"{tmp_path}/out", list_prices
        ).collect()
    )
    assert (
        sold[:8] == (1, 1999, 4, 1, 1, 1, 1, pytest.approx(100 * 1898 / 7996))
        and sold.slope < 0
    )
    assert unsold == (2, 500, 0, 0, 0, 0, 0, None, None)
    ladders = Table(spark, f"{tmp_path}/out/list_price_report/ladders").read().collect()
    assert len(ladders) == 38 and [row for row in ladders if row.n_purchases] == [
        (1, 50, 1999, 1000, 1)
    ]
    assert sorted(
        prices.discount_ladder(spark, data_dir, list_prices).collect()
    ) == sorted(ladders)
    bands = prices.discount_band_sales(spark, data_dir, list_prices).collect()
    assert sorted((row.discount_pct, row.n_purchases) for row in bands) == [
        (0, 2),
        (50, 2),
    ]


def test_list_price_report_matches_sql(spark, later_dir):
    assert_matches_sql(
        prices.list_price_report(spark, later_dir),
        prices_sql.LIST_PRICE_REPORT,
        later_dir,
    )
