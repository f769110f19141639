"""Small cases with hand-computed results, to catch bugs shared by a job and its reference SQL."""

import math

import numpy as np
import pytest

from tests import shops
from tests.comparison import assert_same_rows
from tests.shops import make_article, parse_date
from tillroll.cli import JOBS


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda job, **shop: JOBS[job](
        spark, shops.write(tmp_path / job, shop)
    ).collect()


def make_sale(sold_on="2020-09-01", customer="a", article_id=1, price=0.5, channel=1):
    return parse_date(sold_on), customer, article_id, price, channel


def make_customer(customer_id):
    return customer_id, None, 1.0, "MEMBER", None, 30.0, None


def test_monthly_volume_spread_and_outlier_days(result_of):
    # The quartiles are 20, 22 and 24, so the IQR fences are 14 and 30. A value equal to a fence is not an outlier.
    volumes = [1, 14, 20, 21, 22, 23, 24, 25, 31]
    purchases = [
        make_sale(f"2020-03-0{day}")
        for day, volume in enumerate(volumes, 1)
        for _ in range(volume)
    ]
    assert result_of("monthly_volume_spread", purchases=purchases) == [
        (parse_date("2020-03-01"), 9, 20, 22, 24, 14, 25, 2)
    ]
    outliers = [
        (parse_date("2020-03-01"), "slump", 1, 22, 14),
        (parse_date("2020-03-09"), "spike", 31, 22, 30),
    ]
    assert sorted(result_of("unusual_sales_days", purchases=purchases)) == outliers


def test_dropped_purchase_audit(result_of):
    purchases = [make_sale(), make_sale("2020-09-20", article_id=2)]
    purchases += [
        make_sale(article_id=404),
        make_sale("2020-09-15", "b"),
        make_sale(customer="x"),
    ]
    shop = {
        "purchases": purchases,
        "customers": [make_customer("a"), make_customer("b")],
        "articles": [make_article(1), make_article(2)],
    }
    dropped = [
        (reason, 1, 1, 1, 20.0)
        for reason in ("unknown_article", "no_pivot", "unknown_customer")
    ]
    assert_same_rows(
        result_of("dropped_purchase_audit", **shop), [*dropped, ("kept", 2, 1, 2, 40.0)]
    )


def test_column_footprint(result_of):
    purchases = [
        make_sale(customer="f" * 60, channel=None),
        make_sale(customer="éé", price=None, channel=None),
    ]
    sizes = [
        ("t_dat", 8, 8, 0.0),
        ("customer_id", 64, 16, 75.0),
        ("article_id", 16, 8, 50.0),
        ("price", 8, 8, 0.0),
    ]
    assert_same_rows(
        result_of("column_footprint", purchases=purchases),
        [*sizes, ("sales_channel_id", 0, 0, None)],
    )


def test_compact_key_collisions(result_of):
    buyer_id = "1" + "f" * 16
    colliding_id = "2" + "F" * 16
    purchases = [
        make_sale(customer=customer_id)
        for customer_id in (buyer_id, buyer_id, "short", "0" * 16)
    ]
    expected = [
        (buyer_id, -1, "collision", 2, 2),
        (colliding_id, -1, "collision", 2, 0),
    ]
    expected += [("short", None, "unreadable", None, 1)]
    assert (
        sorted(
            result_of(
                "compact_key_collisions",
                purchases=purchases,
                customers=[make_customer(colliding_id)],
            )
        )
        == expected
    )
