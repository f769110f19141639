"""End-to-end tests for the training and serving jobs, on synthetic data with known customer preferences."""

import datetime as dt
import math

import numpy as np
import pytest

from tests import shops
from tillroll.plans.training_run import RunSettings, TrainingRun
from tillroll.sources.tables import Table


@pytest.fixture(scope="module")
def run(spark, planted_dir, tmp_path_factory):
    """Return the arguments for a training run whose stages and models are shared by this module's tests."""
    return spark, planted_dir, str(tmp_path_factory.mktemp("run"))


def accuracy(rows):
    return np.mean([row.prediction == row.label for row in rows])


def make_shop_with_increments():
    """Build the shop with known preferences, plus incremental CSV exports.

    The exports add 60 more days of purchases, two new customers (one with an outlier age, one with a null age)
    and an article in an unseen index group.
    """
    shop = shops.make_shop_with_preferences()
    shifted_purchases = [
        (row[0] + dt.timedelta(days=60), *row[1:]) for row in shop["purchases"]
    ]
    new_customers = [
        (shops.customer_id(n), None, None, "TRIAL", None, age, None)
        for n, age in ((900, 9000), (901, None))
    ]
    increments = {
        "purchase_csv": [
            *shifted_purchases,
            (shops.LAST_DAY, shops.customer_id(900), 999, 0.02, 2),
        ],
        "customer_csv": new_customers,
        "article_csv": [
            shops.make_article(
                999,
                index_group_name="a new range",
                perceived_colour_value_name="tone 0",
            )
        ],
    }
    return shop | {
        name: shops.make_export_rows(name, list(map(shops.csv_record, rows)))
        for name, rows in increments.items()
    }


def test_reused_output_dir_rejects_modified_source_of_same_size(spark, tmp_path):
    data_dir = shops.write(tmp_path, {"articles": [shops.make_article(1)]})
    output_dir = str(tmp_path / "out")
    TrainingRun(spark, data_dir, output_dir, RunSettings())
    original_size = (tmp_path / "articles.parquet").stat().st_size
    shops.write_table(
        tmp_path / "articles.parquet", "articles", [shops.make_article(2)]
    )
    assert (tmp_path / "articles.parquet").stat().st_size == original_size
    with pytest.raises(ValueError, match="use another folder"):
        TrainingRun(spark, data_dir, output_dir, RunSettings())
