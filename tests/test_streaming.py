"""Tests that streaming jobs match the batch result regardless of row order, micro-batch boundaries and restarts."""

import os
import random
import re
import time

import pytest

from tests import shops
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_at
from tests.shuffles import measure_shuffle_bytes
from tillroll.cli import JOBS
from tillroll.sources.tables import Table
from tillroll.streaming import features, results_sql
from tillroll.streaming.features import (
    stream_customer_profiles,
    stream_follow_up_labels,
)
from tillroll.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        ("stream_purchase_files", "purchase_csv", "accepted"),
        ("stream_daily_counts", "purchases", "daily_counts"),
        ("stream_best_sellers", "purchases", "best_sellers"),
        ("stream_age_group_mix", "purchases", "age_group_mix"),
        ("stream_customer_profiles", "purchases", "customer_profiles"),
        ("stream_follow_up_labels", "purchases", "units"),
        ("stream_follow_up_labels", "purchases", "labels"),
    ],
)
def test_out_of_order_batches_with_replay_match_sql(
    spark, odd_dir, tmp_path, job, source, table
):
    shop = shops.make_edge_case_shop()
    data_dir = tmp_path / "in"
    for name in ("customers", "articles"):
        shops.write_table(data_dir / f"{name}.parquet", name, shop[name])
    rows = random.Random(3).sample(shop[source], len(shop[source]))

    def write_and_run(batch_index):
        shops.write_table(
            data_dir / f"{source}.parquet" / f"{batch_index}.parquet",
            source,
            rows[batch_index::3],
        )
        return JOBS[job](
            spark, str(data_dir), str(tmp_path / "out"), ONE_FILE_PER_BATCH
        )

    write_and_run(0)
    with stopped_at(table, after_writing=True):
        write_and_run(1)
    assert_matches_sql(write_and_run(2), getattr(results_sql, job.upper()), odd_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes (customer, date, article) purchases to a new source file and runs a job."""
    shops.write_table(
        tmp_path / "articles.parquet",
        "articles",
        [shops.make_article(1), shops.make_article(2)],
    )

    def write_and_run(job, *sales):
        source_dir = tmp_path / "purchases.parquet"
        rows = [
            (shops.parse_date(sold_on), customer_id, article_id, 0.5, 1)
            for customer_id, sold_on, article_id in sales
        ]
        file_index = len(list(source_dir.glob("*")))
        shops.write_table(source_dir / f"{file_index}.parquet", "purchases", rows)
        # Backdate each file a month before the previous one, as can happen when a copy preserves timestamps.
        mtime = time.time() - file_index * 30 * 86_400
        os.utime(source_dir / f"{file_index}.parquet", (mtime, mtime))
        return sorted(
            map(tuple, job(spark, str(tmp_path), str(tmp_path / "out")).collect())
        )

    return write_and_run


def test_late_row_creates_pivot_for_already_ingested_purchases(feed):
    assert (
        feed(
            stream_follow_up_labels,
            ("a", "2020-01-07", 2),
            ("a", "2020-01-07", 2),
            ("a", "2020-01-14", 1),
        )
        == []
    )
    assert feed(stream_follow_up_labels, ("a", "2020-01-06", 404)) == []
    assert (
        feed(stream_follow_up_labels, ("a", "0001-01-01", 1), ("a", "9999-12-31", 1))
        == []
    )
    assert feed(stream_follow_up_labels, ("a", "2020-01-01", 1)) == [
        ("a", shops.parse_date("2020-01-01"), 2, 2)
    ]


def test_label_deltas_have_bounded_shuffle_size(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "32")
    # Each customer buys five articles every fourth day, with dates on both sides of the Unix epoch.
    date_expr = "date_from_unix_date(id DIV 5 % 40 * 4 - id DIV 200) AS t_dat"
    customer_id_expr = "sha2(string(id DIV 200), 256) AS customer_id"
    units = spark.range(20_000).selectExpr(
        customer_id_expr, date_expr, "id % 7 AS article_id", "1L AS n_units"
    )
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            features._compute_label_deltas(units, units.limit(0)).collect()
        ),
    )
    pivots = units.selectExpr("customer_id", "t_dat AS pivot_date").distinct()
    follow_ups = units.join(pivots, "customer_id").filter(
        "datediff(t_dat, pivot_date) BETWEEN 1 AND 6"
    )
    assert sorted(actual) == sorted(
        follow_ups.groupBy("customer_id", "pivot_date", "article_id").count().collect()
    )
    assert 0 < shuffle_bytes < 50 * 20_000


def test_only_customers_with_new_purchases_are_upserted(spark, tmp_path, feed):
    feed(stream_customer_profiles, ("a", "2020-01-10", 1), ("b", "2020-01-10", 1))
    profiles = feed(
        stream_customer_profiles, ("a", "2020-01-03", 1), ("a", "2020-01-04", 1)
    )
    assert profiles[0] == ("a", shops.parse_date("2020-01-10"), 3, 0.5, 2, 0.5)
    upserted = Table(spark, f"{tmp_path}/out/customer_profiles").appended_after(0)
    assert [row.customer_id for row in upserted.collect()] == ["a"]


@pytest.fixture
def partitions_read(monkeypatch):
    """Record which partitions of earlier table versions the micro-batches read."""
    partitions, original_read = set(), Table.read

    def read_and_record(table, before=None, near=None):
        df = original_read(table, before, near)
        if before is not None:
            partitions.update(
                re.search(r"/(\w+=[^/]+)/", path)[1] for path in df.inputFiles()
            )
        return df

    monkeypatch.setattr(Table, "read", read_and_record)
    return partitions


def test_late_row_reads_only_affected_partitions(feed, partitions_read):
    history = [
        (f"c{n}", f"2020-{month:02d}-12", 1)
        for n in range(40)
        for month in range(1, 13)
    ]
    feed(stream_follow_up_labels, *history)
    feed(stream_customer_profiles)
    labels = feed(
        stream_follow_up_labels, ("c1", "2020-02-10", 2), ("c1", "2020-12-15", 2)
    )
    assert labels == [
        ("c1", shops.parse_date("2020-02-10"), 1, 1),
        ("c1", shops.parse_date("2020-12-12"), 2, 1),
    ]
    assert partitions_read == {"month=2020-02", "month=2020-12"}
    partitions_read.clear()
    assert feed(stream_customer_profiles)[1][:3] == (
        "c1",
        shops.parse_date("2020-12-15"),
        14,
    )
    assert len(partitions_read) == 1


def test_deduplication_reads_only_matching_export_week_partitions(
    spark, tmp_path, partitions_read
):
    record = f"2020-10-01,{shops.customer_id(1)},1,0.5,1"
    files = [
        shops.make_export_rows(f"file {week}", [record], days_late=7 * week)
        for week in range(6)
    ]
    for batch_index, rows in enumerate([sum(files, []), files[0] + files[5]]):
        shops.write_table(
            tmp_path / "purchase_csv.parquet" / f"{batch_index}.parquet",
            "purchase_csv",
            rows,
        )
        file_stats = JOBS["stream_purchase_files"](
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
    assert [row.n_accepted for row in file_stats] == [1] * 6 and len(
        partitions_read
    ) == 2
