"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tillroll.cli import JOBS
from tillroll.features import examples


@pytest.fixture
def plan_of(spark, sample_dir, as_if_large, capsys):
    def explain(job):
        JOBS[job](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "age_group_best_sellers",
        "encode_delivered_articles",
        "history_profiles",
        "point_in_time_features",
        "price_density",
    ],
)
def test_no_nested_loop_joins_or_python_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan_of(job)
    )


@pytest.mark.parametrize(
    ("job", "columns", "n_shuffles"),
    [
        ("daily_purchase_counts", "t_dat:date", 1),
        ("monthly_price_stats", "t_dat:date,price:double", 1),
        ("article_price_trends", "t_dat:date,article_id:bigint,price:double", 1),
        ("article_price_points", "article_id:bigint,price:double", 2),
        ("discount_ladder", "article_id:bigint,price:double", 2),
    ],
)
def test_single_column_pruned_scan_and_expected_shuffle_count(
    plan_of, job, columns, n_shuffles
):
    plan = plan_of(job)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles


def test_article_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(article_id" in plan_of("best_seller_price_history")


@pytest.mark.parametrize(
    "job", ["top_customers", "positive_examples", "dropped_purchase_audit"]
)
def test_no_forced_broadcast_of_unbounded_tables(plan_of, job):
    assert "Broadcast" not in plan_of(job)


@pytest.fixture
def plans_run_by(spark, sample_dir, as_if_large, configure):
    """Return a helper that runs a job and returns the physical plan of every query it executes.

    AQE is disabled so that each scan and shuffle is listed only once.
    """
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def capture_plans(job):
        spark.sparkContext.setJobDescription(job)
        JOBS[job](spark, sample_dir).collect()
        spark.sparkContext.setJobDescription(None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        queries = [executions.apply(index) for index in range(executions.size())]
        return [
            query.physicalPlanDescription()
            for query in queries
            if query.description() == job
        ]

    return capture_plans


def shuffled_columns(plans):
    return [
        set(re.findall(r"(\w+)#", exchange))
        for exchange in re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    ]


def test_purchase_report_scans_three_times_and_reads_each_column_once(plans_run_by):
    scans = re.findall(
        r"purchases\.parquet\]\n(?:.+\n)*?ReadSchema: (.*)",
        "\n".join(plans_run_by("purchase_report")),
    )
    assert len(scans) == 3 and "".join(scans).count(":") == 5


def test_sample_counts_duplicates_by_hash_only(plans_run_by):
    count_plan, *other_plans = [
        plan for plan in plans_run_by("sample_purchases") if "_copies" in plan
    ]
    assert shuffled_columns([count_plan]) == [{"_hash_1", "_hash_2", "count"}]
    (scan_plan,) = [plan for plan in other_plans if "purchases.parquet" in plan]
    assert re.search(
        r"Filter \(\d+\)\n.*ColumnarToRow \(\d+\)\n.*Scan parquet", scan_plan
    )


def test_product_names_are_never_shuffled(plans_run_by):
    assert not any(
        "prod_name" in columns
        for columns in shuffled_columns(plans_run_by("age_group_best_sellers"))
    )
