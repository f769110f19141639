"""Tests that compare each deterministic job with its reference query in DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF
from tillroll.cli import JOBS
from tillroll.operators import skew
from tillroll.plans import (
    customers_sql,
    extracts_sql,
    features_sql,
    ingest_sql,
    prices_sql,
    quality_sql,
    reports_sql,
    sales_sql,
    serving_sql,
    training_sql,
)
from tillroll.streaming import results_sql

SQL_MODULES = [
    customers_sql,
    extracts_sql,
    features_sql,
    ingest_sql,
    prices_sql,
    quality_sql,
    reports_sql,
    results_sql,
    sales_sql,
    serving_sql,
    training_sql,
]
SQL_BY_JOB = {
    job: vars(module)[job.upper()]
    for job in JOBS
    for module in SQL_MODULES
    if job.upper() in vars(module)
}
# This job needs list prices, which the sample tables lack. It is covered in test_job_arguments.py.
del SQL_BY_JOB["list_price_report"]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Submit the selected jobs' SQL comparisons on one dataset and yield their futures, keyed by job.

    They run concurrently because a single job leaves cores idle. On the edge-case dataset, every join is
    a shuffle join and every hot key is salted.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(job):
        assert_matches_sql(JOBS[job](session, data_dir), SQL_BY_JOB[job], data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_dir":
            patch.setattr(skew, "PROBE_FRACTION", 1.0)
            for key, value in LARGE_DATA_CONF.items():
                session.conf.set(key, value)
        yield {
            case["job"]: pool.submit(compare, case["job"])
            for case in cases
            if case["comparisons"] == request.param
        }


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_result_matches_sql(comparisons, job):
    comparisons[job].result()
