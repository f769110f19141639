"""Check that jobs using ranking, salting or sampling return the same results when Spark recomputes them."""

import pytest

from tillroll.cli import JOBS
from tillroll.operators import skew


def simulate_executor_loss(spark):
    """Unregister shuffle outputs as if all executors were lost, leaving only the sources and shared storage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job", ["top_customers", "sample_customer_histories", "negative_examples"]
)
def test_recomputed_result_is_unchanged(
    spark, sample_dir, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    result = JOBS[job](spark, sample_dir)
    rows_before = sorted(map(repr, result.collect()))
    simulate_executor_loss(spark)
    assert rows_before and sorted(map(repr, result.collect())) == rows_before
