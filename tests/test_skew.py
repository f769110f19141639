import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tillroll.operators import skew

N_ROWS = 240_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are duplicates with key 0 and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 1000 != 1, col("id") % 5000)
    return spark.range(0, N_ROWS, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(4000).selectExpr("id AS key", "repeat('x', 100) AS text")


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, as_if_large, how):
    salted = skew.join_dimension(facts, dimension, "key", how)
    plain = facts.join(dimension, "key", how)
    assert salted.columns == plain.columns
    assert set(salted.groupBy(plain.columns).count().collect()) == set(
        plain.groupBy(plain.columns).count().collect()
    )


def test_hot_key_is_spread_across_partitions(facts, dimension, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "24")
    assert largest_partition_share(facts.join(dimension, "key")) > 1 / 3
    assert largest_partition_share(skew.join_dimension(facts, dimension, "key")) < 0.12
    assert largest_partition_share(skew.cluster_by(facts, "key")) < 0.12


def test_cluster_by_splits_only_hot_keys(facts, as_if_large):
    key_partitions = (
        skew.cluster_by(facts, "key")
        .withColumn("task", spark_partition_id())
        .distinct()
    )
    assert [
        row.key
        for row in key_partitions.groupBy("key").count().filter("count > 1").collect()
    ] == [0]


def test_broadcast_depends_on_measured_size(dimension, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    assert skew.fits_broadcast(dimension)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 400_000)
    assert not skew.fits_broadcast(dimension)
    assert skew.fits_broadcast(dimension.select("key"))


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_EXPANSION", 100)
    repeat_counts = spark.createDataFrame(
        [("none", 0), ("one", 1), ("many", 10_001)], "name string, times int"
    )
    repeated = skew.repeat_rows(repeat_counts, "times", "copy")
    expected = [("many", copy_number) for copy_number in range(1, 10_002)] + [
        ("one", 1)
    ]
    assert sorted(map(tuple, repeated.select("name", "copy").collect())) == expected
    assert largest_partition_share(repeated) < 0.4
