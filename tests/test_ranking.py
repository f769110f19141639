from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from tillroll.functions.draws import seeded_uniform
from tillroll.operators import ranking


def test_row_numbers_follow_sort_order_across_range_partitions(spark, as_if_large):
    df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "if(id % 3 < 2, 50, hash(id) % 100) AS x"
    )
    numbered = ranking.with_row_number(df, [desc("x")], "place")
    rows = sorted(numbered.collect())
    assert [row.place for row in rows] == list(range(1, 9001))
    assert [row.x for row in rows] == sorted(
        (row.x for row in df.collect()), reverse=True
    )
    assert (
        numbered.select("x", spark_partition_id()).filter("x = 50").distinct().count()
        > 1
    )


def test_running_totals_match_window_function(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 20) AS owner", "id % 5 AS n"
    )
    owner_window = Window.partitionBy("owner")
    expected = df.select(
        "id", F.sum("n").over(owner_window.orderBy("id")), F.sum("n").over(owner_window)
    )
    result = ranking.with_running_totals(df, ["n"], ["id"], ["owner"]).select(
        "id", "running_n", "total_n"
    )
    assert sorted(result.collect()) == sorted(expected.collect())


def test_random_ranks_match_window_function(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 200)
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id % 40) AS owner")
    random_key = seeded_uniform(1, "test", "id")
    max_group_size = when(col("owner") == 0, 1500).otherwise(80)
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy("owner").orderBy(random_key))
    )
    assert sorted(
        ranking.with_random_rank(
            df, "owner", random_key, max_group_size, "place"
        ).collect()
    ) == sorted(expected.collect())


def test_group_limit_applies_before_the_shuffle(spark, capsys):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id", "id % 2 AS owner")
    ranking.top_per_group(df, ["owner"], [desc("id")], 2).explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
