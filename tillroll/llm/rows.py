"""Helpers for materializing intermediate DataFrames and joining keep/drop decisions back to the documents."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from tillroll.operators.skew import join_dimension
from tillroll.session import job_dir, materialize
from tillroll.sources.files import total_bytes

ROW_KEY = ["id_or_zero", "row_hash"]
_BYTES_PER_READ = 4 * 1024 * 1024


def row_hash() -> Column:
    """Return a hash that distinguishes rows with a duplicate or null ``doc_id``, unless their texts also match."""
    return xxhash64(isnull("doc_id"), "doc_id", "text").alias("row_hash")


def id_or_zero() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id_or_zero")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(id_or_zero(), row_hash(), struct("*").alias("row"))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``decisions`` (``doc_id``, ``row_hash``, ``kept``), one per row key.

    Only dropped or duplicated keys are joined, which avoids shuffling the texts as long as those keys can be broadcast.
    """
    key_stats = decisions.groupBy(id_or_zero(), "row_hash").agg(
        count("*").alias("n"), F.max("kept").alias("kept")
    )
    flagged_keys = write_and_reload(key_stats.filter("n > 1 OR NOT kept"))
    keyed_docs = with_row_key(docs)
    unique_docs = join_dimension(
        keyed_docs, flagged_keys.select(ROW_KEY), ROW_KEY, "left_anti"
    )
    duplicate_docs = join_dimension(
        keyed_docs, flagged_keys.filter("kept").select(ROW_KEY), ROW_KEY, "left_semi"
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(ROW_KEY)).select(
        "row.*"
    )


def write_and_reload(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that the planner knows its size and can prune columns."""
    path = job_dir(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_and_clean(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files to free disk space."""
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Apply ``checkpoint_and_clean`` to one step of an iterative algorithm and drop the planner's size estimate.

    Estimates would otherwise compound across iterations while the data shrinks. The result is coalesced according
    to its actual size in bytes.
    """
    spark = df.sparkSession
    checkpointed = checkpoint_and_clean(df)._jdf
    n_bytes = total_bytes(
        spark, checkpointed.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    without_stats = DataFrame(
        spark._jsparkSession.createDataFrame(checkpointed.rdd(), checkpointed.schema()),
        spark,
    )
    return without_stats.coalesce(
        max(math.ceil(n_bytes / _BYTES_PER_READ), spark.sparkContext.defaultParallelism)
    )


@contextmanager
def scratch(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint of ``df`` from ``checkpoint_and_clean``, and delete it on exit."""
    checkpointed = checkpoint_and_clean(df)
    try:
        yield checkpointed
    finally:
        cleaner = df.sparkSession.sparkContext._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().doCleanCheckpoint(
                checkpointed._jdf.queryExecution().logical().rdd().id()
            )
