"""Ranking and running totals that avoid processing an entire table or large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tillroll.functions import ColumnOrName, as_column, constant_array
from tillroll.session import materialize

ROWS_PER_SLICE = 50_000
# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Intended for small ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank)


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark applies a limit of up to 1000 before the shuffle, so each task sends at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort globally and add consecutive 1-based row numbers."""
    return sort_key_to_row_number(materialize(with_sort_key(df, order_by)), output_col)


def with_sort_key(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally and add a monotonically increasing ``sort_key``, with gaps between range partitions."""
    # Break ties by input partition id so that many tied rows can span several range partitions.
    sorted_df = df.withColumn("_input", spark_partition_id()).orderBy(
        *order_by, "_input"
    )
    return sorted_df.select(
        *df.columns, monotonically_increasing_id().alias("sort_key")
    )


def sort_key_to_row_number(materialized_df: DataFrame, output_col: str) -> DataFrame:
    """Replace ``sort_key`` with a 1-based row number, collecting only one count per partition.

    The input must be materialized because Spark resamples the range boundaries on every sort.
    """
    partition_id = shiftright("sort_key", _ROW_BITS).cast("int")
    counts = dict(materialized_df.groupBy(partition_id).count().collect())
    partition_sizes = [counts.get(index, 0) for index in range(max(counts, default=0))]
    partition_offset = constant_array(accumulate(partition_sizes, initial=0), "bigint")[
        partition_id
    ]
    row_number = partition_offset + col("sort_key") % 2**_ROW_BITS + 1
    return materialized_df.select(
        row_number.alias(output_col), *materialized_df.drop("sort_key").columns
    )


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>`` and ``total_<measure>`` within each group of non-null ``by`` values.

    Unlike a plain window, this splits large groups across range partitions. Each partition computes a
    local running sum and adds the subtotals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
    offsets = subtotals.select(
        *range_keys,
        *[
            zeroifnull(F.sum(measure).over(preceding_window)).alias(
                f"running_{measure}"
            )
            for measure in measures
        ],
        *[
            F.sum(measure).over(group_window).alias(f"total_{measure}")
            for measure in measures
        ],
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(local_window)
        for name in measures
    }
    return partitioned.join(offsets, range_keys).withColumns(running).drop("_range")


def with_random_rank(
    df: DataFrame, key: str, draw: Column, size_bound: ColumnOrName, output_col: str
) -> DataFrame:
    """Add a 1-based rank within each key, ordered by ``draw``, a uniform random value between 0 and 1.

    ``size_bound`` is an upper bound on the key's row count. Since draws are uniform, that is enough to split a
    large group into similarly sized buckets without the sampling and extra pass of ``with_running_totals``.
    """
    n_buckets = ceil(as_column(size_bound) / ROWS_PER_SLICE)
    bucketed = df.withColumn("_slice", floor(draw * n_buckets))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes = bucketed.filter(n_buckets > 1).groupBy(key, "_slice").count()
    offsets = bucket_sizes.select(
        key, "_slice", F.sum("count").over(preceding_window).alias("_offset")
    )
    local_rank = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(draw))
    rank = zeroifnull("_offset") + local_rank
    return bucketed.join(offsets, [key, "_slice"], "left").select(
        *df.columns, rank.alias(output_col)
    )
