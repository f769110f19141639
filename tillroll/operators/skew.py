"""Skew-aware joins and row expansions that keep partitions balanced when the data has hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from tillroll.functions import constant_array
from tillroll.session import shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Spark estimates sizes from compressed files, so skip measuring only if the estimate is far below the limit.
_TRUSTED_ESTIMATE_BYTES = 2 * 1024 * 1024

# Sample fraction for hot key detection, and the minimum count in the sample for a key to qualify.
PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 10
# The target size of a salt bucket is the average shuffle partition size divided by this factor.
PIECES_PER_PARTITION = 4

ROWS_PER_EXPANSION = 50_000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join to a dimension table with unique join keys. Supports inner, left, semi and anti joins.

    Dimensions grow over time, so the table is measured and broadcast only if it is small enough.
    Otherwise both sides are shuffled, and hot keys are salted to spread them across several tasks.

    Measuring scans ``dimension`` an extra time, so materialize it if it is expensive to compute. Likewise,
    pass ``probe`` to detect skew from a cheaper DataFrame with the same hot keys as ``facts``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    return salted_join(facts, dimension, keys, how, probe)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_dimension`` without the broadcast check, for a dimension about as large as the fact table."""
    n_buckets = _estimate_salt_buckets(facts if probe is None else probe, keys)
    if n_buckets is None:
        return facts.join(dimension, keys, how)
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        facts.withColumn("_salt", _salt(n_buckets))
        .join(salted_dimension, [*keys, "_salt"], how)
        .drop("_salt")
    )


def cluster_by(df: DataFrame, key: str, probe: DataFrame | None = None) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them across several tasks.

    Use before an aggregation whose output is much wider than its input rows: the narrow rows are shuffled,
    and the subsequent map-side aggregation produces about one wide row per key.
    """
    n_buckets = _estimate_salt_buckets(df if probe is None else probe, [key])
    if n_buckets is None:
        return df.repartition(key)
    return (
        df.withColumn("_salt", _salt(n_buckets)).repartition(key, "_salt").drop("_salt")
    )


def sum_clustered(
    df: DataFrame,
    keys: Sequence[str],
    detail_cols: Sequence[str],
    measure: str,
    probe: DataFrame,
) -> DataFrame:
    """Sum ``measure`` by ``keys`` and ``detail_cols``, for data that map-side aggregation would barely reduce.

    Rows with the same keys are co-located so that long keys compress well. Hot keys are salted by ``detail_cols``.
    """
    n_buckets = _estimate_salt_buckets(probe, keys)
    if n_buckets is not None:
        df = df.withColumn("_salt", pmod(xxhash64(*detail_cols), n_buckets))
        keys = [*keys, "_salt"]
    return (
        df.repartition(*keys)
        .groupBy(*keys, *detail_cols)
        .agg(F.sum(measure).alias(measure))
        .drop("_salt")
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 1-based copy index as ``index_col``.

    Large counts are split into chunks that are distributed across all shuffle partitions before being exploded.
    """
    count = col(count_col).cast("bigint")
    chunk_starts = sequence(
        lit(1).cast("bigint"), count, lit(ROWS_PER_EXPANSION).cast("bigint")
    )
    chunks = df.filter(count > 0).withColumn("_start", explode(chunk_starts))
    repartitioned = chunks.repartition(shuffle_partitions(df), *chunks.columns)
    chunk_end = least(col("_start") + (ROWS_PER_EXPANSION - 1), count)
    return repartitioned.withColumn(
        index_col, explode(sequence("_start", chunk_end))
    ).drop("_start")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is at most ``MAX_BROADCAST_BYTES``.

    ``spark.sql.autoBroadcastJoinThreshold`` raises that limit if it is higher, and disables broadcasts if it is -1.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= min(
        threshold, _TRUSTED_ESTIMATE_BYTES
    ):
        return True
    row_bytes = " + ".join(["16L", *[_field_bytes_sql(field) for field in df.schema]])
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= max(
        threshold, MAX_BROADCAST_BYTES
    )


def _field_bytes_sql(field: StructField) -> str:
    """Return a SQL expression for the in-memory size of a scalar, string or numeric array field."""
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"32 + 8 * coalesce(array_size(`{field.name}`), 0)"
    return "8"


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if there are no hot keys.

    Sampling affects only the partitioning, never the results.
    """
    total_buckets = PIECES_PER_PARTITION * shuffle_partitions(df)
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    sample = (
        df.select(*keys)
        .sample(PROBE_FRACTION, seed=0)
        .select(key_hash.alias("fingerprint"))
    )
    key_counts = dict(
        sample.rollup("fingerprint")
        .count()
        .orderBy(desc("count"))
        .take(total_buckets + 2)
    )
    sample_size = key_counts.pop(None, 0)
    hot_keys = {
        key: math.ceil(total_buckets * count / sample_size)
        for key, count in key_counts.items()
        if count >= MIN_PROBE_HITS and count * total_buckets > sample_size
    }
    if not hot_keys:
        return None
    buckets_by_hash = map_from_arrays(
        constant_array(hot_keys, "bigint"), constant_array(hot_keys.values(), "int")
    )
    return when(key_hash.isin(list(hot_keys)), buckets_by_hash[key_hash]).otherwise(1)


def _salt(n_buckets: Column) -> Column:
    """Derive a salt from the input partition id, which spreads even identical rows and is stable across retries."""
    return spark_partition_id() % n_buckets
