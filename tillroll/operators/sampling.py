"""Exact-size samples and splits that are deterministic for a seed, regardless of row order or partitioning.

Each row or key gets a reproducible uniform random draw, and those with the lowest draws are selected.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, floor, log1p, when

from tillroll.functions.draws import DEFAULT_SEED, seeded_hash, seeded_uniform
from tillroll.operators.skew import join_dimension, repeat_rows
from tillroll.session import materialize

# The fraction of purchases sampled for a trial run, and the fraction of rows held out for validation.
TRIAL_FRACTION = 0.001
VALIDATION_FRACTION = 0.2

TRAIN, VALIDATION = "train", "validation"

_SEARCH_BINS = 1024
_USUAL_COPIES = 16


def sample_rows(
    df: DataFrame, fraction: float = TRIAL_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded half to even. Duplicates are sampled independently."""
    n_rows = df.count()
    sample_size = round(_to_exact_fraction(fraction) * n_rows)
    if sample_size == 0:
        return df.limit(0)
    # Oversample by six standard deviations so that retries are very rare.
    threshold = (sample_size + 6 * math.sqrt(sample_size) + 20) / n_rows
    while (
        candidates := _sample_units_below(df, threshold, seed)
    ).count() < sample_size:
        threshold *= 2
    return candidates.filter(
        col("_draw") <= _find_nth_lowest_draw(candidates, sample_size)
    ).select(df.columns)


def sample_groups(
    df: DataFrame, key: str, fraction: float = TRIAL_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for exactly ``fraction`` of the keys, rounded up. Every key is equally likely to be sampled."""
    keys = _with_sample_flag(df.select(key).distinct(), [key], fraction, seed, "sample")
    return join_dimension(
        df, keys.filter("_chosen").select(key), key, "left_semi"
    ).select(df.columns)


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``validation`` for exactly ``fraction`` of the rows, rounded up, otherwise ``train``.

    ``keys`` must uniquely identify a row. To split by group, pass a table with one row per group.
    """
    split = when(col("_chosen"), VALIDATION).otherwise(TRAIN)
    return _with_sample_flag(df, keys, fraction, seed, "split").select(
        *df.columns, split.alias("split")
    )


def _with_sample_flag(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int, salt: str
) -> DataFrame:
    draws_df = materialize(df.withColumn("_draw", seeded_uniform(seed, salt, *keys)))
    sample_size = math.ceil(_to_exact_fraction(fraction) * draws_df.count())
    return draws_df.withColumn(
        "_chosen", col("_draw") <= _find_nth_lowest_draw(draws_df, sample_size)
    )


def _sample_units_below(df: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Return the rows whose draw is at most ``threshold``, with independent draws for duplicate rows.

    For a row with n copies, the minimum draw is generated first, as ``1 - (1 - u) ** (1 / n)``, and the others
    are uniform above it. Only the few rows whose minimum is within the threshold need to be expanded into
    copies. Duplicates are counted by a 126-bit hash, so only those rows are shuffled with all their columns.
    """
    hashes = {
        name: seeded_hash(seed, name, *df.columns) for name in ("_hash_1", "_hash_2")
    }
    first_draw = seeded_uniform(seed, "first", *hashes)
    copy_draw = seeded_uniform(seed, "copy", *hashes, "_copy")
    min_draw = col("_lowest")
    hashed = df.withColumns(hashes)
    copy_counts = hashed.groupBy(*hashes).agg(count("*").alias("_copies"))
    draws_df = copy_counts.withColumn(
        "_lowest", -expm1(log1p(-first_draw) / col("_copies"))
    )
    selected = materialize(draws_df.filter(min_draw <= threshold))
    # Nearly all selected rows have a low first draw, so the scan can filter on it. The few others have many duplicates.
    is_low = first_draw <= _USUAL_COPIES * threshold
    conditions = [is_low] if selected.filter(~is_low).isEmpty() else [is_low, ~is_low]
    joined_dfs = [
        join_dimension(hashed.filter(cond), selected.filter(cond), list(hashes))
        for cond in conditions
    ]
    candidates = reduce(DataFrame.union, joined_dfs).distinct()
    draw = when(col("_copy") == 1, min_draw).otherwise(
        min_draw + (1 - min_draw) * copy_draw
    )
    expanded = repeat_rows(candidates, "_copies", "_copy").select(
        *df.columns, draw.alias("_draw")
    )
    return materialize(expanded.filter(col("_draw") <= threshold))


def _find_nth_lowest_draw(draws_df: DataFrame, n: int) -> float:
    """Find the n-th lowest ``_draw`` without sorting, by repeatedly narrowing to the histogram bin containing it."""
    if n == 0:
        return -math.inf
    draw, low, high = col("_draw"), 0.0, 1.0
    while True:
        binned = draws_df.filter(draw.between(low, high)).groupBy(
            floor((draw - low) / (high - low) * _SEARCH_BINS)
        )
        histogram = binned.agg(
            count("*").alias("size"),
            F.min(draw).alias("low"),
            F.max(draw).alias("high"),
        )
        for bin_stats in sorted(histogram.collect()):
            if n <= bin_stats.size:
                break
            n -= bin_stats.size
        low, high = bin_stats.low, bin_stats.high
        if n == bin_stats.size or low == high:
            return high


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert ``fraction`` to its exact decimal value to avoid floating-point error in sample sizes."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, but is {fraction}")
    return Fraction(str(fraction))
