"""Statistics for summary tables, box plots, histograms and density curves.

All are computed from *value counts*: one row per distinct finite ``value`` with its row count, ``n``.
Counting uses map-side aggregation, so very frequent values do not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.numbers import stable_stddev, is_finite, percent, row_count
from tillroll.operators.ranking import with_running_totals
from tillroll.session import create_small_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Floating-point tolerances: absolute distance beyond a fence, and fraction of a bin width below a bin edge.
FENCE_TOLERANCE = 1e-12
EDGE_TOLERANCE = 1e-9

NEGLIGIBLE_DENSITY = 1e-12
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39


def count_values(
    df: DataFrame,
    column: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the rows for each finite value of ``column``, per group."""
    values = df.withColumn("value", as_column(column).cast("double")).filter(
        is_finite("value")
    )
    return values.groupBy(*by, "value").agg(row_count(weight).alias("n"))


def describe(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact interpolated quartiles per group.

    Spark's ``percentile`` collects a group's distinct values in one task. Here they are ranked in parallel,
    and each quartile is interpolated between the two values around its position.
    """
    value = col("value")
    n = col("n")
    total = col("total_n")
    ranked = with_running_totals(
        counts.withColumn("mass", value * n), ["n", "mass"], ["value"], by
    )
    mean = col("total_mass") / total
    std = sqrt(try_divide(F.sum(n * (value - mean) * (value - mean)), F.sum(n) - 1))

    def interpolate_quantile(fraction: float) -> Column:
        position = fraction * (total - 1)
        lower = F.min(when(col("running_n") > floor(position), value))
        upper = F.min(when(col("running_n") > ceil(position), value))
        return lower + (upper - lower) * F.min(position - floor(position))

    return ranked.groupBy(*by).agg(
        F.sum(n).alias("n_values"),
        F.min(mean).alias("mean_value"),
        stable_stddev(std, F.sum(n), F.min(value), F.max(value)).alias("std_value"),
        F.min(value).alias("min_value"),
        *[
            interpolate_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def quartiles(counts: DataFrame) -> dict[str, Column]:
    """Return the exact quartiles of ungrouped value counts as literal columns, which are null for empty input."""
    row = (
        describe(counts.withColumn("scope", lit("all")), ["scope"])
        .select(*QUARTILES)
        .first()
    )
    return {name: lit(row[name] if row else None).cast("double") for name in QUARTILES}


def iqr_fences(q1: ColumnOrName, q3: ColumnOrName) -> tuple[Column, Column]:
    q1, q3 = as_column(q1), as_column(q3)
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def outlier_side(value: ColumnOrName, q1: ColumnOrName, q3: ColumnOrName) -> Column:
    """Return ``low`` or ``high`` for a value outside the IQR fences, otherwise null."""
    value, (low, high) = as_column(value), iqr_fences(q1, q3)
    return when(low - value > FENCE_TOLERANCE, "low").when(
        value - high > FENCE_TOLERANCE, "high"
    )


def box_stats(counts: DataFrame) -> DataFrame:
    """Return one row of box-plot statistics: quartiles, whiskers and the outlier count on each side."""
    quartile_cols = quartiles(counts)
    flagged = counts.withColumn(
        "side", outlier_side("value", quartile_cols["q1"], quartile_cols["q3"])
    )
    inlier_value = when(isnull("side"), col("value"))
    return flagged.agg(
        zeroifnull(F.sum("n")).alias("n_values"),
        *[quartile.alias(name) for name, quartile in quartile_cols.items()],
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        *[
            zeroifnull(F.sum(when(col("side") == side, col("n")))).alias(
                f"n_{side}_outliers"
            )
            for side in ("low", "high")
        ],
    )


def histogram(
    counts: DataFrame, n_bins: int, by: Sequence[str] = (), whole: int | None = None
) -> DataFrame:
    """Compute the row count (``n``) and ``pct`` of equal-width bins spanning the value range.

    Bins include their lower edge, and the last also includes its upper edge. Empty bins are kept, and a
    single distinct value gives a single bin. All groups share the same edges and percentage denominator,
    ``whole``, which defaults to the sum of ``n``.
    """
    stats = counts.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("total"),
    )
    low, high, total = stats.fillna(0).first()
    if low == high:
        n_bins = 1
    width = (high - low) / n_bins
    raw_bin = floor((col("value") - low) / (width or 1.0) + EDGE_TOLERANCE)
    binned = counts.select(
        *by, least(raw_bin, lit(n_bins - 1)).cast("int").alias("bin"), "n"
    )
    groups = (
        counts.select(*by).distinct()
        if by
        else counts.sparkSession.range(1 if total else 0)
    )
    empty_bins = groups.select(
        *by, explode(sequence(lit(0), lit(n_bins - 1))).alias("bin"), lit(0)
    )
    bin_counts = binned.union(empty_bins).groupBy(*by, "bin").agg(F.sum("n").alias("n"))
    bin_index = col("bin")
    return bin_counts.select(
        *by,
        "bin",
        (low + bin_index * width).alias("bin_low"),
        when(bin_index == n_bins - 1, high)
        .otherwise(low + (bin_index + 1) * width)
        .alias("bin_high"),
        "n",
        percent("n", lit(whole or total)).alias("pct"),
    )


def density(counts: DataFrame, n_points: int = 200, margin: float = 3.0) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth; empty for fewer than two distinct values.

    The grid has ``n_points`` evenly spaced points and extends ``margin`` bandwidths past the data. Each value
    is exploded only to the grid points where its kernel is non-zero.
    """
    spark = counts.sparkSession
    value = col("value")
    n = col("n")
    low, high, total, weighted_sum = counts.agg(
        F.min(value), F.max(value), F.sum(n), F.sum(n * value)
    ).first()
    if low == high:
        return create_small_df(
            spark, [], "point int, grid_value double, density double, bandwidth double"
        )
    sum_squares = counts.agg(F.sum(n * F.pow(value - weighted_sum / total, 2))).first()[
        0
    ]
    bandwidth = math.sqrt(sum_squares / (total - 1)) * total**-0.2
    start = low - margin * bandwidth
    step = (high + margin * bandwidth - start) / (n_points - 1)
    grid_value = start + col("point") * step

    centre = (value - start) / step
    radius = _KERNEL_RADIUS * bandwidth / step
    first_point = greatest(floor(centre - radius), lit(0))
    last_point = least(ceil(centre + radius), lit(n_points - 1))
    exploded = counts.withColumn("point", explode(sequence(first_point, last_point)))
    distance = (grid_value - value) / bandwidth
    weights = exploded.select(
        "point", (n * exp(-0.5 * distance * distance)).alias("weight")
    )
    zero_weights = spark.range(0, n_points, numPartitions=1).select("id", lit(0.0))
    estimate = F.sum("weight") / (total * bandwidth * math.sqrt(2 * math.pi))
    curve = weights.union(zero_weights).groupBy("point").agg(estimate.alias("density"))
    return curve.select(
        col("point").cast("int"),
        grid_value.alias("grid_value"),
        when(col("density") < NEGLIGIBLE_DENSITY, 0.0)
        .otherwise(col("density"))
        .alias("density"),
        lit(bandwidth).alias("bandwidth"),
    )
