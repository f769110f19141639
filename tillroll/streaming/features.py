"""Streaming jobs that update model features and training labels as purchases arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    floor,
    getbit,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillroll.features.pivots import WEEKLY, filter_catalogue_purchases
from tillroll.features.profiles import SUM_COLUMNS, compute_daily_totals
from tillroll.functions.dates import month_label
from tillroll.functions.numbers import ratio_or_zero
from tillroll.operators.skew import join_dimension, salted_join, sum_clustered
from tillroll.session import job_dir, materialize
from tillroll.sources.readers import read_articles, read_stream
from tillroll.sources.tables import Table
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_PROFILES = """
    customer_id string, last_day date,
    num_purchase bigint, avg_price double, num_purchase_7d bigint, avg_price_7d double,
    days array<struct<t_dat date, units bigint, n_prices bigint, price_sum double>>
"""
_UNITS = "customer_id string, t_dat date, article_id bigint, n_units bigint"
_LABELS = "customer_id string, pivot_date date, article_id bigint, n_units bigint"
_LABEL_KEY = ["customer_id", "pivot_date", "article_id"]
# Days per date bucket, sized so that a bucket and its lookback window fit in a bigint bitmask, one bit per day.
_SPAN_DAYS = 63 - WEEKLY.follow_up_days
# Determines the partition layout of the profile table, so it must not change once the table exists.
_PROFILE_BUCKETS = 32


def stream_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain lifetime and 7-day purchase metrics per customer, upserting only the customers in each batch.

    A stored profile holds daily totals for recent days and one null-dated rollup of all older days.
    ``last_day`` never decreases, so this is enough to handle late-arriving rows. Profiles are partitioned by
    hash bucket, and each batch reads only its customers' buckets.
    """
    bucket = pmod(xxhash64("customer_id"), lit(_PROFILE_BUCKETS)).alias("bucket")
    table = Table(
        spark, f"{job_dir(spark, output_dir)}/customer_profiles", _PROFILES, bucket
    )
    articles = read_articles(spark, data_dir)

    def upsert_profiles(purchases: DataFrame, batch_id: int) -> None:
        daily_totals = compute_daily_totals(
            filter_catalogue_purchases(purchases, articles)
        )
        if table.exists():
            daily_totals = materialize(daily_totals)
            affected = _filter_to_batch_customers(
                table.read(before=batch_id, near=daily_totals), daily_totals
            )
            daily_totals = daily_totals.unionByName(
                affected.select("customer_id", inline("days"))
            )
        table.upsert(_build_profiles(daily_totals), ["customer_id"], batch_id)

    purchases = read_stream(spark, data_dir, "purchases", pace.files_per_batch)
    run_stream(purchases, upsert_profiles, f"{table.path}/checkpoint", pace)
    return table.read().drop("days")


def stream_follow_up_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain positive labels for each purchase date: the articles the customer bought in the next six days.

    A batch adds labels in two ways: new units are matched to both existing and new pivot dates, and units from
    prior batches are matched to new pivot dates. The units and labels tables are partitioned by month. A batch
    reads the partitions within six days of its own dates, and shuffles only its own customers' rows.
    """
    base_dir = f"{job_dir(spark, output_dir)}/follow_up_labels"
    units_table = Table(
        spark, f"{base_dir}/units", _UNITS, month_label("t_dat").alias("month")
    )
    labels_table = Table(
        spark, f"{base_dir}/labels", _LABELS, month_label("pivot_date").alias("month")
    )
    articles = read_articles(spark, data_dir)

    def upsert_labels(purchases: DataFrame, batch_id: int) -> None:
        # Repeat purchases are summed per label later. Pre-aggregating here would add a full shuffle.
        sales = filter_catalogue_purchases(purchases, articles).select(
            "customer_id", "t_dat", "article_id"
        )
        new_units = units_table.append(
            sales.withColumn("n_units", lit(1).cast("bigint")), batch_id
        )
        changes = _compute_label_deltas(
            new_units, _get_prior_units_in_window(new_units, units_table, batch_id)
        )
        if labels_table.exists():
            changes = materialize(changes)
            existing_labels = _filter_to_batch_customers(
                labels_table.read(before=batch_id, near=changes), changes
            )
            affected = existing_labels.join(changes, _LABEL_KEY, "left_semi")
            changes = _sum_units(changes.unionByName(affected))
        labels_table.upsert(changes, _LABEL_KEY, batch_id)

    purchases = read_stream(spark, data_dir, "purchases", pace.files_per_batch)
    run_stream(purchases, upsert_labels, f"{base_dir}/checkpoint", pace)
    return labels_table.read()


def _build_profiles(days: DataFrame) -> DataFrame:
    """Build customer profiles from ``compute_daily_totals`` rows, which may have duplicate or null dates."""
    with_pivot = days.withColumn(
        "pivot_date", F.max("t_dat").over(Window.partitionBy("customer_id"))
    )
    recent_day = when(WEEKLY.is_recent, col("t_dat")).alias("t_dat")
    totals = with_pivot.groupBy("customer_id", "pivot_date", recent_day).agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS]
    )
    recent_sums = {c: F.sum(when(isnotnull("t_dat"), col(c))) for c in SUM_COLUMNS}
    return totals.groupBy("customer_id", col("pivot_date").alias("last_day")).agg(
        F.sum("units").alias("num_purchase"),
        ratio_or_zero(F.sum("price_sum"), F.sum("n_prices")).alias("avg_price"),
        recent_sums["units"].alias("num_purchase_7d"),
        ratio_or_zero(recent_sums["price_sum"], recent_sums["n_prices"]).alias(
            "avg_price_7d"
        ),
        collect_list(struct("t_dat", *SUM_COLUMNS)).alias("days"),
    )


def _filter_to_batch_customers(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return join_dimension(
        stored, batch.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def _get_prior_units_in_window(
    new_units: DataFrame, units_table: Table, batch_id: int
) -> DataFrame:
    """Return units from prior batches dated within ``follow_up_days`` of the same customer's ``new_units``."""
    if batch_id == 0:
        return new_units.limit(0)
    day_offsets = sequence(lit(-WEEKLY.follow_up_days), lit(WEEKLY.follow_up_days))
    exploded = (
        new_units.select("customer_id", "t_dat")
        .distinct()
        .withColumn("shift", explode(day_offsets))
    )
    dates = materialize(
        exploded.select(
            "customer_id", date_add("t_dat", "shift").alias("t_dat")
        ).distinct()
    )
    return join_dimension(
        units_table.read(before=batch_id, near=dates), dates, dates.columns, "left_semi"
    )


def _compute_label_deltas(new_units: DataFrame, prior_units: DataFrame) -> DataFrame:
    """Compute how much ``new_units`` increases each label's unit count, given the surrounding ``prior_units``.

    Dates are grouped into fixed-width buckets (``span``), and the candidate pivot dates for each customer and
    bucket are encoded as a bitmask. This turns the range join into a many-to-one equi-join on customer and bucket.
    """
    horizon = WEEKLY.follow_up_days
    epoch_day = unix_date("t_dat")
    join_keys = ["customer_id", "span"]
    units = new_units.withColumn("is_new", lit(True)).unionByName(
        prior_units.withColumn("is_new", lit(False))
    )
    bit_index = (epoch_day - col("span") * _SPAN_DAYS + horizon).cast("int")
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    pivots = units.withColumn(
        "span",
        explode(array(_day_bucket(epoch_day + 1), _day_bucket(epoch_day + horizon))),
    )
    masks = pivots.groupBy(join_keys).agg(
        bit_or(day_bit).alias("pivots"),
        bit_or(when(col("is_new"), 0).otherwise(day_bit)).alias("old_pivots"),
    )
    bucketed = units.withColumn("span", _day_bucket(epoch_day))
    uncounted_mask = col("pivots").bitwiseXOR(
        when(col("is_new"), 0).otherwise(col("old_pivots"))
    )
    lagged = salted_join(bucketed, masks, join_keys).withColumn(
        "lag", explode(sequence(lit(1), lit(horizon)))
    )
    matched = lagged.filter(getbit(uncounted_mask, bit_index - col("lag")) == 1)
    labels = matched.withColumns(
        {
            "pivot_date": date_sub("t_dat", "lag"),
            "span": _day_bucket(epoch_day - col("lag")),
        }
    )
    return sum_clustered(
        labels, join_keys, ["pivot_date", "article_id"], "n_units", probe=bucketed
    ).drop("span")


def _day_bucket(epoch_day: Column) -> Column:
    return floor(epoch_day / _SPAN_DAYS)


def _sum_units(labels: DataFrame) -> DataFrame:
    return labels.groupBy(_LABEL_KEY).agg(F.sum("n_units").alias("n_units"))
