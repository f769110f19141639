"""Sales rankings and breakdowns. Each purchase row is one unit, and ties are broken by ascending article id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    size,
)

from tillroll.functions import constant_array
from tillroll.functions.categories import AGE_GROUPS
from tillroll.functions.numbers import percent, row_count
from tillroll.operators.customers import age_groups
from tillroll.operators.ranking import top_per_group, top_rows, with_row_number
from tillroll.operators.shares import unpivot_attributes, with_percent
from tillroll.operators.skew import join_dimension
from tillroll.session import materialize, create_small_df

# Sizes of the long and short best-seller lists.
LONG_LIST_SIZE = 150
SHORT_LIST_SIZE = 15

MIX_ATTRIBUTES = (
    "product_type_name",
    "product_group_name",
    "colour_group_name",
    "index_name",
)


def best_seller_order() -> list[Column]:
    """Return the sort order shared by all best-seller lists."""
    return [desc("sold_qty"), asc("article_id")]


def units_per_article(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count units sold per article as ``sold_qty``, including articles missing from the catalogue."""
    return purchases.groupBy(*by, "article_id").agg(count("*").alias("sold_qty"))


def ranked_units(purchases: DataFrame) -> DataFrame:
    """Return each purchased article with its units sold, ``rank`` and ``pct`` of total units."""
    ranked = with_row_number(units_per_article(purchases), best_seller_order(), "rank")
    total_units = ranked.agg(F.sum("sold_qty")).scalar()
    return ranked.select(
        "article_id", "sold_qty", "rank", percent("sold_qty", total_units).alias("pct")
    )


def best_sellers(purchases: DataFrame, n: int = LONG_LIST_SIZE) -> DataFrame:
    return top_rows(units_per_article(purchases), best_seller_order(), n)


def best_seller_details(
    purchases: DataFrame, articles: DataFrame, n: int = LONG_LIST_SIZE
) -> DataFrame:
    """Return the ``n`` best sellers with their attributes. Ids missing from the catalogue leave rank gaps."""
    details = articles.join(broadcast(best_sellers(purchases, n)), "article_id")
    return details.select(
        "rank", "article_id", "sold_qty", "prod_name", *MIX_ATTRIBUTES
    )


def attribute_mix(
    details: DataFrame, attributes: Sequence[str] = MIX_ATTRIBUTES
) -> DataFrame:
    """Break down the units of the given best sellers by the non-null values of each attribute."""
    values = unpivot_attributes(details, attributes, keep=["sold_qty"]).filter(
        isnotnull("value")
    )
    units = values.groupBy("attribute", "value").agg(F.sum("sold_qty").alias("units"))
    return with_percent(units, "units", by=["attribute"])


def age_group_mix(
    purchases: DataFrame,
    customers: DataFrame,
    weight: str | None = None,
    include_lowest: bool = False,
) -> DataFrame:
    """Break down purchases by the seven age groups, with the same columns as ``attribute_mix``.

    ``units`` is the row count, or the sum of the ``weight`` column if given. Empty groups have 0 units.
    """
    per_buyer = purchases.groupBy("customer_id").agg(row_count(weight).alias("units"))
    joined = per_buyer.join(
        age_groups(customers, include_lowest), "customer_id"
    ).select("age_group", "units")
    zeros = create_small_df(
        purchases.sparkSession,
        [(name, 0) for name in AGE_GROUPS],
        "age_group string, units int",
    )
    keys = [lit("age_group").alias("attribute"), col("age_group").alias("value")]
    units = joined.unionByName(zeros).groupBy(keys).agg(F.sum("units").alias("units"))
    return with_percent(units, "units", by=["attribute"])


def age_group_best_sellers(
    purchases: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    n: int = SHORT_LIST_SIZE,
) -> DataFrame:
    """Return the ``n`` best sellers of each age group, with their ``pct`` of the group's total units."""
    joined = join_dimension(
        purchases.select("customer_id", "article_id"),
        age_groups(customers),
        "customer_id",
    )
    units = units_per_article(joined, by=["age_group"])
    totals = units.groupBy("age_group").agg(F.sum("sold_qty").alias("group_units"))
    top_articles = top_per_group(units, ["age_group"], best_seller_order(), n).join(
        broadcast(totals), "age_group"
    )
    return with_product_names(top_articles, articles).select(
        "age_group",
        "rank",
        "article_id",
        "prod_name",
        "sold_qty",
        percent("sold_qty", "group_units").alias("pct"),
    )


def with_product_names(top_articles: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``prod_name`` to a small DataFrame of articles; null for ids missing from the catalogue.

    A broadcast semi join filters the catalogue during the scan, so it is never shuffled.
    """
    materialized_df = materialize(top_articles)
    names = articles.select("article_id", "prod_name").join(
        broadcast(materialized_df), "article_id", "left_semi"
    )
    return materialized_df.join(broadcast(names), "article_id", "left")


def unbought_best_sellers(
    purchases: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    n: int = 10,
    pool_size: int = LONG_LIST_SIZE,
) -> DataFrame:
    """For each customer, return the top ``n`` of the ``pool_size`` best sellers that they have never purchased.

    The candidate pool is a constant array, which avoids a cross join of customers and candidates.
    """
    details = best_seller_details(purchases, articles, pool_size)
    candidates = sorted(details.select("rank", "article_id", "sold_qty").collect())
    candidate_ids = [row.article_id for row in candidates]
    id_array = constant_array(candidate_ids, "bigint")
    units_by_article = map_from_arrays(
        id_array, constant_array([row.sold_qty for row in candidates], "bigint")
    )

    candidate_purchases = purchases.filter(col("article_id").isin(candidate_ids))
    purchased = candidate_purchases.groupBy("customer_id").agg(
        collect_set("article_id").alias("owned")
    )
    purchased_ids = coalesce("owned", array())
    recommendations = F.slice(
        array_except(F.slice(id_array, 1, n + size(purchased_ids)), purchased_ids), 1, n
    )
    return (
        customers.join(purchased, "customer_id", "left")
        .select(
            "customer_id", posexplode(recommendations).alias("position", "article_id")
        )
        .select(
            "customer_id",
            (col("position") + 1).alias("rank"),
            "article_id",
            units_by_article[col("article_id")].alias("sold_qty"),
        )
    )
