"""DuckDB SQL reference queries for the jobs in ``quality``."""

from tillroll.plans.common_sql import (
    CATALOGUE_PURCHASES,
    COMPACT_KEY,
    quartiles,
    union_all,
)
from tillroll.sources.schemas import SCHEMAS


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    value = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if data_type == "double"
        else column
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
               count(*) AS n_rows, count(*) - count({value}) AS n_missing,
               100 * n_missing / nullif(n_rows, 0) AS missing_pct, count(DISTINCT {value}) AS n_distinct
        FROM {table}"""


def _numeric_summary_sql(measure: str, values_sql: str) -> str:
    return f"""
        SELECT '{measure}' AS measure, count(v) AS n_values, avg(v) AS mean_value,
               stddev_samp(v) AS std_value, min(v)::DOUBLE AS min_value, {quartiles("v")},
               max(v)::DOUBLE AS max_value
        FROM ({values_sql}) AS measured(v)"""


COLUMN_PROFILE = union_all(
    [
        _column_profile_sql(table, field.name, field.dataType.simpleString())
        for table in ("purchases", "customers", "articles")
        for field in SCHEMAS[table]
    ]
)

NUMERIC_SUMMARY = union_all(
    [
        _numeric_summary_sql(
            "price", "SELECT price FROM purchases WHERE isfinite(price)"
        ),
        _numeric_summary_sql(
            "sales_channel_id", "SELECT sales_channel_id FROM purchases"
        ),
        _numeric_summary_sql(
            "sold_qty", "SELECT count(*) FROM purchases GROUP BY article_id"
        ),
        _numeric_summary_sql(
            "customer_purchases", "SELECT count(*) FROM purchases GROUP BY customer_id"
        ),
    ]
)

COLUMN_FOOTPRINT = """
WITH sizes(column_name, bytes_before, bytes_after) AS (
    SELECT 't_dat', 4 * count(t_dat), 4 * count(t_dat) FROM purchases
    UNION ALL SELECT 'customer_id', coalesce(sum(strlen(customer_id)), 0)::BIGINT, 8 * count(*) FROM purchases
    UNION ALL SELECT 'article_id', 8 * count(*),
                     count(*) * if(count(TRY_CAST(article_id AS INTEGER)) = count(*), 4, 8) FROM purchases
    UNION ALL SELECT 'price', 8 * count(price), 8 * count(price) FROM purchases
    UNION ALL SELECT 'sales_channel_id', 4 * count(sales_channel_id), 4 * count(sales_channel_id)
              FROM purchases)
SELECT *, 100 * (bytes_before - bytes_after) / nullif(bytes_before, 0) AS saved_pct FROM sizes"""

COMPACT_KEY_COLLISIONS = f"""
WITH ids AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM purchases),
keyed AS (SELECT customer_id, {COMPACT_KEY} AS customer_key FROM ids)
SELECT customer_id, customer_key, if(customer_key IS NULL, 'unreadable', 'collision') AS problem,
       nullif(count(customer_key) OVER (PARTITION BY customer_key), 0) AS n_ids,
       (SELECT count(*) FROM purchases p WHERE p.customer_id = keyed.customer_id) AS n_purchases
FROM keyed QUALIFY n_ids IS DISTINCT FROM 1"""

DROPPED_PURCHASE_AUDIT = f"""
WITH pivot_holders AS (SELECT customer_id FROM ({CATALOGUE_PURCHASES}) WHERE t_dat < DATE '2020-09-15'),
judged AS (
    SELECT *, CASE WHEN article_id NOT IN (SELECT article_id FROM articles) THEN 'unknown_article'
                   WHEN customer_id NOT IN (FROM pivot_holders) THEN 'no_pivot'
                   WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                   ELSE 'kept' END AS outcome
    FROM purchases)
SELECT outcome, count(t_dat) AS n_purchases, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT article_id) AS n_articles,
       100 * n_purchases / (SELECT nullif(count(*), 0) FROM purchases) AS pct
FROM unnest(['unknown_article', 'no_pivot', 'unknown_customer', 'kept']) AS outcomes(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""
