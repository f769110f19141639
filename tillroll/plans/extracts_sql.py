"""DuckDB reference queries for the jobs in ``extracts``."""

from tillroll.plans.common_sql import COMPACT_KEY

SORT_PURCHASES_BY_CUSTOMER = """
SELECT row_number() OVER (
           ORDER BY customer_id, t_dat, article_id, price NULLS FIRST, sales_channel_id NULLS FIRST
       ) AS row_no, *
FROM purchases"""

COMPACT_PURCHASE_KEYS = f"""
SELECT t_dat, {COMPACT_KEY} AS customer_key, '0' || article_id AS article_code, price, sales_channel_id
FROM purchases"""
