"""DuckDB batch queries for the expected output of each streaming job once all input has been processed."""

from tillroll.plans.common_sql import AGE_GROUP, CATALOGUE_PURCHASES, FINITE_PRICE
from tillroll.plans.ingest_sql import LOAD_PURCHASE_FILES

STREAM_PURCHASE_FILES = f"""
SELECT file_name, count(*) FILTER (has_data AND fault IS NULL) AS n_accepted, count(fault) AS n_rejected,
       count(*) - count(has_data) AS n_skipped, min(t_dat) AS first_day, max(t_dat) AS last_day
FROM (SELECT DISTINCT file_name, line_no FROM purchase_csv)
LEFT JOIN (SELECT *, true AS has_data FROM ({LOAD_PURCHASE_FILES})) USING (file_name, line_no)
GROUP BY file_name"""

STREAM_DAILY_COUNTS = f"""
SELECT t_dat, count(*) AS n_purchases, count(*) FILTER (sales_channel_id = 1) AS n_channel_1,
       count(*) FILTER (sales_channel_id = 2) AS n_channel_2, avg({FINITE_PRICE}) AS mean_price
FROM purchases GROUP BY t_dat"""

STREAM_BEST_SELLERS = """
WITH units AS (
    SELECT date_trunc('month', t_dat)::DATE AS month_start, article_id, count(*) AS sold_qty
    FROM purchases GROUP BY ALL)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY sold_qty DESC, article_id)::INTEGER AS rank,
       article_id, prod_name, sold_qty
FROM units LEFT JOIN articles USING (article_id) QUALIFY rank <= 15"""

STREAM_AGE_GROUP_MIX = f"""
WITH mix AS (
    SELECT {AGE_GROUP} AS age_group, index_group_name, count(*) AS units
    FROM purchases JOIN customers USING (customer_id) JOIN articles USING (article_id)
    WHERE age_group IS NOT NULL AND index_group_name IS NOT NULL GROUP BY ALL)
SELECT *, 100 * units / sum(units) OVER (PARTITION BY age_group) AS pct FROM mix"""

STREAM_CUSTOMER_PROFILES = f"""
WITH dated AS (
    SELECT *, t_dat >= max(t_dat) OVER (PARTITION BY customer_id) - 6 AS recent FROM ({CATALOGUE_PURCHASES}))
SELECT customer_id, max(t_dat) AS last_day, count(*) AS num_purchase,
       coalesce(avg({FINITE_PRICE}), 0) AS avg_price, count(*) FILTER (recent) AS num_purchase_7d,
       coalesce(avg({FINITE_PRICE}) FILTER (recent), 0) AS avg_price_7d
FROM dated GROUP BY customer_id"""

STREAM_FOLLOW_UP_LABELS = f"""
WITH known AS ({CATALOGUE_PURCHASES})
SELECT customer_id, pivot_date, article_id, count(*) AS n_units
FROM (SELECT DISTINCT customer_id, t_dat AS pivot_date FROM known) JOIN known USING (customer_id)
WHERE t_dat - pivot_date BETWEEN 1 AND 6 GROUP BY ALL"""
