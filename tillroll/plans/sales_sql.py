"""DuckDB SQL equivalents of the jobs in ``sales``."""

from tillroll.plans.common_sql import AGE_GROUP, RANKED_ARTICLES, quartiles

UNITS_SOLD = (
    f"SELECT *, 100 * sold_qty / sum(sold_qty) OVER () AS pct FROM ({RANKED_ARTICLES})"
)

BEST_SELLER_DETAILS = f"""
SELECT rank::INTEGER AS rank, article_id, sold_qty,
       prod_name, product_type_name, product_group_name, colour_group_name, index_name
FROM ({RANKED_ARTICLES}) JOIN articles USING (article_id) WHERE rank <= 150"""

AGE_GROUP_BEST_SELLERS = f"""
WITH units AS (
    SELECT {AGE_GROUP} AS age_group, article_id, count(*) AS sold_qty
    FROM purchases JOIN customers USING (customer_id) WHERE age_group IS NOT NULL GROUP BY ALL)
SELECT age_group,
       row_number() OVER (PARTITION BY age_group ORDER BY sold_qty DESC, article_id)::INTEGER AS rank,
       article_id, prod_name, sold_qty, 100 * sold_qty / sum(sold_qty) OVER (PARTITION BY age_group) AS pct
FROM units LEFT JOIN articles USING (article_id) QUALIFY rank <= 15"""

DAILY_PURCHASE_COUNTS = """
SELECT t_dat, date_trunc('month', t_dat)::DATE AS month_start, count(*) AS n_purchases
FROM purchases GROUP BY t_dat"""

_FENCED_DAYS = f"""
WITH days AS ({DAILY_PURCHASE_COUNTS}),
months AS (SELECT month_start, {quartiles("n_purchases")} FROM days GROUP BY month_start)
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high, n_purchases BETWEEN low AND high AS usual
FROM days JOIN months USING (month_start)"""

MONTHLY_VOLUME_SPREAD = f"""
SELECT month_start, count(*)::INTEGER AS n_days, q1, median, q3,
       min(n_purchases) FILTER (usual) AS whisker_low, max(n_purchases) FILTER (usual) AS whisker_high,
       (count(*) FILTER (NOT usual))::INTEGER AS n_outlier_days
FROM ({_FENCED_DAYS}) GROUP BY month_start, q1, median, q3"""

UNUSUAL_SALES_DAYS = f"""
SELECT t_dat, if(n_purchases > high, 'spike', 'slump') AS kind, n_purchases, median AS month_median,
       if(n_purchases > high, high, low) AS fence
FROM ({_FENCED_DAYS}) WHERE NOT usual"""
