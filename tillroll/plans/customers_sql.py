"""DuckDB reference queries for the jobs in ``customers``."""

from tillroll.plans.common_sql import AGE_GROUP, RANKED_BUYERS

CLEAN_CUSTOMERS = f"""
SELECT customer_id,
       coalesce(fn <> 0 AND NOT isnan(fn), false)::INTEGER AS fn,
       coalesce(active <> 0 AND NOT isnan(active), false)::INTEGER AS active,
       coalesce(club_member_status, 'N/A') AS club_member_status,
       coalesce(nullif(fashion_news_frequency, 'NONE'), 'None') AS fashion_news_frequency,
       CASE WHEN isfinite(age) THEN age END AS age, {AGE_GROUP} AS age_group
FROM customers"""

CUSTOMER_ATTRIBUTE_VALUES = f"""
SELECT age, unnest(['all', 'fn', 'active', 'club_member_status', 'fashion_news_frequency']) AS attribute,
       unnest(['all', fn::VARCHAR, active::VARCHAR, club_member_status, fashion_news_frequency]) AS value
FROM ({CLEAN_CUSTOMERS})"""

AGE_HISTOGRAMS = f"""
WITH aged AS (FROM ({CUSTOMER_ATTRIBUTE_VALUES}) WHERE age IS NOT NULL),
span AS (
    SELECT min(age) AS low, count(DISTINCT age) AS bins, (max(age) - low) / bins AS width, count(*) AS total
    FROM aged WHERE attribute = 'all'),
binned AS (
    SELECT attribute, value, age,
           if(bins = 1, 0, least(floor((age - low) / width + 1e-9), bins - 1)) AS bin
    FROM aged, span),
grid AS (SELECT *, unnest(range(bins)) AS bin FROM (SELECT DISTINCT attribute, value FROM aged), span)
SELECT attribute, value, grid.bin::INTEGER AS bin, low + grid.bin * width AS bin_low,
       low + (grid.bin + 1) * width AS bin_high, count(age) AS n_customers, 100 * count(age) / total AS pct
FROM grid LEFT JOIN binned USING (attribute, value, bin)
GROUP BY attribute, value, grid.bin, low, width, total"""

TOP_CUSTOMERS = f"FROM ({RANKED_BUYERS}) WHERE rank <= 300000"

_RUNNING_BUYERS = f"""
SELECT *, sum(n_purchases) OVER (ORDER BY rank) AS so_far, sum(n_purchases) OVER () AS total,
       count(*) OVER () AS buyers
FROM ({RANKED_BUYERS})"""

PURCHASE_RANK_CURVE = f"""
SELECT n_purchases, count(*) AS n_customers, min(rank) AS first_rank, max(rank) AS last_rank,
       100 * max(rank) / max(buyers) AS cum_customer_pct, 100 * max(so_far) / max(total) AS cum_purchase_pct
FROM ({_RUNNING_BUYERS}) GROUP BY n_purchases"""

CUSTOMER_CONCENTRATION = f"""
SELECT coalesce(min(total), 0)::BIGINT AS n_purchases, coalesce(min(buyers), 0) AS n_buyers,
       coalesce(min(rank), 0) AS n_top_buyers, coalesce(min(so_far), 0)::BIGINT AS top_purchases,
       ((20000 * min(rank) + min(buyers)) // (2 * min(buyers))) / 100 AS top_buyer_pct
FROM ({_RUNNING_BUYERS}) WHERE 5 * so_far >= 4 * total"""
