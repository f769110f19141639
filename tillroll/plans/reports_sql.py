"""DuckDB SQL equivalents of the main report tables."""

from tillroll.plans.common_sql import AGE_GROUP, RANKED_BUYERS
from tillroll.plans.customers_sql import CUSTOMER_ATTRIBUTE_VALUES
from tillroll.plans.sales_sql import BEST_SELLER_DETAILS

ARTICLE_REPORT = """
WITH counts AS (
    SELECT attribute, coalesce(cell, 'NA') AS value, count(*) AS n_articles
    FROM articles UNPIVOT INCLUDE NULLS (cell FOR attribute IN (
        index_group_name, index_name, product_group_name, product_type_name, perceived_colour_value_name,
        perceived_colour_master_name, colour_group_name, graphical_appearance_name))
    GROUP BY ALL)
SELECT *, 100 * n_articles / (SELECT count(*) FROM articles) AS pct,
       row_number() OVER (PARTITION BY attribute ORDER BY n_articles DESC, value)::INTEGER AS rank
FROM counts"""

INDEX_HIERARCHY_COUNTS = """
WITH counts AS (
    SELECT coalesce(index_group_name, 'NA') AS index_group_name, coalesce(index_name, 'NA') AS index_name,
           count(DISTINCT article_id) AS n_articles
    FROM articles GROUP BY 1, 2)
SELECT *, 100 * n_articles / sum(n_articles) OVER (PARTITION BY index_group_name) AS pct_of_group
FROM counts"""

CUSTOMER_REPORT = f"""
SELECT attribute, value, count(*) AS n_customers, 100 * count(*) / (SELECT count(*) FROM customers) AS pct
FROM ({CUSTOMER_ATTRIBUTE_VALUES}) WHERE attribute <> 'all' GROUP BY attribute, value"""

PURCHASE_REPORT = f"""
WITH days AS (SELECT t_dat, count(*) AS n FROM purchases GROUP BY t_dat),
items(section, item, n_purchases) AS (
    SELECT 'total', 'all', count(*) FROM purchases HAVING count(*) > 0
    UNION ALL SELECT 'year', year(t_dat)::VARCHAR, count(*) FROM purchases GROUP BY 2
    UNION ALL SELECT 'channel', sales_channel_id::VARCHAR, count(*) FROM purchases
              WHERE sales_channel_id IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'first_day', t_dat::VARCHAR, n FROM days QUALIFY t_dat = min(t_dat) OVER ()
    UNION ALL SELECT 'last_day', t_dat::VARCHAR, n FROM days QUALIFY t_dat = max(t_dat) OVER ()
    UNION ALL SELECT 'busiest_day', t_dat::VARCHAR, n FROM days QUALIFY n = max(n) OVER ()
    UNION ALL SELECT 'quietest_day', t_dat::VARCHAR, n FROM days QUALIFY n = min(n) OVER ()
    UNION ALL SELECT 'top_customer', customer_id, n_purchases FROM ({RANKED_BUYERS}) WHERE rank <= 10)
SELECT items.*, 100 * n_purchases / if(section = 'channel', with_channel, total) AS pct
FROM items, (SELECT count(*) AS total, count(sales_channel_id) AS with_channel FROM purchases)"""

COMBINED_REPORT = f"""
WITH aged AS (SELECT {AGE_GROUP} AS age_group FROM purchases JOIN customers USING (customer_id)),
items(section, item, units) AS (
    SELECT 'age_group', band, count(age_group)
    FROM unnest(['16-20', '20-30', '30-40', '40-50', '50-60', '60-70', '70+']) AS bands(band)
    LEFT JOIN aged ON band = age_group GROUP BY band
    UNION ALL
    SELECT section, item, sum(sold_qty)::BIGINT
    FROM ({BEST_SELLER_DETAILS}) UNPIVOT (item FOR section IN (
        prod_name, product_type_name, index_name, colour_group_name, product_group_name))
    WHERE section <> 'prod_name' OR rank <= 15 GROUP BY section, item)
SELECT *, 100 * units / nullif(sum(units) OVER (PARTITION BY section), 0) AS pct FROM items"""

ALL_REPORTS = f"""
SELECT 'article_report' AS report, attribute AS section, value AS item, n_articles AS n, pct FROM ({ARTICLE_REPORT})
UNION ALL SELECT 'customer_report', * FROM ({CUSTOMER_REPORT})
UNION ALL SELECT 'purchase_report', * FROM ({PURCHASE_REPORT})
UNION ALL SELECT 'combined_report', * FROM ({COMBINED_REPORT})"""
