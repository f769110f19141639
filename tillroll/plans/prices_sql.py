"""DuckDB SQL reference queries for the jobs in ``prices``."""

from tillroll.plans.common_sql import FINITE_PRICE, RANKED_ARTICLES, quartiles

_PRICED = "SELECT * FROM purchases WHERE isfinite(price)"

PRICE_FIGURES = f"""
    min({FINITE_PRICE}) AS min_price, max({FINITE_PRICE}) AS max_price,
    avg({FINITE_PRICE}) AS mean_price, stddev_samp({FINITE_PRICE}) AS std_price"""

MONTHLY_PRICE_STATS = f"""
SELECT year(t_dat)::INTEGER AS sale_year, month(t_dat)::INTEGER AS sale_month,
       count({FINITE_PRICE}) AS n_prices, {PRICE_FIGURES}
FROM purchases GROUP BY ALL"""

SEASONAL_PRICE_STATS = f"""
SELECT month(t_dat)::INTEGER AS sale_month, count({FINITE_PRICE}) AS n_prices, {PRICE_FIGURES}
FROM purchases GROUP BY ALL"""

PRICE_HISTOGRAMS = f"""
WITH scoped AS (
    SELECT 'all' AS scope, 50 AS wanted, price FROM ({_PRICED})
    UNION ALL SELECT 'below_0_1', 30, price FROM ({_PRICED}) WHERE price < 0.1::DOUBLE),
spans AS (
    SELECT scope, min(price) AS low, if(low = max(price), 1, max(wanted)) AS bins,
           (max(price) - low) / bins AS width, count(*) AS total
    FROM scoped GROUP BY scope),
binned AS (
    SELECT scope, price, if(bins = 1, 0, least(floor((price - low) / width + 1e-9), bins - 1)) AS bin
    FROM scoped JOIN spans USING (scope)),
grid AS (SELECT *, unnest(range(bins)) AS bin FROM spans)
SELECT scope, grid.bin::INTEGER AS bin, low + grid.bin * width AS bin_low,
       low + (grid.bin + 1) * width AS bin_high, count(price) AS n_purchases,
       100 * count(price) / total AS pct
FROM grid LEFT JOIN binned USING (scope, bin) GROUP BY scope, grid.bin, low, width, total"""

_SIDED = f"""
SELECT *, CASE WHEN price > q3 + 1.5 * (q3 - q1) + 1e-12 THEN 'high'
               WHEN price < q1 - 1.5 * (q3 - q1) - 1e-12 THEN 'low' END AS side
FROM ({_PRICED}), (SELECT {quartiles("price")} FROM ({_PRICED}))"""

PRICE_BOX_STATS = f"""
SELECT count(*) AS n_prices, min(q1) AS q1, min(median) AS median, min(q3) AS q3,
       min(price) FILTER (side IS NULL) AS whisker_low, max(price) FILTER (side IS NULL) AS whisker_high,
       count(*) FILTER (side = 'low') AS n_low_outliers, count(*) FILTER (side = 'high') AS n_high_outliers
FROM ({_SIDED})"""

PRICE_OUTLIERS = f"""
SELECT t_dat, customer_id, article_id, price, price * 590 AS real_price, side, prod_name, product_type_name
FROM ({_SIDED}) LEFT JOIN articles USING (article_id) WHERE side IS NOT NULL"""

PRICE_DENSITY = f"""
WITH span AS (
    SELECT min(price) AS low, max(price) AS high, stddev_samp(price) * pow(count(*), -0.2) AS bandwidth
    FROM ({_PRICED}) HAVING low < high),
grid AS (
    SELECT point, bandwidth, low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / 199 AS grid_price
    FROM span, range(200) AS points(point)),
curve AS (
    SELECT point, grid_price, bandwidth,
           avg(exp(-0.5 * pow((grid_price - price) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM grid, ({_PRICED}) GROUP BY ALL)
SELECT point::INTEGER AS point, grid_price, if(height < 1e-12, 0, height) AS density, bandwidth FROM curve"""

_IN_CENTS = f"SELECT *, round(price * 59000)::BIGINT AS cents FROM ({_PRICED})"
_LISTED = f"""
SELECT *, max(cents) OVER (PARTITION BY article_id) AS list_cents FROM ({_IN_CENTS}) WHERE cents > 0"""

ARTICLE_PRICE_POINTS = f"""
SELECT article_id, cents AS price_cents, count(*) AS n_purchases,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY article_id) AS pct,
       row_number() OVER (PARTITION BY article_id ORDER BY count(*) DESC, cents)::INTEGER AS rank
FROM ({_IN_CENTS}) GROUP BY article_id, cents"""

DISCOUNT_LADDER = f"""
SELECT article_id, step::INTEGER AS discount_pct, list_cents,
       (list_cents * (100 - step) + 50) // 100 AS ladder_cents,
       count(*) FILTER (cents = (list_cents * (100 - step) + 50) // 100) AS n_purchases
FROM ({_LISTED}), range(5, 100, 5) AS steps(step) GROUP BY article_id, step, list_cents"""

DISCOUNT_BAND_SALES = f"""
SELECT article_id,
       (5 * ((40 * (list_cents - cents) + list_cents) // (2 * list_cents)))::INTEGER AS discount_pct,
       list_cents, count(*) AS n_purchases,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY article_id) AS pct,
       min(t_dat) AS first_day, max(t_dat) AS last_day
FROM ({_LISTED}) GROUP BY article_id, discount_pct, list_cents"""

_POINTS = (
    f"SELECT article_id, t_dat, epoch(t_dat) AS x, price * 590 AS y FROM ({_PRICED})"
)

ARTICLE_PRICE_TRENDS = f"""
WITH lines AS (
    SELECT article_id, count(*) AS n_points, min(t_dat) AS first_day, max(t_dat) AS last_day,
           avg(y) AS mean_price, avg(x) AS mean_x, if(first_day < last_day, regr_slope(y, x), NULL) AS fitted
    FROM ({_POINTS}) GROUP BY article_id)
SELECT * EXCLUDE (mean_x, fitted), if(abs(fitted) < 1e-16, 0, fitted) AS slope,
       mean_price - slope * mean_x AS intercept
FROM lines"""

BEST_SELLER_PRICE_HISTORY = f"""
SELECT rank::INTEGER AS rank, article_id, t_dat, epoch(t_dat)::BIGINT AS epoch_seconds,
       {FINITE_PRICE} * 590 AS real_price
FROM purchases JOIN ({RANKED_ARTICLES}) USING (article_id) WHERE rank <= 4"""

PRICE_TREND_BANDS = f"""
WITH points AS (FROM ({_POINTS}) JOIN ({RANKED_ARTICLES}) USING (article_id) WHERE rank <= 4),
lines AS (
    SELECT article_id, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS mean_x, avg(y) AS mean_y,
           regr_slope(y, x) AS slope, var_pop(x) * count(*) AS sxx
    FROM points GROUP BY article_id HAVING n >= 3 AND low < high),
errors AS (
    SELECT article_id, sqrt(sum(pow(y - mean_y - slope * (x - mean_x), 2)) / (count(*) - 2)) AS s
    FROM points JOIN lines USING (article_id) GROUP BY article_id),
bands AS (
    SELECT article_id, point::INTEGER AS point, low + point * (high - low) / 99 AS epoch_seconds,
           mean_y + slope * (epoch_seconds - mean_x) AS fitted_price,
           1.96 * s * sqrt(1 / n + pow(epoch_seconds - mean_x, 2) / sxx) AS reach
    FROM lines JOIN errors USING (article_id), range(100) AS steps(point))
SELECT * EXCLUDE (reach), fitted_price - reach AS band_low, fitted_price + reach AS band_high FROM bands"""

LIST_PRICE_REPORT = f"""
WITH placed AS (
    SELECT article_id, list_cents, cents,
           CASE WHEN cents > list_cents THEN 'above' WHEN cents = list_cents THEN 'at'
                WHEN cents IN [(list_cents * (100 - step) + 50) // 100 FOR step IN range(5, 100, 5)] THEN 'on'
                WHEN cents > 0 THEN 'off' END AS place
    FROM list_prices LEFT JOIN (FROM ({_IN_CENTS}) WHERE cents > 0) USING (article_id))
SELECT article_id, list_cents, count(cents) AS n_purchases,
       count(*) FILTER (place = 'above') AS n_above_list, count(*) FILTER (place = 'at') AS n_at_list,
       count(*) FILTER (place = 'on') AS n_on_ladder, count(*) FILTER (place = 'off') AS n_off_ladder,
       100 * sum(list_cents - cents) / (count(cents) * list_cents) AS mean_discount_pct, slope
FROM placed LEFT JOIN ({ARTICLE_PRICE_TRENDS}) USING (article_id) GROUP BY article_id, list_cents, slope"""
