"""DuckDB SQL reference queries for the jobs in ``features``."""

from tillroll.plans.common_sql import CATALOGUE_PURCHASES, FINITE_PRICE, union_all
from tillroll.plans.ingest_sql import LOAD_ARTICLE_FILES, latest_valid_records_sql

# (source column, feature name, frequency threshold) for each attribute whose rare categories are collapsed.
_FOLDED = [
    ("graphical_appearance_name", "modified_graphical_appearance_name", 2000),
    ("product_group_name", "modified_product_group_name", 2000),
    ("section_name", "modified_section_name", 3328),
    ("garment_group_name", "modified_garment_group_name", 4874),
    ("product_type_name", "modified_product_type", 1320),
]
_ATTRIBUTES = [
    "perceived_colour_value_name",
    "index_group_name",
    *[feature for _, feature, _ in _FOLDED],
]
_FEATURES = ["sales_channel_id", *_ATTRIBUTES]
_IS_COMMON = "count(*) * 105542 > {} * (SELECT count(*) FROM articles)"


def _folded_articles_sql(source: str) -> str:
    columns = [
        f"""CASE WHEN {column} IN (SELECT {column} FROM articles GROUP BY 1 HAVING {_IS_COMMON.format(threshold)})
                 THEN {column} WHEN {column} IS NOT NULL THEN 'other' END AS {feature}"""
        for column, feature, threshold in _FOLDED
    ]
    return f"""
        SELECT article_id, perceived_colour_value_name, index_group_name, {", ".join(columns)}
        FROM {source}"""


def _cells(source: str, features: list[str]) -> str:
    """Build SQL that unpivots to one row per source row and feature, with the feature's position in vector order."""
    return f"""
        SELECT *, unnest(range({len(features)})) AS place, unnest({features}) AS feature,
               unnest([{", ".join(f"{feature}::VARCHAR" for feature in features)}]) AS value
        FROM {source}"""


def _vocabulary_sql(source: str, features: list[str]) -> str:
    return f"""
        SELECT feature, value, (row_number() OVER (ORDER BY place, value) - 1)::INTEGER AS slot
        FROM ({_cells(source, features)}) WHERE value IS NOT NULL GROUP BY place, feature, value"""


TOP_CATEGORY_VALUES = union_all(
    [
        f"""SELECT '{column}' AS attribute,
                   row_number() OVER (ORDER BY count(*) DESC, {column})::INTEGER AS rank,
                   {column} AS value, count(*) AS n_articles, {_IS_COMMON.format(threshold)} AS kept
            FROM articles WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY rank <= 20"""
        for column, _, threshold in _FOLDED
    ]
)

PREPARE_ARTICLES = _folded_articles_sql("articles")

FOLDED_CATEGORY_SHARES = f"""
SELECT feature AS attribute, value, count(*) AS n_articles,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS pct
FROM ({_cells(f"({PREPARE_ARTICLES})", _ATTRIBUTES)}) WHERE value IS NOT NULL GROUP BY feature, value"""

PREPARE_CUSTOMERS = """
WITH filled AS (
    SELECT customer_id, if(isfinite(active), active, 0) AS active,
           if(isfinite(age), age, (SELECT avg(age) FROM customers WHERE isfinite(age))) AS age,
           coalesce(club_member_status, 'N/A') AS status
    FROM customers)
SELECT filled.*, [(known = status)::INTEGER FOR known IN statuses] AS status_indicators
FROM filled, (SELECT list(DISTINCT status ORDER BY status) AS statuses FROM filled)"""

_WITH_VOCABULARIES = f"""
WITH folded AS ({PREPARE_ARTICLES}),
described AS (FROM purchases JOIN folded USING (article_id)),
pivots AS (
    SELECT customer_id, list(t_dat ORDER BY t_dat)[(count(*) + 1) // 2] AS pivot_date
    FROM described WHERE t_dat < DATE '2020-09-15' GROUP BY customer_id),
pivoted AS (FROM described JOIN pivots USING (customer_id)),
targets AS ({_vocabulary_sql("folded", _ATTRIBUTES)}),
shares AS ({_vocabulary_sql("pivoted", _FEATURES)})"""

# Omits `column_name` because the suffixes used to resolve name collisions are implementation-defined.
VOCABULARY_ENTRIES = f"""{_WITH_VOCABULARIES}
SELECT block, feature, value, slot,
       regexp_replace(feature || '_' || value || suffix, '[^A-Za-z0-9_]', '', 'g') AS base_name
FROM (SELECT 'history' AS block, '' AS suffix, * FROM shares
      UNION ALL SELECT 'recent', '_7d', * FROM shares
      UNION ALL SELECT 'target', '_target', * FROM targets)"""


def _encoded_articles_sql(source: str) -> str:
    return f"""
        SELECT article_id, [list_contains(slots, i)::INTEGER FOR i IN range(width)] AS article_features,
               n_set::INTEGER AS n_set, n_unknown::INTEGER AS n_unknown
        FROM (SELECT article_id, list(coalesce(slot, -1)) AS slots, count(slot) AS n_set,
                     count(value) - count(slot) AS n_unknown
              FROM ({_cells(source, _ATTRIBUTES)}) LEFT JOIN targets USING (feature, value)
              GROUP BY article_id),
             (SELECT count(*) AS width FROM targets)"""


ENCODE_ARTICLES = f"{_WITH_VOCABULARIES} SELECT * EXCLUDE (n_unknown) FROM ({_encoded_articles_sql('folded')})"

ENCODE_DELIVERED_ARTICLES = f"""{_WITH_VOCABULARIES},
newest AS ({latest_valid_records_sql(LOAD_ARTICLE_FILES, "article_csv", "article_id")}),
delivered AS ({_folded_articles_sql("newest")})
SELECT article_id, article_id NOT IN (SELECT article_id FROM articles) AS is_new, article_features, n_unknown
FROM ({_encoded_articles_sql("delivered")})"""

POINT_IN_TIME_FEATURES = f"""
WITH known AS ({CATALOGUE_PURCHASES}),
days AS (SELECT DISTINCT customer_id, t_dat AS pivot_date FROM known WHERE t_dat < DATE '2020-09-15'),
around AS (SELECT *, t_dat - pivot_date AS gap FROM days JOIN known USING (customer_id))
SELECT customer_id, pivot_date, count(*) FILTER (gap = 0) AS n_on_day,
       count(*) FILTER (gap <= 0) AS num_purchase,
       coalesce(avg({FINITE_PRICE}) FILTER (gap <= 0), 0) AS avg_price,
       count(*) FILTER (gap BETWEEN -6 AND 0) AS num_purchase_7d,
       coalesce(avg({FINITE_PRICE}) FILTER (gap BETWEEN -6 AND 0), 0) AS avg_price_7d,
       count(*) FILTER (gap BETWEEN 1 AND 6) AS n_future
FROM around GROUP BY customer_id, pivot_date"""


def _profiles_sql(period_filter: str, suffix: str) -> str:
    return f"""{_WITH_VOCABULARIES},
        counted AS (FROM pivoted WHERE {period_filter}),
        totals AS (
            SELECT customer_id, count(*) AS n, coalesce(avg({FINITE_PRICE}), 0) AS mean
            FROM counted GROUP BY customer_id)
        SELECT customer_id, feature, value, pivot_date, count(*) / n AS share{suffix},
               n AS num_purchase{suffix}, mean AS avg_price{suffix}
        FROM ({_cells("counted", _FEATURES)}) JOIN totals USING (customer_id)
        WHERE value IS NOT NULL GROUP BY customer_id, feature, value, pivot_date, n, mean"""


HISTORY_PROFILES = _profiles_sql("t_dat <= pivot_date", "")

RECENT_PROFILES = _profiles_sql("pivot_date - t_dat BETWEEN 0 AND 6", "_7d")

CUSTOMER_FEATURE_VECTORS = f"""{_WITH_VOCABULARIES},
dated AS (SELECT *, t_dat >= (SELECT max(t_dat) - 6 FROM purchases) AS recent FROM described),
totals AS (
    SELECT customer_id, count(t_dat) AS n, count(t_dat) FILTER (recent) AS n_7d,
           coalesce(avg({FINITE_PRICE}) FILTER (recent), 0) AS price_7d
    FROM customers LEFT JOIN dated USING (customer_id) GROUP BY customer_id),
counts AS (
    SELECT customer_id, feature, value, count(*) AS k, count(*) FILTER (recent) AS k_7d
    FROM ({_cells("dated", _FEATURES)}) GROUP BY customer_id, feature, value),
dense AS (
    SELECT customer_id, list(coalesce(k / nullif(n, 0), 0) ORDER BY slot) AS history,
           list(coalesce(k_7d / nullif(n_7d, 0), 0) ORDER BY slot) AS last_week
    FROM (FROM totals, shares) LEFT JOIN counts USING (customer_id, feature, value) GROUP BY customer_id)
SELECT customer_id, (SELECT max(t_dat) FROM purchases) AS as_of, n AS num_purchase, n_7d AS num_purchase_7d,
       flatten([history, [n], last_week, [n_7d, price_7d, active, coalesce(age, 0)], status_indicators])
           AS customer_features
FROM ({PREPARE_CUSTOMERS}) JOIN totals USING (customer_id) LEFT JOIN dense USING (customer_id)"""

POSITIVE_EXAMPLES = f"""{_WITH_VOCABULARIES}
SELECT customer_id, pivot_date, article_id, (t_dat - pivot_date)::INTEGER AS days_after, 1 AS label
FROM pivoted WHERE t_dat - pivot_date BETWEEN 1 AND 6"""
