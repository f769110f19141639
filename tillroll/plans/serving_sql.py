"""DuckDB SQL equivalents of the jobs in ``serving`` that require no model fitting."""

from tillroll.plans.features_sql import CUSTOMER_FEATURE_VECTORS, ENCODE_ARTICLES
from tillroll.plans.sales_sql import BEST_SELLER_DETAILS

UNBOUGHT_BEST_SELLERS = f"""
WITH offers AS (SELECT customer_id, article_id, sold_qty FROM customers, ({BEST_SELLER_DETAILS}))
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY sold_qty DESC, article_id)::INTEGER AS rank,
       article_id, sold_qty
FROM offers ANTI JOIN purchases USING (customer_id, article_id) QUALIFY rank <= 10"""


def _layer_sql(source: str, number: int, activation: str = "{}") -> str:
    """Build the SQL for a dense layer with sine-based weights. Input and output rows hold ``id`` and vector ``x``."""
    weighted_inputs = (
        f"[x[i] * sin(i * j * (i + {number})) / 10 FOR i IN generate_series(1, len(x))]"
    )
    output = activation.format(
        f"cos(j * {number}) / 100 + coalesce(list_sum({weighted_inputs}), 0)"
    )
    return f"SELECT id, [{output} FOR j IN generate_series(1, 50)] AS x FROM {source}"


TWO_TOWER_SCORING = f"""
WITH customer_inputs AS (SELECT customer_id AS id, customer_features AS x FROM ({CUSTOMER_FEATURE_VECTORS})),
customer_hidden AS MATERIALIZED ({_layer_sql("customer_inputs", 1, "greatest({}, 0)")}),
customer_outputs AS MATERIALIZED ({_layer_sql("customer_hidden", 2)}),
article_inputs AS (SELECT article_id AS id, article_features AS x FROM ({ENCODE_ARTICLES})),
article_hidden AS MATERIALIZED ({_layer_sql("article_inputs", 3, "greatest({}, 0)")}),
article_outputs AS MATERIALIZED ({_layer_sql("article_hidden", 4)})
SELECT customer_id, article_id, list_dot_product(c.x, a.x) AS logit, (logit > 0)::INTEGER AS prediction
FROM (SELECT DISTINCT customer_id, article_id FROM purchases)
JOIN customer_outputs c ON c.id = customer_id JOIN article_outputs a ON a.id = article_id"""
