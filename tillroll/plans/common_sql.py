"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

FINITE_PRICE = "CASE WHEN isfinite(price) THEN price END"

AGE_GROUP = """
    CASE WHEN NOT isfinite(age) THEN NULL
         WHEN age > 70 THEN '70+' WHEN age > 60 THEN '60-70' WHEN age > 50 THEN '50-60'
         WHEN age > 40 THEN '40-50' WHEN age > 30 THEN '30-40' WHEN age > 20 THEN '20-30'
         WHEN age > 16 THEN '16-20' END"""

COMPACT_KEY = """
    CASE WHEN regexp_full_match(right(customer_id, 16), '[0-9a-fA-F]{16}') THEN
        ((TRY_CAST('0x' || right(customer_id, 16) AS UBIGINT)::HUGEINT + (1::HUGEINT << 63))
         % (1::HUGEINT << 64) - (1::HUGEINT << 63))::BIGINT
    END"""

RANKED_ARTICLES = """
    SELECT article_id, count(*) AS sold_qty, row_number() OVER (ORDER BY count(*) DESC, article_id) AS rank
    FROM purchases GROUP BY article_id"""

RANKED_BUYERS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id) AS rank, customer_id,
           count(*) AS n_purchases
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CATALOGUE_PURCHASES = "SELECT * FROM purchases SEMI JOIN articles USING (article_id)"


def quartiles(expr: str) -> str:
    return (
        f"quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS median, "
        f"quantile_cont({expr}, 0.75) AS q3"
    )


def union_all(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(queries)
