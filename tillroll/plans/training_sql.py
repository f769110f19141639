"""DuckDB SQL equivalent of the only job in ``training`` that requires no model fitting."""

BASELINE_ACCURACY_AND_LOSS = """
WITH known AS (
    SELECT customer_id, index_group_name AS bought, t_dat <= DATE '2020-09-15' AS is_past,
           t_dat BETWEEN DATE '2020-09-16' AND DATE '2020-09-21' AS is_next
    FROM purchases JOIN articles USING (article_id)),
pairs AS (
    SELECT index_group_name, count(*) FILTER (is_past) AS n,
           count(*) FILTER (is_past AND bought = index_group_name) AS k,
           count(*) FILTER (is_next AND bought = index_group_name) > 0 AS label, (k + 1) / (n + 2) AS chance
    FROM known, (SELECT DISTINCT index_group_name FROM articles WHERE index_group_name IS NOT NULL)
    GROUP BY customer_id, index_group_name HAVING bool_or(is_next))
SELECT index_group_name, count(*) AS n_examples, count(*) FILTER (label) AS n_positive,
       avg(((2 * k > n) = label)::INTEGER) AS accuracy, avg(-ln(if(label, chance, 1 - chance))) AS log_loss
FROM pairs GROUP BY index_group_name"""
