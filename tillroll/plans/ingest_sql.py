"""DuckDB SQL reference queries for the jobs in ``ingest``."""

from pyspark.sql.types import StructType

from tillroll.plans.common_sql import union_all
from tillroll.plans.prices_sql import PRICE_FIGURES
from tillroll.sources.schemas import ARTICLES, CUSTOMERS, PURCHASES, SCHEMAS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_NUMBER = r"\d+|\d+\.\d+|"


def _parsed_records_sql(
    raw_table: str, schema: StructType, patterns: dict[str, str]
) -> str:
    """Build SQL that parses each distinct data record into typed fields or reports its validation error."""
    error_cases, columns = [], []
    for position, field in enumerate(schema, 1):
        sql_type = field.dataType.simpleString()
        value = f"TRY_CAST(nullif(fields[{position}], '') AS {sql_type})"
        if field.name in patterns:
            invalid_date_check = (
                f" OR {value} IS NULL OR fields[{position}] < '0001'"
                if sql_type == "date"
                else ""
            )
            mismatch = (
                f"NOT regexp_full_match(fields[{position}], '{patterns[field.name]}')"
            )
            error_cases.append(
                f"WHEN {mismatch}{invalid_date_check} THEN '{field.name}'"
            )
        if sql_type == "double":
            value = f"nullif({value}, 'NaN'::DOUBLE)"
        columns.append(f"if(fault IS NULL, {value}, NULL) AS {field.name}")
    return f"""
        WITH split AS (
            SELECT DISTINCT file_name, line_no, raw_record,
                   [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                    FOR field IN regexp_extract_all(raw_record || ',', '{_FIELD},', 1)] AS fields
            FROM {raw_table} WHERE line_no <> 1 AND raw_record <> ''),
        judged AS (
            SELECT *, CASE WHEN NOT regexp_full_match(raw_record || ',', '(?:{_FIELD},){{{len(schema)}}}')
                           THEN 'shape' {" ".join(error_cases)} END AS fault
            FROM split)
        SELECT file_name, line_no, fault, {", ".join(columns)} FROM judged"""


def latest_valid_records_sql(parsed_sql: str, raw_table: str, key: str) -> str:
    return f"""
        SELECT * EXCLUDE (file_name, line_no, fault, exported_at)
        FROM ({parsed_sql}) JOIN (SELECT DISTINCT file_name, line_no, exported_at FROM {raw_table})
             USING (file_name, line_no)
        WHERE fault IS NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {key} ORDER BY exported_at DESC, file_name DESC, line_no DESC)"""


LOAD_PURCHASE_FILES = _parsed_records_sql(
    "purchase_csv",
    PURCHASES,
    {
        "t_dat": r"\d{4}-\d\d-\d\d",
        "customer_id": "[0-9a-f]{64}",
        "article_id": r"\d{1,18}",
        "price": _NUMBER,
        "sales_channel_id": "1|2|",
    },
)

LOAD_CUSTOMER_FILES = _parsed_records_sql(
    "customer_csv",
    CUSTOMERS,
    {"customer_id": "[0-9a-f]{64}"}
    | dict.fromkeys(["fn", "active", "age"], f"NaN|{_NUMBER}"),
)

LOAD_ARTICLE_FILES = _parsed_records_sql(
    "article_csv",
    ARTICLES,
    {
        field.name: r"-?\d{1,18}|"
        for field in ARTICLES
        if field.dataType.simpleString() == "bigint"
    }
    | {"article_id": r"\d{1,18}"},
)

UPSERT_CUSTOMERS = f"""
WITH stored AS (
    SELECT * REPLACE (nullif(fn, 'NaN'::DOUBLE) AS fn, nullif(active, 'NaN'::DOUBLE) AS active,
                      nullif(age, 'NaN'::DOUBLE) AS age)
    FROM customers),
changed AS (FROM ({latest_valid_records_sql(LOAD_CUSTOMER_FILES, "customer_csv", "customer_id")}) EXCEPT FROM stored)
SELECT *, if(customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (customer_id)"""

MERGE_MONTHLY_PRICE_STATS = f"""
SELECT date_trunc('month', t_dat)::DATE AS month_start, count(*) AS n_purchases,
       count(*) FILTER (delivered) AS n_delivered, {PRICE_FIGURES}
FROM (SELECT t_dat, price, false AS delivered FROM purchases
      UNION ALL SELECT t_dat, price, true FROM ({LOAD_PURCHASE_FILES}) WHERE fault IS NULL)
GROUP BY month_start"""


def _totals_after_deliveries_sql(
    table: str, period_expr: str = "'all'", unmatched_filter: str = "false"
) -> str:
    types = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    null_count = " + ".join(f"({name} IS NULL)::INTEGER" for name in types)
    char_count = " + ".join(
        f"coalesce(length({name}), 0)"
        for name, sql_type in types.items()
        if sql_type == "string"
    )
    return f"""
        SELECT '{table}' AS table_name, {period_expr} AS period, count(*) AS n_rows,
               count(*) FILTER (outcome = 'inserted') AS n_inserted, count(*) FILTER (outcome = 'updated') AS n_updated,
               sum({null_count})::BIGINT AS n_nulls, sum({char_count})::BIGINT AS n_chars,
               count(*) FILTER ({unmatched_filter}) AS n_unmatched
        FROM current_{table} GROUP BY 2 HAVING count(*) > 0"""


_UNMATCHED = """customer_id NOT IN (SELECT customer_id FROM current_customers)
    OR article_id NOT IN (SELECT article_id FROM current_articles)"""

APPLY_DELIVERIES = f"""
WITH current_customers AS MATERIALIZED ({UPSERT_CUSTOMERS}),
changed AS MATERIALIZED (
    FROM ({latest_valid_records_sql(LOAD_ARTICLE_FILES, "article_csv", "article_id")}) EXCEPT FROM articles),
current_articles AS (
    SELECT *, if(article_id IN (SELECT article_id FROM articles), 'updated', 'inserted') AS outcome FROM changed
    UNION ALL SELECT *, 'unchanged' FROM articles ANTI JOIN changed USING (article_id)),
current_purchases AS (
    SELECT * REPLACE (nullif(price, 'NaN'::DOUBLE) AS price), 'unchanged' AS outcome FROM purchases
    UNION ALL SELECT * EXCLUDE (file_name, line_no, fault), 'inserted' FROM ({LOAD_PURCHASE_FILES}) WHERE fault IS NULL)
""" + union_all(
    [
        _totals_after_deliveries_sql(
            "purchases", "strftime(t_dat, '%Y-%m')", _UNMATCHED
        ),
        _totals_after_deliveries_sql("customers"),
        _totals_after_deliveries_sql("articles"),
    ]
)
