"""DuckDB reference SQL for the queries whose results are fully specified."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
           doc_id = max(doc_id) OVER equals AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
    WINDOW equals AS (PARTITION BY lowered)"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
    scored AS (
        SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
        FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20"""
