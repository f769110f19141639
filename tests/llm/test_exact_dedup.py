import hashlib
import random
from collections import defaultdict

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries, queries_sql
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_copies


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return [
        (
            doc_id,
            max(set(ids) - {None}, default=None),
            len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("digest_bytes", [8, 0])
def test_matches_brute_force_with_skew_and_digest_collisions(
    spark, as_if_large, digest_bytes
):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    texts = [
        rng.choice(["Hot", "hOT"]) if n % 3 == 0 else generate_text(rng, 1)
        for n in range(600)
    ]
    rows = EDGE_CASE_TEXTS + list(
        enumerate([*texts, long_text, long_text.upper(), long_text + "."], 100)
    )
    actual = find_copies(
        with_conflicting_columns(documents(spark, rows, 6)),
        rows_per_salt=1,
        digest_bytes=digest_bytes,
    )
    assert sorted_rows(
        actual.select("doc_id", "keep_id", "group_size", "text_sha256")
    ) == sorted_rows(brute_force_duplicates(rows))


def test_keeps_one_unmodified_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated.select("doc_id", "text")) == sorted_rows(
        [EDGE_CASE_TEXTS[n] for n in (1, 2, 4, 6, 7, 8, 10, 11)]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries_sql.EXACT_DUPLICATES,
        sample_dir,
    )
