import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.edits import normalize_edits, apply_text_edits
from tillroll.llm.secret_scan import mask_secrets
from tillroll.llm.token_counts import PRE_TOKEN, SegmentTree, TokenCounter, WordEncoder
from tillroll.session import create_small_df

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "中",
    "42",
    "!",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def count(ranks_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def edit(start, end, replacement):
    return {"start": start, "end": end, "replacement": replacement}


def test_incremental_count_matches_full_recount_after_random_edits(ranks_file, count):
    rng = random.Random(1)
    encoder = WordEncoder(ranks_file)

    def make_random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 5, 900])))

    for _ in range(150):
        text = make_random_text()
        tree = SegmentTree.of_text(text, encoder)
        for _ in range(8):
            leaf_ends = np.cumsum(tree.nodes[len(tree.nodes) // 2 :, 0]).tolist()
            starts = [
                rng.choice([0, *leaf_ends]) + rng.randint(-2, 2)
                for _ in range(rng.randrange(4))
            ]
            edits = normalize_edits(
                [
                    edit(start, start + rng.choice([0, 1, 2, 400]), make_random_text())
                    for start in starts
                ],
                len(text),
            )
            tree.edit(text, edits, encoder)
            text = apply_text_edits(text, edits)
            assert tree.n_tokens == count(text)
            assert (
                tree.nodes[1 : len(tree.nodes) // 2]
                == tree.nodes[2::2] + tree.nodes[3::2]
            ).all()


def test_stored_tree_reencodes_only_edited_segments(spark, count, tmp_path):
    text = generate_text(random.Random(2), 200_000)
    counter = TokenCounter(spark)
    counter.with_counts(documents(spark, [(1, text)])).write.parquet(
        f"{tmp_path}/counted"
    )
    edits = create_small_df(
        spark, [(1, [edit(700_000, 700_009, " something new")])], EDITS_SCHEMA
    )
    row = counter.apply_edits(
        spark.read.parquet(f"{tmp_path}/counted").join(edits, "doc_id")
    ).first()
    assert row.text == text[:700_000] + " something new" + text[700_009:]
    assert row.n_tokens == count(row.text) and row.n_reencoded < 600


def test_handles_edge_case_texts_and_edits(spark, count, tokenizer_dir):
    counter = TokenCounter(spark, str(tokenizer_dir / "byte_bpe_50k.tiktoken"))
    rows = [
        *EDGE_CASE_TEXTS,
        (9, "<|endoftext|>"),
        (10, "abcdef"),
        (11, "x" * 20_000 + " " * 20_000),
    ]
    docs_with_counts = counter.with_counts(
        with_conflicting_columns(documents(spark, rows))
    )
    assert sorted_rows(docs_with_counts.select("text", "n_tokens")) == sorted_rows(
        [(text, count(text)) for _, text in rows]
    )

    malformed_edits = [
        edit(2, 99, "Z"),
        None,
        edit(None, 1, "?"),
        edit(-3, 1, None),
        edit(2, 4, "Y"),
    ]
    edits = create_small_df(
        spark,
        [
            (1, [edit(0, 0, "new")]),
            (2, []),
            (4, [edit(0, 3, "")]),
            (10, malformed_edits),
        ],
        EDITS_SCHEMA,
    )
    edited = counter.apply_edits(docs_with_counts.join(edits, "doc_id", "left"))
    expected_texts = [
        {1: "new", 4: "", 10: "bYZ"}.get(doc_id, text) for doc_id, text in rows
    ]
    assert sorted_rows(edited.select("text", "n_tokens")) == sorted_rows(
        [(text, count(text)) for text in expected_texts]
    )
    assert (
        counter.apply_edits(
            counter.with_counts(documents(spark, [])).join(edits, "doc_id")
        ).collect()
        == []
    )


def test_query_counts_tokens_before_and_after_masking(spark, tmp_path, count):
    rng = random.Random(3)
    # These access tokens are fake.
    texts = [
        f"{generate_text(rng, n)} token={rng.getrandbits(160):x} {generate_text(rng, 90 - n)}"
        for n in range(90)
    ]
    docs = documents(spark, EDGE_CASE_TEXTS + list(enumerate(texts, 100)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    masked = mask_secrets(docs.withColumn("before", col("text"))).collect()
    expected = [(row.doc_id, count(row.before), count(row.text)) for row in masked]
    actual = queries.token_counts(spark, str(tmp_path)).select(
        "doc_id", "n_tokens", "n_tokens_masked"
    )
    assert sorted_rows(actual) == sorted_rows(expected) and any(
        before != after for _, before, after in expected
    )
