import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    tokenize_words,
)
from tillroll.llm import blocks
from tillroll.llm.ngram_model import TrigramLearner
from tillroll.llm.shingles import KEY_HASH_BITS, shingle_sets


@pytest.fixture
def rows():
    rng = random.Random(1)
    return EDGE_CASE_TEXTS + [
        (n, generate_text(rng, rng.randrange(400))) for n in range(100, 200)
    ]


def test_messages_per_block_do_not_exceed_fan_out(spark, monkeypatch, rows):
    monkeypatch.setattr(blocks, "_FAN_OUT", 5)
    word_blocks = blocks.build_word_blocks(documents(spark, rows, 8))
    messages = blocks.send_to_buckets(
        word_blocks, 100, lambda block: (block.columns[2] % 100, [block.columns[2]])
    ).collect()
    assert max(Counter(message.block for message in messages).values()) <= 5
    received = [
        (message.bucket, key)
        for message in messages
        for key in blocks._decompress_columns(message.payload)[0]
    ]
    assert all(key % 100 == bucket for bucket, key in received)
    assert len(set(received)) == len(
        {word for _, text in rows for word in tokenize_words(text)}
    )


@pytest.mark.parametrize("fan_out", [3, 6, 4096])
def test_lookup_responses_match_keys_for_any_fan_out(spark, monkeypatch, rows, fan_out):
    monkeypatch.setattr(blocks, "_FAN_OUT", fan_out)
    monkeypatch.setattr("tillroll.llm.shingles._SPARE_BITS", KEY_HASH_BITS)
    shingle_rows = shingle_sets(
        documents(spark, rows, 5), n=1, min_shared_pct=0, bucket_words=900
    ).collect()
    doc_freq = Counter(word for _, text in rows for word in set(tokenize_words(text)))
    expected = [
        (
            doc_id,
            sorted(
                doc_freq[word].bit_length()
                for word in set(tokenize_words(text))
                if doc_freq[word] > 1
            ),
        )
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, [key >> KEY_HASH_BITS for key in row.shared])
        for row in shingle_rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_multi_hop_shuffle_preserves_language_model_scores(spark, monkeypatch, rows):
    docs = documents(spark, rows, 3)
    learner = TrigramLearner(shard_words=2000)
    single_hop_scores = sorted_rows(learner.fit(docs).score(docs))
    monkeypatch.setattr(blocks, "_FAN_OUT", 4)
    model = learner.fit(docs)
    assert model.n_shards > 4 and sorted_rows(model.score(docs)) == single_hop_scores
