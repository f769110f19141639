import math
import random
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.shuffles import measure_shuffle_bytes
from tillroll.llm import blocks, queries
from tillroll.llm.elias_fano import EliasFano, TrieLevel
from tillroll.llm.ngram_model import TrigramLearner, TrigramModel
from tillroll.llm.ngram_shards import ShardFiles, composite_sort_key

END_TOKEN = "end"
VALUES = st.integers(0, 50) | st.integers(0, 2**62 - 1)


class ReferenceTrigramModel:
    def __init__(self, texts, learner):
        self.learner = learner
        self.counts = Counter()
        self.claimed = Counter()
        for text in texts:
            tokens = [END_TOKEN, *tokenize_words(text), END_TOKEN]
            for stop in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[start:stop]) for start in range(max(stop - 3, 0), stop)
                )
        for ngram in self.counts:
            self.claimed[ngram[:-1]] += self.direct(ngram) if len(ngram) > 1 else 0
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def direct(self, ngram):
        count = self.counts[ngram]
        return (
            (count - self.learner.discount) / self.counts[ngram[:-1]]
            if count >= self.learner.min_count
            else 0
        )

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / self.total
        return self.direct(ngram) + (1 - self.claimed[ngram[:-1]]) * self.probability(
            ngram[1:]
        )

    def assert_agrees(self, row, text):
        tokens = [END_TOKEN, *tokenize_words(text), END_TOKEN]
        ngrams = [
            tuple(tokens[max(stop - 3, 0) : stop]) for stop in range(2, len(tokens) + 1)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        )
        # The tolerance allows for at most two quantised factors in each token's probability.
        exact_score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(exact_score, abs=len(ngrams) / 256)


@settings(deadline=None, max_examples=300)
@given(st.lists(VALUES, max_size=60), st.lists(VALUES, max_size=20))
def test_elias_fano_round_trip_and_successors(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert list(sequence[np.arange(len(sequence))]) == list(values)
    assert list(sequence.successors(targets)) == list(np.searchsorted(values, targets))


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 12.1


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(1, 9))))
def test_trie_level_lookup_of_present_and_missing_keys(children):
    sorted_keys = sorted(children)
    level = TrieLevel(
        *TrieLevel.encode(6, *np.array(sorted_keys, np.int64).reshape(-1, 2).T)
    )
    lookup_keys = [(parent, word) for parent in range(-1, 6) for word in range(25)]
    assert list(level.find(*np.array(lookup_keys).T)) == [
        sorted_keys.index(key) if key in children else -1 for key in lookup_keys
    ]


def test_composite_sort_key_avoids_int64_overflow():
    assert list(
        composite_sort_key(2**40, np.array([2**39, 1]), np.array([5, 6]))
    ) == [2**79 + 5, 2**40 + 6]


@pytest.mark.parametrize(
    "learner",
    [
        TrigramLearner(),
        TrigramLearner(min_count=2),
        TrigramLearner(discount=0.5, min_count=1, shard_words=4000),
    ],
)
def test_matches_brute_force_after_saving_and_loading(spark, tmp_path, learner):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, rng.randrange(6))} a hot pair {' '.join(rng.choices('abc', k=n % 9))}"
        for n in range(400)
    ]
    train_rows = EDGE_CASE_TEXTS + list(
        enumerate([*texts[:300], generate_text(rng, 30_000)], 100)
    )
    learner.fit(
        with_conflicting_columns(documents(spark, train_rows, 3)), f"{tmp_path}/model"
    )
    eval_texts = [text for _, text in train_rows] + texts[300:] + ["never seen before"]
    actual = TrigramModel.load(spark, f"{tmp_path}/model").score(
        with_conflicting_columns(documents(spark, list(enumerate(eval_texts))))
    )
    reference = ReferenceTrigramModel([text for _, text in train_rows], learner)
    for row, text in zip(sorted(actual.collect()), eval_texts, strict=True):
        reference.assert_agrees(row, text)


def test_skewed_bigram_is_split_across_shards_without_changing_scores(spark, tmp_path):
    rng = random.Random(2)
    learner = TrigramLearner(shard_words=4000)
    texts = [
        " ".join(f"hot pair w{rng.randrange(4000)}" for _ in range(100))
        for _ in range(200)
    ]
    texts += ["pair hot x", "pair hot y", "pair pair z"]
    model = learner.fit(documents(spark, list(enumerate(texts))), f"{tmp_path}/a model")
    eval_texts = [*texts, "hot pair unseen pair hot"]
    reference = ReferenceTrigramModel(texts, learner)
    for row, text in zip(
        sorted(model.score(documents(spark, list(enumerate(eval_texts)))).collect()),
        eval_texts,
        strict=True,
    ):
        reference.assert_agrees(row, text)
    shard_sizes = [
        file.stat().st_size for file in tmp_path.glob("a model/shards-*/trie/*")
    ]
    # A single shard holding all of the skewed bigram's trigrams would be four times as large as the others.
    assert len(shard_sizes) == 16 and max(shard_sizes) < 2 * min(shard_sizes)


def test_scoring_leaves_no_intermediate_checkpoints(spark):
    rng = random.Random(5)
    docs = documents(
        spark,
        [
            (n, " ".join(f"w{rng.randrange(4000)}" for _ in range(2000)))
            for n in range(20)
        ],
    )
    model = TrigramLearner().fit(docs)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.glob("*/part-*"))
    scores = model.score(docs)
    assert (
        sum(
            file.stat().st_size
            for file in set(checkpoint_dir.glob("*/part-*")) - existing_files
        )
        < 10_000
    )
    assert sorted(scores.select("doc_id", "n_known").collect()) == [
        (n, 2001) for n in range(20)
    ]


def test_scoring_does_not_materialize_all_word_lookups_at_once(spark, monkeypatch):
    words_expr = "transform(sequence(1, 300), k -> pmod(hash(id, k), 20000))"
    docs = spark.range(400, numPartitions=24).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    model = TrigramLearner().fit(docs)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.glob("*/part-*"))
    disk_usage = []

    def checkpoint_and_measure(df):
        checkpointed = []
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: checkpointed.append(df.checkpoint())
        )
        disk_usage.append(
            shuffle_bytes
            + sum(
                file.stat().st_size
                for file in set(checkpoint_dir.glob("*/part-*")) - existing_files
            )
        )
        return checkpointed[0]

    monkeypatch.setattr("tillroll.llm.rows.materialize", checkpoint_and_measure)
    assert sorted(model.score(docs).select("doc_id", "n_known").collect()) == [
        (n, 301) for n in range(400)
    ]
    assert max(disk_usage) < 3 * disk_usage[0]


@pytest.mark.parametrize(
    ("min_count", "fan_out"),
    [(1, 4096), (2, 4)],
    ids=["direct", "pruned and by way of stops"],
)
def test_training_scores_match_scoring_after_fit(
    spark, monkeypatch, min_count, fan_out
):
    monkeypatch.setattr(blocks, "_FAN_OUT", fan_out)
    rng = random.Random(3)
    texts = [
        generate_text(rng, 30)
        + "".join(f" hot pair w{rng.randrange(500)}" for _ in range(40))
        for _ in range(100)
    ]
    docs = documents(spark, EDGE_CASE_TEXTS * 2 + list(enumerate(texts, 100)), 3)
    model = TrigramLearner(min_count=min_count, shard_words=2000).fit(
        docs, with_scores=True
    )
    assert model.n_shards > 4 and sorted_rows(model.training_scores) == sorted_rows(
        model.score(docs)
    )


@pytest.mark.parametrize(
    "ids",
    [[], [None], [None, None, 1, 1, *range(30)]],
    ids=["no rows", "no id", "repeated ids"],
)
def test_query_scores_each_row_once_with_nulls_and_duplicates(spark, tmp_path, ids):
    docs = documents(
        spark,
        [(doc_id, text) for doc_id in ids for text in (None, "", f"a b {doc_id} a b")],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    model = TrigramLearner().fit(docs.filter("crc32(string(doc_id)) % 10 != 0"))
    expected = model.score(docs).drop("row_hash")
    actual = queries.language_model_scores(spark, str(tmp_path))
    assert sorted_rows(actual.select(expected.columns)) == sorted_rows(expected)


def test_query_does_not_reshuffle_training_words_and_trigrams(spark, tmp_path):
    words_expr = "transform(sequence(1, 500), k -> pmod(hash(id, k), 20000))"
    docs = spark.range(600, numPartitions=4).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    fit_shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: TrigramLearner().fit(queries.read_documents(spark, str(tmp_path))),
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: queries.language_model_scores(spark, str(tmp_path))
        )
        < 1.5 * fit_shuffle_bytes
    )


def test_empty_tables(spark):
    model = TrigramLearner().fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    scores = model.score(documents(spark, EDGE_CASE_TEXTS)).select(
        "n_known", "base_score", "score"
    )
    assert scores.collect() == [(0, 0.0, 0.0)] * len(EDGE_CASE_TEXTS)


def test_query_fits_only_on_training_fold_and_beats_unigrams_on_held_out_fold(
    spark, sample_dir
):
    texts = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceTrigramModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        TrigramLearner(),
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.n_tokens,
        )
        reference.assert_agrees(row, texts[row.doc_id])
    assert (
        len(rows) == len(texts)
        and sum(row.score - row.base_score for row in rows if row.held_out) > 0
    )


def test_query_does_not_prune_singleton_ngrams(spark, tmp_path):
    documents(spark, [(1, "a b c")]).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = queries.language_model_scores(spark, str(tmp_path)).collect()
    bigram_prob = 0.1 + 0.9 * 1.1 / 4.5
    trigram_prob = 0.1 + 0.9 * bigram_prob
    assert not row.held_out
    assert row.score == pytest.approx(
        math.log10(bigram_prob * trigram_prob**3), abs=4 / 256
    )


def test_refit_in_same_directory_keeps_previous_model_usable(spark, tmp_path):
    docs = documents(spark, [(1, "a b a b"), (2, "a b c")])
    first_model = TrigramLearner().fit(docs, str(tmp_path))
    second_model = TrigramLearner().fit(documents(spark, [(3, "x y")]), str(tmp_path))
    assert TrigramModel.load(spark, str(tmp_path)) == second_model
    assert sorted(row.n_known for row in first_model.score(docs).collect()) == [4, 5]


def test_task_retry_succeeds_when_filesystem_move_cannot_overwrite(
    tmp_path, monkeypatch
):
    class NoOverwriteFileSystem(fs.LocalFileSystem):
        def move(self, source, target):
            if self.get_file_info(target).is_file:
                raise FileExistsError(target)
            super().move(source, target)

    monkeypatch.setattr(
        ShardFiles,
        "_locate",
        lambda *_: (NoOverwriteFileSystem(), f"{tmp_path}/0.arrow"),
    )
    shard_files = ShardFiles(str(tmp_path), 1)
    for _ in range(2):
        shard_files.write_vocabulary(0, np.array([5, 9]), np.array([2, 3]))
    assert [path.name for path in tmp_path.iterdir()] == ["0.arrow"]
    assert shard_files.vocabulary(0, with_backoffs=False).look_up(np.array([5, 7, 9]))[
        1
    ].tolist() == [2, 0, 3]
