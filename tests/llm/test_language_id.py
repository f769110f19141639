import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.gru import PADDING, BidirectionalGRU
from tillroll.llm.language_id import LanguageLearner

LEARNER = LanguageLearner(docs_per_language=40, steps=80)


def make_labelled_docs(seed, n_docs):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=n_docs)
    return [
        (n, generate_text(rng, rng.randint(5, 300), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LEARNER.fit(
        with_conflicting_columns(
            documents(
                spark,
                make_labelled_docs(1, 300)
                + EDGE_CASE_TEXTS
                + [(1, None, "zz"), (2, "1", "zz")],
            )
        )
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *[weights.astype(np.float64) for weights in BidirectionalGRU.initial(3, 4, rng)]
    )
    symbols = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 4, 6)
    symbols[4:, 0] = PADDING

    def compute_loss(model):
        return -np.log(
            model.probabilities(symbols)[labels, :, np.arange(6)].T[symbols != PADDING]
        ).mean()

    for name, gradient in network.gradient(symbols, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_held_out_accuracy(spark, identifier):
    rows = identifier.with_language(
        documents(spark, make_labelled_docs(2, 300))
    ).collect()
    assert identifier.languages == list(SYLLABLES)
    assert sum(row.lang_pred == row.lang for row in rows) >= 297


def test_probabilities_use_full_text_and_are_independent_of_batch(identifier):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 60_000, 'bb')}".encode()
    unbatched_probs = identifier.probabilities([mixed_text])[0]
    assert 0.15 < unbatched_probs[0] < 0.3 and unbatched_probs[1] > 0.7
    assert identifier.probabilities([b"x", mixed_text, b""])[1] == pytest.approx(
        unbatched_probs, abs=1e-6
    )


def test_training_is_independent_of_ids_and_row_order(spark, identifier):
    retrained = LEARNER.fit(
        documents(
            spark, [(None, *row[1:]) for row in reversed(make_labelled_docs(1, 300))], 5
        )
    )
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_texts_without_letters_are_undetermined_and_rejected(spark, identifier):
    rows = identifier.with_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {
        row.doc_id: row.score for row in rows if row.lang_pred == "und"
    } == dict.fromkeys([1, 2, 3, -8], 0)

    rng = random.Random(4)
    mixed_text = " ".join(
        generate_text(rng, n_words, lang)
        for lang, n_words in zip(SYLLABLES, (900, 700, 500), strict=True)
    )
    docs = with_conflicting_columns(
        documents(
            spark, [(1, None), (2, "42!"), (3, mixed_text), (4, generate_text(rng, 30))]
        )
    )
    assert sorted_rows(identifier.keep_recognised(docs)) == sorted_rows(
        docs.filter("doc_id = 4")
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0)), ([(1, "only one", "en")], ("en", 1))]
)
def test_fewer_than_two_languages(spark, training, expected):
    identifier = LEARNER.fit(documents(spark, training))
    docs = documents(spark, [(1, "text")])
    assert identifier.with_language(docs).select("lang_pred", "score").collect() == [
        expected
    ]
    assert identifier.keep_recognised(docs).count() == 1
    assert identifier.with_language(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_fold(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions.filter("held_out").collect()
            ]
        )
        > 0.95
    )
