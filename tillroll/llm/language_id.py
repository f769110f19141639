"""Language identification with a byte-level bidirectional GRU.

Each text is split into windows that are batched through the network, so the cost per byte does not grow with
text length. The network predicts language probabilities for every byte, which are averaged per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from tillroll.llm.gru import PADDING, BidirectionalGRU, train
from tillroll.llm.runs import run_offsets, positions_in_runs
from tillroll.llm.texts import prepare_arrow_batches, text_or_empty
from tillroll.operators.ranking import top_per_group
from tillroll.operators.skew import join_dimension
from tillroll.session import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BYTES, _WINDOWS_PER_PASS = 128, 512
_EXCERPT_BYTES = 1024
_CROP_BYTES = 48
_CROPS_PER_STEP = 64


@dataclass(frozen=True)
class LanguageLearner:
    """Fits the network to a sample of labelled documents.

    The sample contains 1 KB excerpts from at most ``docs_per_language`` documents per language and ``max_docs``
    in total. Sampling is based on text hashes, so it is independent of ids and row order.
    Eight hidden units per direction are enough for a few languages; increase ``units`` and ``steps`` for more.
    """

    docs_per_language: int = 1000
    max_docs: int = 50_000
    units: int = 8
    steps: int = 250
    learning_rate: float = 0.08
    seed: int = 0

    def fit(self, docs: DataFrame) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters."""
        sample = self._sample(docs)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(self.seed)
        network = BidirectionalGRU.initial(self.units, len(languages), rng)
        if len(languages) > 1:
            learning_rates = np.linspace(
                self.learning_rate, 0, self.steps, endpoint=False
            )
            train(
                network,
                _sample_training_batches(sample["excerpt"].to_pylist(), labels, rng),
                learning_rates,
            )
        return LanguageIdentifier(languages.tolist(), network)

    def _sample(self, docs: DataFrame) -> pa.Table:
        text_hash = xxhash64("text", lit(self.seed))
        start = (
            pmod(text_hash, greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1)))
            + 1
        )
        excerpts = docs.filter(
            col("lang").isNotNull() & text_or_empty().rlike(_LETTER_PATTERN)
        ).select(
            col("lang").cast("string"),
            text_hash.alias("draw"),
            substring(
                col("text").cast("binary"), start.cast("int"), _EXCERPT_BYTES
            ).alias("excerpt"),
        )
        # Downsample each language to about twice its quota first, to bound the rows any one task receives.
        n_texts = approx_count_distinct("draw").alias("n_texts")
        with_counts = join_dimension(
            excerpts, materialize(excerpts.groupBy("lang").agg(n_texts)), "lang"
        )
        downsampled = with_counts.filter(
            (col("draw") / 2.0**64 + 0.5) * col("n_texts")
            <= 2 * self.docs_per_language + 50
        )
        sampled = top_per_group(
            downsampled.distinct(), ["lang"], ["draw"], self.docs_per_language
        )
        return sampled.orderBy("rank", "lang").limit(self.max_docs).toArrow()


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: Sequence[str]
    network: BidirectionalGRU

    def with_language(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its probability.

        Ties are broken alphabetically. Texts with no letters are labelled ``und`` with score 0,
        as are all texts if the model has no languages.
        """
        prediction = self._prediction()
        return prepare_arrow_batches(docs).withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the unmodified rows whose text contains a letter and scores at least ``min_score`` in some language.

        If the model has no languages, scores are meaningless and only the letter check applies.
        """
        docs_with_letters = prepare_arrow_batches(docs).filter(
            text_or_empty().rlike(_LETTER_PATTERN)
        )
        return (
            docs_with_letters.filter(self._prediction()["score"] >= min_score)
            if self.languages
            else docs_with_letters
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        symbols, offsets = _encode_symbols(texts)
        n_windows = -(-np.diff(offsets) // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + _WINDOW_BYTES * positions_in_runs(n_windows)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            windows = _extract_windows(
                symbols, starts[batch], offsets[text_indices[batch] + 1], _WINDOW_BYTES
            )
            probs = self.network.probabilities(windows) * (windows != PADDING)
            np.add.at(prob_sums, text_indices[batch], probs.sum(axis=1).T)
        return prob_sums / np.maximum(
            prob_sums.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    def _prediction(self) -> Column:
        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            masked_texts = pc.if_else(
                pc.match_substring_regex(texts, _LETTER_PATTERN), texts, ""
            )
            probs = np.zeros((len(texts), 1 + len(self.languages)))
            if self.languages:
                probs[:, 1:] = self.probabilities(
                    masked_texts.cast(pa.large_binary()).to_pylist()
                )
            predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [predicted_langs, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
            )

        return predict(text_or_empty())


def _sample_training_batches(
    texts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of random windows and their labels indefinitely, sampling all languages with equal probability."""
    symbols, offsets = _encode_symbols(texts)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        text_indices = rng.choice(
            len(texts), _CROPS_PER_STEP, p=weights / weights.sum()
        )
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]
        crop_starts = rng.integers(
            text_starts, np.maximum(text_ends - _CROP_BYTES // 4, text_starts + 1)
        )
        yield _extract_windows(symbols, crop_starts, text_ends, _CROP_BYTES), labels[
            text_indices
        ]


def _encode_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, ASCII-lowercased bytes with one trailing padding symbol, and each text's offset."""
    concatenated = np.frombuffer(b"".join(texts).lower(), np.uint8)
    return np.append(concatenated, np.int16(PADDING)), run_offsets(
        np.array([len(text) for text in texts])
    )


def _extract_windows(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return symbols[np.where(positions < ends, positions, -1)]
