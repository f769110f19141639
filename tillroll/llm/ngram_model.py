"""A trigram language model stored in a sharded Elias-Fano trie.

Tokens are the words of a text plus one end token, which is also the context of the first word. Probabilities are
interpolated with absolute discounting, backing off to a unigram model with additive smoothing:

    p(w | u v) = (count(u v w) - discount) / count(u v) + backoff(u v) * p(w | v)

The model grows with the corpus, so it is never broadcast or collected. Each block of documents sends its distinct
words, and then its distinct trigrams, to the shards that store them. Tries are hash-partitioned by bigram, so
frequent words do not cause skew; hot bigrams are additionally salted by the third word of the trigram.
The task that builds a shard also serves lookups for its input blocks, which avoids shuffling their keys again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillroll.llm import blocks
from tillroll.llm.blocks import (
    Block,
    Columns,
    RoutedKeys,
    Message,
    response_indices,
    concat_messages,
)
from tillroll.llm.ngram_shards import (
    NO_WORD,
    N_TRIPLE_COLUMNS,
    NGrams,
    ShardFiles,
    composite_sort_key,
    dequantise,
    hash_to_range,
    primary_shards,
    join_parts,
    tally_part,
)
from tillroll.llm.rows import scratch, checkpoint_and_clean
from tillroll.llm.runs import run_starts, run_sums
from tillroll.session import job_dir, create_small_df
from tillroll.sources.files import qualify_path
from tillroll.sources.tables import Table

_END_HASH = 0
_HASH_RANGE = 1 << blocks.HASH_BITS
_SCORES_SCHEMA = "doc_id long, row_hash long, n_tokens long, n_known long, base_score double, score double"
_SUMMARY_SCHEMA = (
    "subfolder string, n_shards int, n_tokens long, n_types long, pseudo_count double"
)
# Word and trigram lookups run over this many splits of the blocks, one at a time, to limit peak disk usage.
_N_SCORING_SPLITS = 2


@dataclass(frozen=True)
class TrigramLearner:
    """Trains a ``TrigramModel``. N-grams below ``min_count`` are pruned and their probability mass goes to backoff.

    Words are tokenised as in ``blocks.split_words`` and identified by 62-bit hashes. ``shard_words`` sets how much
    of the corpus one task builds a shard from; it does not affect the probabilities.
    """

    discount: float = 0.9
    min_count: int = 1
    pseudo_count: float = 0.1
    shard_words: int = 1_500_000

    def __post_init__(self):
        if not 0 < self.discount < self.min_count:
            raise ValueError("discount must lie between 0 and min_count")

    def fit(
        self, docs: DataFrame, model_dir: str | None = None, with_scores: bool = False
    ) -> TrigramModel:
        """Train a model and write it to ``model_dir``, which all executors must share (default: under the shared dir).

        Each fit writes its own subfolder, so the previous model stays intact and loadable until this one is complete.
        ``with_scores`` also sets ``training_scores`` to the result of ``score(docs)``, with far less shuffling.
        """
        spark = docs.sparkSession
        subfolder = f"shards-{uuid.uuid4().hex[:12]}"
        model_dir = job_dir(spark, model_dir)
        folder = f"{model_dir}/{subfolder}"
        with ExitStack() as stack:
            with scratch(blocks.build_word_blocks(docs)) as words:
                files = ShardFiles(
                    qualify_path(spark, folder),
                    blocks.bucket_count(words, self.shard_words),
                )
                with _write_vocabulary(words, files) as (
                    n_tokens,
                    n_types,
                    word_responses,
                ):
                    tokens = stack.enter_context(
                        scratch(
                            _build_token_blocks(
                                words, word_responses, with_backoffs=False
                            )
                        )
                    )
            model_params = files.n_shards, n_tokens, n_types, self.pseudo_count
            model = TrigramModel(folder, *model_params)
            with self._write_ngrams(
                tokens, files, _ShardRouter(files.n_shards, n_tokens), with_scores
            ) as responses:
                Table(spark, f"{model_dir}/summary").replace(
                    create_small_df(
                        spark, [(subfolder, *model_params)], _SUMMARY_SCHEMA
                    )
                )
                if with_scores:
                    model = replace(
                        model,
                        training_scores=_score_training_blocks(
                            model, files, tokens, responses
                        ),
                    )
        return model

    @contextmanager
    def _write_ngrams(
        self,
        tokens: DataFrame,
        files: ShardFiles,
        router: _ShardRouter,
        with_responses: bool,
    ) -> Iterator[DataFrame]:
        """Write the trie and backoff shards. Yield ``Trie.look_up`` results for the blocks' triples, if requested."""
        discount = self.discount
        n_shards = files.n_shards
        n_columns = len(NGrams._fields)

        def write_backoffs(
            shard: int, parcels: Iterator[Message]
        ) -> Iterator[pa.RecordBatch]:
            files.write_backoffs(shard, concat_messages(parcels, 3), discount)
            yield pa.record_batch({"shard": [shard]})

        # Only salted bigrams need aggregating across shards. All other n-grams go directly to their trie shard.
        salted = blocks.send_to_buckets(tokens, n_shards, partial(router.count, True))
        partial_counts = blocks.forward_messages(
            salted,
            n_shards,
            N_TRIPLE_COLUMNS,
            partial(tally_part, n_shards, self.min_count),
        )
        merged_counts = blocks.forward_messages(
            partial_counts,
            n_shards,
            n_columns,
            partial(join_parts, n_shards, self.min_count),
        )
        count_triples = partial(router.count, None if with_responses else False)
        write_trie = partial(files.write_trie, discount, self.min_count)
        look_up = partial(_look_up_triples, files) if with_responses else None
        padded_counts = _pad_all_shards(merged_counts, files)
        with blocks.tell_and_ask(
            tokens, n_shards, count_triples, padded_counts, write_trie, look_up
        ) as (bigram_stats, responses):
            checkpoint_and_clean(
                blocks.reduce_buckets(
                    _pad_all_shards(bigram_stats, files), write_backoffs, "shard long"
                )
            )
            yield responses


@dataclass(frozen=True)
class TrigramModel:
    folder: str
    n_shards: int
    n_tokens: int
    n_types: int
    pseudo_count: float
    training_scores: DataFrame | None = field(default=None, compare=False, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TrigramModel:
        """Load the most recently completed model in ``model_dir``."""
        subfolder, *model_params = Table(spark, f"{model_dir}/summary").read().first()
        return cls(f"{model_dir}/{subfolder}", *model_params)

    @property
    def smoothed_total(self) -> float:
        return self.n_tokens + self.pseudo_count * (self.n_types + 1)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``row_hash``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

        ``score`` is the log10 probability of the text, and ``base_score`` is the same under the unigram model alone.
        A null or empty text is scored as a single end token. A model trained on no documents has an empty vocabulary
        and scores every text as 0.
        """
        files = ShardFiles(qualify_path(docs.sparkSession, self.folder), self.n_shards)
        router = _ShardRouter(self.n_shards, self.n_tokens)
        look_up_words = partial(_look_up_words, files, True)
        look_up_triples = partial(_look_up_triples, files)
        aggregate_scores = partial(
            _aggregate_scores, router, self.pseudo_count, self.smoothed_total
        )

        def route_words(block: Block) -> RoutedKeys:
            hashes = np.append(_END_HASH, block.columns[2])
            return _word_shards(hashes, files.n_shards), [hashes]

        def score_split(split: DataFrame, split_stack: ExitStack) -> DataFrame:
            word_responses = blocks.ask(
                split, self.n_shards, route_words, look_up_words
            )
            with scratch(
                _build_token_blocks(split, word_responses, with_backoffs=True)
            ) as tokens:
                split_stack.close()
                with scratch(
                    blocks.ask(tokens, self.n_shards, router.ask, look_up_triples)
                ) as triple_responses:
                    return checkpoint_and_clean(
                        blocks.join_responses(
                            tokens, triple_responses, aggregate_scores, _SCORES_SCHEMA
                        )
                    )

        with ExitStack() as stack:
            split_stacks = [
                stack.enter_context(ExitStack()) for _ in range(_N_SCORING_SPLITS)
            ]
            with scratch(blocks.build_word_blocks(docs)) as words:
                splits = [
                    split_stack.enter_context(scratch(_select_split(words, i)))
                    for i, split_stack in enumerate(split_stacks)
                ]
            return reduce(DataFrame.union, map(score_split, splits, split_stacks))


@contextmanager
def _write_vocabulary(
    words: DataFrame, files: ShardFiles
) -> Iterator[tuple[int, int, DataFrame]]:
    """Write the vocabulary. Yield the token count, vocabulary size and the blocks' ``Vocabulary.look_up`` results."""

    def count_words(block: Block) -> RoutedKeys:
        _, codes, hashes = _append_end_tokens(block)
        return _word_shards(hashes, files.n_shards), [hashes, np.bincount(codes)]

    def write_shard(
        shard: int, parcels: Iterator[Message], _: Iterator[Message]
    ) -> RoutedKeys:
        sizes = files.write_vocabulary(shard, *concat_messages(parcels, 2))
        return np.array([0]), [np.array([size]) for size in sizes]

    def sum_sizes(_: int, sizes: Iterator[Message]) -> Iterator[pa.RecordBatch]:
        n_tokens, n_types = concat_messages(sizes, 2)
        yield pa.record_batch(
            {"n_tokens": [n_tokens.sum()], "n_types": [n_types.sum()]}
        )

    empty_messages = _pad_all_shards(
        create_small_df(words.sparkSession, [], blocks.PARCELS), files
    )
    look_up = partial(_look_up_words, files, False)
    with blocks.tell_and_ask(
        words, files.n_shards, count_words, empty_messages, write_shard, look_up
    ) as (sizes, word_responses):
        [(n_tokens, n_types)] = blocks.reduce_buckets(
            sizes, sum_sizes, "n_tokens long, n_types long"
        ).collect()
        yield n_tokens, n_types, word_responses


def _build_token_blocks(
    words: DataFrame, word_responses: DataFrame, with_backoffs: bool
) -> DataFrame:
    """Build blocks holding the token count per text, the token codes and each code's ``Vocabulary.look_up`` result.

    The hashes are no longer needed, so they are dropped before the shuffle. Codes are assigned in word id order,
    which puts frequent words first, so that all columns compress well.
    """

    def attach_vocabulary(block: Block, answers: list[Message]) -> pa.RecordBatch:
        (lengths, codes), entries = block.columns, concat_messages(
            answers, 2 + with_backoffs
        )
        _, first_indices, ranks = np.unique(
            entries[0], return_index=True, return_inverse=True
        )
        columns = [
            lengths,
            ranks.take(codes),
            *[column.take(first_indices) for column in entries],
        ]
        return block._replace(columns=columns).as_row(len(codes))

    return blocks.join_responses(
        blocks.map_block_columns(words, lambda block: _append_end_tokens(block)[:2]),
        word_responses,
        attach_vocabulary,
        blocks.BLOCKS,
    )


def _score_training_blocks(
    model: TrigramModel, files: ShardFiles, tokens: DataFrame, answers: DataFrame
) -> DataFrame:
    """Score the training blocks, reusing the trie lookup results in ``answers``.

    Only the word backoffs still need a lookup, because they are written after the tries.
    """
    aggregate_scores = partial(
        _aggregate_scores,
        _ShardRouter(model.n_shards, model.n_tokens),
        model.pseudo_count,
        model.smoothed_total,
    )

    def route_words(block: Block) -> RoutedKeys:
        ranks, shards = np.divmod(block.columns[2] - 1, files.n_shards)
        return shards, [ranks]

    def look_up_backoffs(shard: int, parcels: Iterator[Message]) -> Iterator[Columns]:
        backoffs = files.backoffs_by_rank(shard)
        return ([backoffs.take(*message.columns)] for message in parcels)

    def score_block(block: Block, responses: list[Message]) -> pa.RecordBatch:
        # Word responses have one column; triple responses have three.
        word_responses, triple_responses = (
            [message for message in responses if len(message.columns) == n_columns]
            for n_columns in (1, 3)
        )
        backoffs = concat_messages(word_responses, 1)[0].take(
            response_indices(route_words(block)[0])
        )
        return aggregate_scores(
            block._replace(columns=[*block.columns, backoffs]), triple_responses
        )

    def score_split(split_index: int) -> DataFrame:
        split = _select_split(tokens, split_index)
        responses = blocks.ask(
            split, files.n_shards, route_words, look_up_backoffs
        ).union(_select_split(answers, split_index))
        return checkpoint_and_clean(
            blocks.join_responses(split, responses, score_block, _SCORES_SCHEMA)
        )

    return reduce(DataFrame.union, map(score_split, range(_N_SCORING_SPLITS)))


def _look_up_words(
    files: ShardFiles, with_backoffs: bool, shard: int, parcels: Iterator[Message]
) -> Iterator[Columns]:
    vocabulary = files.vocabulary(shard, with_backoffs)
    return (vocabulary.look_up(message.columns[0]) for message in parcels)


def _look_up_triples(
    files: ShardFiles, shard: int, parcels: Iterator[Message]
) -> Iterator[Columns]:
    trie = files.trie(shard)
    return (trie.look_up(*message.columns[:3]) for message in parcels)


def _select_split(df: DataFrame, split_index: int) -> DataFrame:
    return df.filter(pmod(xxhash64("block"), lit(_N_SCORING_SPLITS)) == split_index)


def _pad_all_shards(parcels: DataFrame, files: ShardFiles) -> DataFrame:
    """Add an empty message per shard, so that every shard writes a file and a missing file is always an error."""
    return parcels.unionByName(
        parcels.sparkSession.range(files.n_shards).toDF("bucket"),
        allowMissingColumns=True,
    )


def _append_end_tokens(block: Block) -> Columns:
    """Return the block's word columns with an end token (code 0) appended to each text."""
    lengths, codes, hashes = block.columns
    return (
        lengths + 1,
        np.insert(codes + 1, lengths.cumsum(), 0),
        np.append(_END_HASH, hashes),
    )


def _word_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return hashes // (_HASH_RANGE // n_shards + 1)


class _Triples:
    """The (previous, current, next) triple of each token in a block. For an end token, next is ``NO_WORD``."""

    def __init__(self, block: Block):
        lengths, codes, ids, counts = block.columns[:4]
        self._ids, first_indices, ranks = np.unique(
            np.append(ids, NO_WORD), return_index=True, return_inverse=True
        )
        self._counts = np.append(counts, 0)[first_indices]
        self._bits = len(self._ids).bit_length()
        tokens = ranks.take(codes)
        next_tokens = np.roll(tokens, -1)
        next_tokens[lengths.cumsum() - 1] = NO_WORD
        self.keys = composite_sort_key(
            1 << self._bits, np.roll(tokens, 1), tokens, next_tokens
        )

    def words_at(
        self, position: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and count of the word at ``position`` (0, 1 or 2) in each key."""
        ranks = (
            (keys >> (self._bits * (2 - position))) & ((1 << self._bits) - 1)
        ).astype(np.intp, copy=False)
        return self._ids.take(ranks), self._counts.take(ranks)


@dataclass(frozen=True)
class _ShardRouter:
    n_shards: int
    n_tokens: int

    @property
    def shard_tokens(self) -> int:
        return self.n_tokens // self.n_shards + 1

    def count(self, salted: bool | None, block: Block) -> RoutedKeys:
        """Count and route a block's triples, laid out as the leading columns of ``NGrams``.

        ``salted`` selects triples with a salted bigram (True), an unsalted bigram (False) or either (None).
        """
        _, codes, _, word_counts = block.columns
        triples = _Triples(block)
        is_frequent = (word_counts >= self.shard_tokens).take(codes)
        selected_keys = (
            triples.keys
            if salted is None
            else triples.keys[(is_frequent & np.roll(is_frequent, 1)) == salted]
        )
        keys, counts = np.unique(selected_keys, return_counts=True)
        shards, columns = self.route(triples, keys)
        return shards, [*columns[:3], counts, *columns[3:]]

    def ask(self, block: Block) -> RoutedKeys:
        triples = _Triples(block)
        keys = np.sort(triples.keys)
        shards, columns = self.route(triples, keys[run_starts(keys)])
        return shards, columns[:3]

    def route(self, triples: _Triples, keys: np.ndarray) -> RoutedKeys:
        """Return each key's shard, along with its three word ids, first-word count and bigram salt factor.

        A bigram's count cannot exceed that of its rarer word, so that word's count bounds the shards it needs.
        """
        (first, first_counts), (second, second_counts), (third, _) = (
            triples.words_at(position, keys) for position in range(3)
        )
        count_bounds = np.minimum(first_counts, second_counts)
        shard_tokens = self.shard_tokens
        shards = primary_shards(first, second, self.n_shards)
        salt_factors = np.ones(len(keys), np.int64)
        hot_indices = np.flatnonzero(count_bounds >= shard_tokens)
        salt_factors[hot_indices] += count_bounds[hot_indices] // shard_tokens
        shards[hot_indices] = (
            shards[hot_indices]
            + hash_to_range(salt_factors[hot_indices], third[hot_indices])
        ) % self.n_shards
        return shards, [first, second, third, first_counts, salt_factors]


def _aggregate_scores(
    router: _ShardRouter,
    pseudo_count: float,
    smoothed_total: float,
    block: Block,
    answers: list[Message],
) -> pa.RecordBatch:
    lengths, codes, _, counts, word_backoffs = block.columns
    triples = _Triples(block)
    keys, key_indices = np.unique(triples.keys, return_inverse=True)
    response_rows = response_indices(router.route(triples, keys)[0]).take(key_indices)
    quantised = [
        column.astype(np.uint16).take(response_rows)
        for column in concat_messages(answers, 3)
    ]
    bigram, backoff, trigram = map(dequantise, quantised, (0, 1, 0))

    unigram = (counts + pseudo_count) / smoothed_total
    interpolated_bigram = bigram + np.roll(
        dequantise(word_backoffs, 1).take(codes), 1
    ) * unigram.take(codes)
    interpolated_trigram = (
        np.roll(trigram, 1) + np.roll(backoff, 1) * interpolated_bigram
    )
    token_metrics = [
        np.sign(counts).take(codes),
        np.log10(unigram).take(codes),
        np.log10(interpolated_trigram),
    ]
    names = [
        *block.documents.column_names,
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    return pa.record_batch(
        [
            *block.documents.columns,
            lengths,
            *[run_sums(metric, lengths) for metric in token_metrics],
        ],
        names,
    )
