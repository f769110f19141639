"""Shard files of a trigram model. Each is written by one task and memory-mapped by the tasks that query it.

A *vocabulary* shard stores a range of word hashes with their ids and counts, and a *backoff* shard stores the backoff
weights of the same words. A *trie* shard stores a subset of the bigrams, each with the trigrams that extend it.
A bigram of two very frequent words is *salted* across several trie shards, which partition its trigrams.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillroll.llm.blocks import Columns, RoutedKeys, Message, mix64, concat_messages
from tillroll.llm.elias_fano import EliasFano, PackedInts, TrieLevel
from tillroll.llm.runs import concat_ranges, run_starts

NO_WORD = 0
# A block's triple counts use only this many leading columns of ``NGrams``.
N_TRIPLE_COLUMNS = 6
# Probabilities are quantised on a log10 scale at this resolution, which keeps the relative error within 0.5%.
_STEPS_PER_DECADE = 256


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-_STEPS_PER_DECADE * np.log10(probabilities)).astype(np.int64) + 1


def dequantise(codes: np.ndarray, absent: float) -> np.ndarray:
    """Decode quantised probabilities. Code 0 marks an n-gram missing from the model and decodes to ``absent``."""
    return np.append(
        absent, 10 ** (-np.arange(int(codes.max(initial=0))) / _STEPS_PER_DECADE)
    ).take(codes)


def composite_sort_key(base: int, *columns: np.ndarray) -> np.ndarray:
    """Encode each row as one order-preserving integer. All columns but the first must be less than ``base``."""
    fits_int64 = (int(columns[0].max(initial=0)) + 1) * base ** (
        len(columns) - 1
    ) < 2**63
    keys = columns[0].astype(np.int64 if fits_int64 else object)
    for column in columns[1:]:
        keys = keys * base + column
    return keys


def hash_to_range(limits: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    return (mix64(keys) >> 32).view(np.int64) * limits >> 32


def primary_shards(first: np.ndarray, second: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each bigram's primary trie shard. A salted bigram also uses the shards immediately after it."""
    return hash_to_range(n_shards, (first << 32) + second)


class NGrams(NamedTuple):
    """N-gram counts used to build the tries. A row whose ``third`` word is ``NO_WORD`` is a bigram."""

    first: np.ndarray
    second: np.ndarray
    third: np.ndarray
    counts: np.ndarray
    # Bigram rows only: first-word count, salt factor, and the number and total count of retained trigrams.
    first_counts: np.ndarray
    spreads: np.ndarray
    n_continued: np.ndarray
    continued_counts: np.ndarray


def tally_part(
    n_shards: int, min_count: int, shard: int, triples: Columns
) -> RoutedKeys:
    """Compute one shard's partial counts for salted bigrams.

    Retained trigrams stay on this shard; bigrams are routed to their primary shards.
    """
    bigrams, trigrams = _count_ngrams(min_count, triples)
    return _route_ngrams(
        primary_shards(*bigrams[:2], n_shards), bigrams, shard, trigrams
    )


def _count_ngrams(min_count: int, triples: Columns) -> tuple[Columns, Columns]:
    """Count one shard's bigrams and trigrams, prune by ``min_count`` and return each sorted by word ids."""
    first, second, third, counts, first_counts, salt_factors = triples
    bigram_rows, bigram_ids, bigram_counts = _sum_by_key(
        _pair_sort_key(first, second), counts
    )
    candidate_rows = np.flatnonzero(
        (bigram_counts >= min_count)[bigram_ids] & (third != NO_WORD)
    )
    trigram_rows, _, trigram_counts = _sum_by_key(
        _pair_sort_key(bigram_ids[candidate_rows], third[candidate_rows]),
        counts[candidate_rows],
    )
    trigram_rows, trigram_counts = (
        candidate_rows[trigram_rows[trigram_counts >= min_count]],
        trigram_counts[trigram_counts >= min_count],
    )

    # A salted bigram may still reach min_count once its partial counts are merged.
    keep_mask = (bigram_counts >= min_count) | (salt_factors[bigram_rows] > 1)
    trigram_stats = [
        _sum_by_group(bigram_ids[trigram_rows], weights, len(bigram_rows))[keep_mask]
        for weights in (None, trigram_counts)
    ]
    bigram_rows = bigram_rows[keep_mask]
    bigrams = [
        first[bigram_rows],
        second[bigram_rows],
        0 * bigram_rows,
        bigram_counts[keep_mask],
        first_counts[bigram_rows],
        salt_factors[bigram_rows],
        *trigram_stats,
    ]
    trigrams = [
        first[trigram_rows],
        second[trigram_rows],
        third[trigram_rows],
        trigram_counts,
        *[0 * trigram_rows] * 4,
    ]
    return bigrams, trigrams


def join_parts(
    n_shards: int, min_count: int, shard: int, ngrams: Columns
) -> RoutedKeys:
    """Merge partial bigram counts on their primary shard and replicate retained bigrams to all their salted shards."""
    partials, trigrams = _split_by_order(ngrams)
    first_indices, group_ids, counts = _sum_by_key(
        _pair_sort_key(partials.first, partials.second), partials.counts
    )
    bigrams = NGrams(*[column[first_indices] for column in partials])._replace(
        counts=counts,
        n_continued=_sum_by_group(group_ids, partials.n_continued),
        continued_counts=_sum_by_group(group_ids, partials.continued_counts),
    )
    n_replicas = bigrams.spreads * (counts >= min_count)
    shards = concat_ranges(np.full(len(n_replicas), shard), n_replicas) % n_shards
    return _route_ngrams(
        shards, [column.repeat(n_replicas) for column in bigrams], shard, trigrams
    )


@dataclass(frozen=True)
class ShardFiles:
    """Reads and writes the shards in ``folder``. A word belongs to shard ``(id - 1) % n_shards``."""

    folder: str
    n_shards: int

    def write_vocabulary(
        self, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[int, int]:
        """Sum counts by hash and write the vocabulary shard. Return its token count and distinct word count."""
        first_indices, _, totals = _sum_by_key(hashes, counts)
        # Frequent words get small ids, which are cheaper to store and shuffle.
        ranks = np.argsort(np.argsort(-totals, kind="stable"))
        self._write(
            "vocabulary",
            shard,
            [
                EliasFano.encode(hashes[first_indices]),
                *map(_values, (ranks + 1, totals)),
            ],
        )
        return int(totals.sum()), len(totals)

    def write_trie(
        self,
        discount: float,
        min_count: int,
        shard: int,
        triples: Iterator[Message],
        salted_counts: Iterator[Message],
    ) -> RoutedKeys:
        """Write a trie shard and return the number and total count of bigrams per first word, routed to its shard.

        A salted bigram is included in these totals only on its primary shard.
        """
        bigrams, trigrams = _merge_ngram_counts(min_count, triples, salted_counts)
        base = int(bigrams.second.max(initial=0)) + 1
        keys, order = np.unique(
            composite_sort_key(base, bigrams.first, bigrams.second), return_index=True
        )
        bigrams = NGrams(*[column[order] for column in bigrams])
        contexts = np.searchsorted(
            keys, composite_sort_key(base, trigrams.first, trigrams.second)
        )
        order = np.argsort(contexts, kind="stable")
        contexts = contexts[order]
        third_ids = trigrams.third[order]
        trigram_counts = trigrams.counts[order]
        roots, parents = np.unique(bigrams.first, return_inverse=True)
        levels = [
            EliasFano.encode(roots),
            *TrieLevel.encode(len(roots), parents, bigrams.second),
            *TrieLevel.encode(len(keys), contexts, third_ids),
        ]
        probabilities = [
            (bigrams.counts - discount) / bigrams.first_counts,
            1
            - (bigrams.continued_counts - discount * bigrams.n_continued)
            / bigrams.counts,
            (trigram_counts - discount) / bigrams.counts[contexts],
        ]
        self._write(
            "trie",
            shard,
            levels + [_values(quantise(level)) for level in probabilities],
        )
        is_primary = (
            primary_shards(bigrams.first, bigrams.second, self.n_shards) == shard
        )
        return (roots - 1) % self.n_shards, [
            roots,
            _sum_by_group(parents, is_primary),
            _sum_by_group(parents, is_primary * bigrams.counts),
        ]

    def write_backoffs(
        self, shard: int, bigram_stats: Columns, discount: float
    ) -> None:
        """Write each word's backoff weight: the probability mass not assigned to its retained bigrams.

        ``bigram_stats`` is the output of ``write_trie`` for this shard's words.
        """
        ids, n_retained, retained_counts = bigram_stats
        hashes, *values = self._read("vocabulary", shard)
        ranks, counts = (
            PackedInts(buffer)[1 + np.arange(len(EliasFano(hashes)))]
            for buffer in values
        )
        first_word_ranks = (ids - 1) // self.n_shards + 1
        n_bigrams, total = (
            np.bincount(first_word_ranks, column, len(ranks) + 1)[ranks]
            for column in (n_retained, retained_counts)
        )
        self._write(
            "backoff",
            shard,
            [_values(quantise(1 - (total - discount * n_bigrams) / counts))],
        )

    def vocabulary(self, shard: int, with_backoffs: bool) -> "Vocabulary":
        backoffs = self._read("backoff", shard) if with_backoffs else []
        return Vocabulary(
            shard, self.n_shards, self._read("vocabulary", shard) + backoffs
        )

    def backoffs_by_rank(self, shard: int) -> np.ndarray:
        """Return the quantised backoff weights of a shard's words, ordered by word id."""
        hashes, ranks, _, backoffs = self._read("vocabulary", shard) + self._read(
            "backoff", shard
        )
        positions = 1 + np.arange(len(EliasFano(hashes)))
        return PackedInts(backoffs)[positions[np.argsort(PackedInts(ranks)[positions])]]

    def trie(self, shard: int) -> "Trie":
        return Trie(self._read("trie", shard))

    def _write(self, kind: str, shard: int, buffers: Sequence[bytes]) -> None:
        """Write to a temporary file, then rename it. Retries are safe as every task attempt writes the same bytes."""
        file_system, path = self._locate(kind, shard)
        file_system.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        table = pa.table({"buffer": pa.array(buffers, pa.large_binary())})
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write(table)
        try:
            file_system.move(temp_path, path)
        except OSError:
            # HDFS cannot rename over an existing file, such as one committed by an earlier attempt.
            if not file_system.get_file_info(path).is_file:
                raise
            file_system.delete_file(temp_path)

    def _read(self, kind: str, shard: int) -> list[memoryview]:
        """Memory-map a locally mounted shard file. Files on remote storage cannot be mapped and are read instead."""
        file_system, path = self._locate(kind, shard)
        open_file = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        with open_file(path) as source:
            return [
                memoryview(value.as_buffer())
                for value in pa.ipc.open_file(source).read_all()["buffer"]
            ]

    def _locate(self, kind: str, shard: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            f"{self.folder}/{kind}/{shard}.arrow".replace("s3a://", "s3://")
        )


class Vocabulary:
    def __init__(self, shard: int, n_shards: int, buffers: Sequence[memoryview]):
        self._shard, self._n_shards = shard, n_shards
        self._hashes = EliasFano(buffers[0])
        self._values = [PackedInts(buffer) for buffer in buffers[1:]]

    def look_up(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return each word's id, count and, if loaded, quantised backoff weight. All are 0 for unknown words."""
        positions = self._hashes.find(hashes) + 1
        ranks, *other_columns = (values[positions] for values in self._values)
        return [
            np.where(
                ranks > 0, (ranks - 1) * self._n_shards + self._shard + 1, NO_WORD
            ),
            *other_columns,
        ]


class Trie:
    def __init__(self, buffers: Sequence[memoryview]):
        self._roots = EliasFano(buffers[0])
        self._bigrams = TrieLevel(*buffers[1:3])
        self._trigrams = TrieLevel(*buffers[3:5])
        self._values = [PackedInts(buffer) for buffer in buffers[5:]]

    def look_up(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> list[np.ndarray]:
        """Return each triple's quantised bigram probability, bigram backoff weight and trigram probability."""
        is_new_root = run_starts(first)
        is_new_bigram = run_starts(first, second)
        roots = self._roots.find(first[is_new_root])[is_new_root.cumsum() - 1]
        bigrams = self._bigrams.find(roots[is_new_bigram], second[is_new_bigram])[
            is_new_bigram.cumsum() - 1
        ]
        nodes = (bigrams, bigrams, self._trigrams.find(bigrams, third))
        return [
            values[positions + 1]
            for values, positions in zip(self._values, nodes, strict=True)
        ]


def _values(values: np.ndarray) -> bytes:
    """Pack values after a 0 sentinel. Readers index by position + 1, so a lookup miss (-1) returns 0."""
    return PackedInts.encode(np.append(0, values))


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by key in ascending order. Return each group's first row index, each row's group id and the group sums."""
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    return first_indices, group_ids, _sum_by_group(group_ids, counts)


def _sum_by_group(
    group_ids: np.ndarray, weights: np.ndarray | None, n_groups: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, weights, n_groups).astype(np.int64)


def _pair_sort_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return composite_sort_key(int(minor.max(initial=0)) + 1, major, minor)


def _split_by_order(ngrams: Columns) -> list[NGrams]:
    """Split n-grams into bigrams and trigrams, preserving row order."""
    is_bigram = NGrams(*ngrams).third == NO_WORD
    return [
        NGrams(*[column[mask] for column in ngrams]) for mask in (is_bigram, ~is_bigram)
    ]


def _merge_ngram_counts(
    min_count: int, triples: Iterator[Message], salted_counts: Iterator[Message]
) -> list[NGrams]:
    """Return a shard's bigrams and trigrams: aggregate its unsalted triples and append the ``join_parts`` output."""
    unsalted = _count_ngrams(
        min_count, concat_messages(map(_filter_unsalted, triples), N_TRIPLE_COLUMNS)
    )
    salted = _split_by_order(concat_messages(salted_counts, len(NGrams._fields)))
    return [
        NGrams(*map(np.append, *pair)) for pair in zip(unsalted, salted, strict=True)
    ]


def _filter_unsalted(triples: Message) -> Message:
    *_, salt_factors = triples.columns
    is_unsalted = salt_factors == 1
    return triples._replace(columns=[column[is_unsalted] for column in triples.columns])


def _route_ngrams(
    bigram_shards: np.ndarray, bigrams: Columns, trigram_shard: int, trigrams: Columns
) -> RoutedKeys:
    return np.append(bigram_shards, np.full(len(trigrams[0]), trigram_shard)), list(
        map(np.append, bigrams, trigrams)
    )
