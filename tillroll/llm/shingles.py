"""Build each document's set of word shingles, sorted in a global order with rare shingles first.

A shingle's sort *key* is the bit length of its document frequency, followed by 57 bits of its hash. Shingles
that occur in only one document cannot contribute to an overlap, so they are counted but not stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tillroll.llm import blocks
from tillroll.llm.blocks import (
    Block,
    Columns,
    RoutedKeys,
    Message,
    mix64,
    concat_messages,
)
from tillroll.llm.rows import scratch, checkpoint_and_clean
from tillroll.llm.runs import (
    run_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    run_sums,
)

KEY_HASH_BITS = 57
_SHINGLE_SET_SCHEMA = (
    "doc_id long, row_hash long, size long, set_hash binary, shared array<long>"
)
# Shingles are counted by a truncated hash, with a collision rate of about 1 in 2**10. A collision can only move
# a shingle later in the order, consistently across documents, so results are unaffected.
_SPARE_BITS = 10


def shingle_sets(
    docs: DataFrame, n: int, min_shared_pct: int, bucket_words: int
) -> DataFrame:
    """Return one row per document: a unique ``node``, ``doc_id``, ``row_hash``, set ``size`` and ``set_hash``.

    ``shared`` holds the sorted keys of the shingles that also occur in other documents. It is left empty if they
    make up less than ``min_shared_pct`` of the set, since no other set can then reach that similarity.
    """
    with scratch(blocks.build_word_blocks(docs)) as word_blocks:
        n_buckets = blocks.bucket_count(word_blocks, bucket_words)
        shingler = _Shingler(
            n,
            min_shared_pct,
            n_buckets,
            (n_buckets * bucket_words).bit_length() + _SPARE_BITS,
        )
        frequencies = blocks.ask(
            word_blocks, n_buckets, shingler.count, _lookup_frequency_classes
        )
        sets = blocks.join_responses(
            word_blocks, frequencies, shingler.order, _SHINGLE_SET_SCHEMA
        )
        return checkpoint_and_clean(
            sets.withColumn("node", monotonically_increasing_id())
        )


@dataclass(frozen=True)
class _Shingler:
    n: int
    min_shared_pct: int
    n_buckets: int
    count_bits: int

    def count(self, block: Block) -> RoutedKeys:
        """Return the block's truncated hashes and their document frequencies, range-partitioned into buckets."""
        hashes = np.sort(self._shortened(self._sets(block)[1]))
        is_start = run_starts(hashes)
        bucket_width = (1 << min(self.count_bits, KEY_HASH_BITS)) // self.n_buckets + 1
        return hashes[is_start] // bucket_width, [
            hashes[is_start],
            run_lengths(is_start),
        ]

    def order(self, block: Block, responses: list[Message]) -> pa.RecordBatch:
        sizes, hashes = self._sets(block)
        freq_classes = concat_messages(responses, 1)[0][
            np.unique(self._shortened(hashes), return_inverse=True)[1]
        ]
        n_shared = run_sums((freq_classes > 1).astype(np.int64), sizes)
        n_shared[100 * n_shared < self.min_shared_pct * sizes] = 0
        keys = (freq_classes << KEY_HASH_BITS | hashes)[
            (freq_classes > 1) & np.repeat(n_shared > 0, sizes)
        ]
        for doc_keys in _split_by_lengths(keys, n_shared):
            doc_keys.sort()
        set_hashes = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in _split_by_lengths(hashes, sizes)
        ]
        shared = pa.ListArray.from_arrays(run_offsets(n_shared), keys)
        names = [*block.documents.column_names, "size", "set_hash", "shared"]
        return pa.record_batch(
            [*block.documents.columns, sizes, set_hashes, shared], names
        )

    def _sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each shingle set and a flat array of hashes, sorted within each set."""
        lengths, codes, word_hashes = block.columns
        # Zero-pad each text so that one with fewer than n words still yields a single, shorter shingle.
        starts = run_offsets(lengths + self.n)
        words = np.zeros(starts[-1] + self.n, np.uint64)
        words[concat_ranges(starts[:-1], lengths)] = word_hashes[codes]
        window_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.n):
            window_hashes = mix64(
                window_hashes + words[offset : offset + len(window_hashes)]
            )
        n_shingles = np.maximum(lengths - self.n + 1, lengths > 0)
        hashes = (
            window_hashes[concat_ranges(starts[:-1], n_shingles)]
            >> (64 - KEY_HASH_BITS)
        ).view(np.int64)
        for doc_hashes in _split_by_lengths(hashes, n_shingles):
            doc_hashes.sort()
        is_start = run_starts(hashes, np.repeat(np.arange(len(lengths)), n_shingles))
        return run_sums(is_start.astype(np.int64), n_shingles), hashes[is_start]

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> max(KEY_HASH_BITS - self.count_bits, 0)


def _lookup_frequency_classes(
    bucket: int, questions: Iterator[Message]
) -> Iterator[Columns]:
    messages = list(questions)
    hashes, counts = concat_messages(messages, 2)
    group_ids = np.unique(hashes, return_inverse=True)[1]
    freq_classes = np.frexp(np.bincount(group_ids, counts))[1][group_ids]
    responses = _split_by_lengths(
        freq_classes, np.array([len(message.columns[0]) for message in messages])
    )
    return ([response] for response in responses)


def _split_by_lengths(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return np.split(values, run_offsets(lengths)[1:-1])
