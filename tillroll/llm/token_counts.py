"""Incremental token counting that avoids re-encoding whole documents after edits.

Byte-level BPE never merges across pre-tokens, and a pre-token always ends where whitespace follows non-whitespace.
Segments split at these boundaries can therefore be counted independently. Each document stores a segment tree
whose leaves cover short spans of pre-tokens and whose nodes hold character and token totals. An edit re-encodes
only the affected leaves and updates their ancestors.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, when

from tillroll.llm.edits import Edit, normalize_edits, apply_text_edits
from tillroll.llm.runs import run_offsets
from tillroll.llm.texts import (
    BoundedCache,
    prepare_arrow_batches,
    cache_per_worker,
    read_tokenizer_file,
    text_or_empty,
)

# Pre-tokenisation pattern for byte-level BPE vocabularies.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_WORDS_PER_LEAF = 32
_WORD_CACHE_SIZE = 1_000_000
_CHARS, _TOKENS = range(2)


class TokenCounter:
    """Counts tokens using the BPE ranks in a ``.tiktoken`` file. Special tokens are treated as ordinary text."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        ranks = read_tokenizer_file(spark, ranks_path, "byte_bpe_50k.tiktoken")
        self._encoder = cache_per_worker(spark, WordEncoder, ranks)

    def with_counts(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` (0 for null text) and ``token_tree``, which should be stored for incremental updates."""
        get_encoder = self._encoder

        @arrow_udf("array<long>")
        def build_trees(texts: pa.Array) -> pa.Array:
            return _trees_to_arrow(
                [SegmentTree.of_text(text, get_encoder()) for text in texts.to_pylist()]
            )

        return _with_token_count(
            prepare_arrow_batches(docs).withColumn(
                "token_tree", build_trees(text_or_empty())
            )
        )

    def apply_edits(self, docs: DataFrame) -> DataFrame:
        """Apply each row's ``edits`` to its ``text``, ``token_tree`` and ``n_tokens``, and add ``n_reencoded``.

        ``edits`` is an array of (``start``, ``end``, ``replacement``) structs with offsets into the original text;
        see ``edits.normalize_edits`` for their semantics. ``n_reencoded`` is the number of re-encoded characters.
        Rows without edits are unchanged; null text with edits is treated as an empty string.
        """
        get_encoder = self._encoder

        @arrow_udf("text string, token_tree array<long>, n_reencoded long")
        def apply_batch_edits(
            texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
        ) -> pa.Array:
            new_texts, new_trees, n_reencoded = [], [], []
            for text, nodes, raw_edits in zip(
                texts.fill_null("").to_pylist(),
                trees,
                edit_lists.to_pylist(),
                strict=True,
            ):
                edits = normalize_edits(raw_edits, len(text))
                tree = (
                    SegmentTree(np.array(nodes.values).reshape(-1, 2))
                    if nodes.is_valid
                    else None
                )
                new_trees.append(tree or SegmentTree.of_text(text, get_encoder()))
                n_reencoded.append(new_trees[-1].edit(text, edits, get_encoder()))
                new_texts.append(apply_text_edits(text, edits))
            columns = [
                pa.array(new_texts, pa.string()),
                _trees_to_arrow(new_trees),
                pa.array(n_reencoded, pa.int64()),
            ]
            return pa.StructArray.from_arrays(
                columns, ["text", "token_tree", "n_reencoded"]
            )

        has_edits = size("edits") > 0
        result = apply_batch_edits(
            when(has_edits, col("text")), when(has_edits, col("token_tree")), "edits"
        )
        updates = {
            name: when(has_edits, result[name]).otherwise(col(name))
            for name in ("text", "token_tree")
        }
        return _with_token_count(
            prepare_arrow_batches(docs).withColumns(
                {**updates, "n_reencoded": result.n_reencoded}
            )
        )


class WordEncoder:
    """Counts characters and tokens per word, where a word is a non-whitespace run plus its leading whitespace."""

    def __init__(self, ranks_data: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_data.splitlines())
        }
        # Pre-tokenise here because tiktoken's regex engine overflows its stack on very long runs.
        encode = tiktoken.Encoding(
            "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        pre_tokenise = regex.compile(PRE_TOKEN).findall
        self._counts = BoundedCache(
            lambda word: sum(map(len, map(encode, pre_tokenise(word)))),
            _WORD_CACHE_SIZE,
        )

    def measure(self, text: str) -> np.ndarray:
        """Return the character and token counts of each word."""
        words = _WORD.findall(text)
        sizes = [
            np.fromiter(map(size_fn, words), np.int64, len(words))
            for size_fn in (len, self._counts.__getitem__)
        ]
        return np.array(sizes).T


class SegmentTree:
    """Segment tree of character and token counts. Node 1 is the root; node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def of(cls, leaves: np.ndarray) -> SegmentTree:
        leaf_capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * leaf_capacity, 2), np.int64))
        tree._assign(leaf_capacity, leaves)
        return tree

    @classmethod
    def of_text(cls, text: str, encoder: WordEncoder) -> SegmentTree:
        return cls.of(_compute_leaf_sums(encoder.measure(text)))

    @property
    def n_tokens(self) -> int:
        return int(self.nodes[1, _TOKENS])

    def edit(self, text: str, edits: Sequence[Edit], encoder: WordEncoder) -> int:
        """Update counts for sorted, disjoint edits to ``text`` and return the number of re-encoded characters."""
        if self.nodes[1, _CHARS] != len(text):
            raise ValueError("The text has changed since its token tree was built")
        n_reencoded, oversized_ranges = 0, {}
        for first, last, start, stop, region_edits in self._regions(edits):
            word_sizes = encoder.measure(
                apply_text_edits(text, region_edits, start, stop)
            )
            n_reencoded += int(word_sizes[:, _CHARS].sum())
            self._assign(first, _compute_leaf_sums(word_sizes, last - first + 1))
            if len(word_sizes) > 2 * _WORDS_PER_LEAF * (last - first + 1):
                oversized_ranges[first, last] = _compute_leaf_sums(word_sizes)
        if oversized_ranges:
            self._make_room(oversized_ranges)
        return n_reencoded

    def _regions(
        self, edits: Sequence[Edit]
    ) -> list[tuple[int, int, int, int, list[Edit]]]:
        """Return the leaf ranges to re-encode, with their character offsets and edits.

        Each range extends at least one character past its edits on both sides, so the characters at its
        boundaries are unchanged and those remain valid pre-token boundaries.
        """
        regions = []
        for edit in edits:
            (first, start, _), (last, _, stop), region_edits = (
                self._leaf_at(edit[0] - 1),
                self._leaf_at(edit[1]),
                [],
            )
            if regions and first <= regions[-1][1]:
                first, _, start, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append((first, last, start, stop, region_edits))
        return regions

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and start and end offsets of the leaf containing ``position``, clamped to the text."""
        char_counts = self.nodes[:, _CHARS]
        position = min(max(position, 0), char_counts[1] - 1)
        node, start = 1, 0
        while 2 * node < len(char_counts):
            node *= 2
            if position >= start + char_counts[node]:
                node, start = node + 1, start + int(char_counts[node])
        return node, start, start + int(char_counts[node])

    def _assign(self, first: int, leaves: np.ndarray) -> None:
        nodes, stop = self.nodes, first + len(leaves)
        nodes[first:stop] = leaves
        while first > 1:
            first, stop = first // 2, (stop + 1) // 2
            nodes[first:stop] = (
                nodes[2 * first : 2 * stop : 2] + nodes[2 * first + 1 : 2 * stop : 2]
            )

    def _make_room(self, oversized_ranges: dict[tuple[int, int], np.ndarray]) -> None:
        """Rebuild the tree with more leaves for oversized ranges. Other counts are reused, so nothing is re-encoded."""
        parts, cursor = [], len(self.nodes) // 2
        for (first, last), leaves in oversized_ranges.items():
            parts += [self.nodes[cursor:first], leaves]
            cursor = last + 1
        leaves = np.concatenate([*parts, self.nodes[cursor:]])
        self.nodes = SegmentTree.of(leaves[leaves[:, _CHARS] > 0]).nodes


def _compute_leaf_sums(
    word_sizes: np.ndarray, n_leaves: int | None = None
) -> np.ndarray:
    """Sum word sizes over ``n_leaves`` even chunks, by default of up to ``_WORDS_PER_LEAF`` words each."""
    n_leaves = n_leaves or len(word_sizes) // _WORDS_PER_LEAF + 1
    prefix_sums = np.zeros((len(word_sizes) + 1, 2), np.int64)
    word_sizes.cumsum(axis=0, out=prefix_sums[1:])
    boundary_sums = prefix_sums[np.arange(n_leaves + 1) * len(word_sizes) // n_leaves]
    return boundary_sums[1:] - boundary_sums[:-1]


def _trees_to_arrow(trees: Sequence[SegmentTree]) -> pa.Array:
    flat = [tree.nodes.ravel() for tree in trees]
    return pa.ListArray.from_arrays(
        run_offsets(np.array([len(nodes) for nodes in flat])), np.concatenate(flat)
    )


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", col("token_tree")[2 + _TOKENS])
