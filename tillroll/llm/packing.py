"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Documents in the same duplicate cluster never share a bin, and each bin holds a limited number of chunks per source.
Chunks are hash-partitioned into shards of bounded size, so each shard is representative of the corpus regardless of
source or cluster skew. Each shard is packed best-fit decreasing: longest chunk first, into the tightest compatible bin.

Partially filled bins from all shards are then repartitioned and their chunks repacked, unless that would use more
bins. This repeats until they fit in a single shard or the shard count stops halving.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.rows import id_or_zero, write_and_reload
from tillroll.llm.texts import text_or_empty
from tillroll.operators.skew import join_dimension, repeat_rows, salted_join
from tillroll.session import materialize

_ITEM_FIELDS = {
    "doc_id": "long",
    "n_tokens": "long",
    "source": "string",
    "cluster": "string",
}
_PLACEMENT_FIELDS = {"bin_id": "long", "bin_offset": "long", "bin_is_full": "boolean"}


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    cluster: ColumnOrName | None = None,
    near_copies: JaccardJoin | None = None,
) -> DataFrame:
    """Pack documents with ``pack_items``, sizing each as its word count plus one end token.

    ``cluster`` identifies each document's duplicate cluster, such as its near-duplicate component. If omitted, texts
    that match case-insensitively form a cluster, together with any near-duplicates linked by ``near_copies``.
    """
    if cluster is not None and near_copies is not None:
        raise ValueError("give either cluster or near_copies")
    n_tokens = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")) + 1
    items = docs.select(
        "doc_id", n_tokens.alias("n_tokens"), "source", _cluster_key(cluster)
    )
    if near_copies is not None:
        joined = join_dimension(
            items, _merge_near_duplicate_clusters(docs, near_copies), "cluster", "left"
        )
        items = joined.withColumn("cluster", coalesce("merged", "cluster"))
    return pack_items(items, capacity, max_per_source)


def build_training_sequences(
    tokenised_docs: DataFrame,
    token_ids: ColumnOrName,
    eos_token_id: int,
    capacity: int = 2048,
    max_per_source: int = 4,
    cluster: ColumnOrName | None = None,
) -> DataFrame:
    """Pack tokenised documents as ``pack_documents`` does and return one training sequence per bin.

    Each row has a ``bin_id``, up to ``capacity`` unpadded ``input_ids``, and ``segments``: the ``bin_offset``,
    ``n_tokens``, ``doc_id`` and ``token_start`` of each chunk in order, from which attention masks can be built.
    ``eos_token_id`` is appended to every document, so null or empty ``token_ids`` yield just that token.
    """
    ids = array_append(coalesce(token_ids, array()), eos_token_id).alias("ids")
    docs = tokenised_docs.select(
        "doc_id", "source", _cluster_key(cluster), ids
    ).withColumn("ids_hash", xxhash64("ids"))
    # Materialise so that the tokenizer runs only once, even though lengths and ids are read separately.
    docs = write_and_reload(
        docs.select("*", id_or_zero(), F.size("ids").alias("n_tokens"))
    )
    join_keys = ["id_or_zero", "ids_hash"]
    placements = materialize(
        pack_items(docs, capacity, max_per_source, carried=join_keys)
    )

    def slice_chunk(start: Column) -> Column:
        return struct(
            start.cast("long").alias("token_start"),
            F.slice("ids", start + 1, capacity).alias("ids"),
        )

    chunks = docs.select(
        *join_keys, inline(transform(_piece_starts(capacity), slice_chunk))
    )
    placed_chunks = salted_join(
        placements, chunks.distinct(), [*join_keys, "token_start"]
    )
    segment = struct("bin_offset", "n_tokens", "doc_id", "token_start").alias("segment")
    bins = placed_chunks.groupBy("bin_id").agg(
        sort_array(collect_list(struct(segment, "ids"))).alias("held")
    )
    return bins.select(
        "bin_id",
        flatten("held.ids").alias("input_ids"),
        col("held.segment").alias("segments"),
    )


def pack_items(
    items: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    shard_pieces: int = 20_000,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Pack items (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity`` tokens.

    Only items longer than ``capacity`` are split, into full-size chunks and a remainder. The result has one row per
    chunk, with its ``token_start`` in the document, its own ``n_tokens``, its ``bin_id`` and its ``bin_offset``.
    Columns listed in ``carried`` are passed through.

    A null source or cluster never conflicts. An item with a null or non-positive length becomes one chunk of length 0.
    Duplicate rows are all packed. Ties are broken by column values, so the result does not depend on input order.
    """
    if min(capacity, max_per_source) < 1:
        raise ValueError("capacity and max_per_source must be positive")
    typed_items = items.select(
        [col(name).cast(dtype).alias(name) for name, dtype in _ITEM_FIELDS.items()]
        + list(carried)
    )
    item_counts = materialize(
        typed_items.withColumn("n_tokens", greatest("n_tokens", lit(0)))
        .groupBy(typed_items.columns)
        .count()
    )
    chunk_starts = _piece_starts(capacity)
    n_chunks = (
        item_counts.select(F.sum(col("count") * F.size(chunk_starts))).first()[0] or 1
    )
    n_shards = math.ceil(n_chunks / shard_pieces)

    exploded = repeat_rows(item_counts, "count", "copy").withColumn(
        "token_start", explode(chunk_starts)
    )
    chunks = exploded.select(
        "doc_id",
        "token_start",
        least(col("n_tokens") - col("token_start"), lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
        *carried,
        pmod(xxhash64(*exploded.drop("count").columns), lit(n_shards)).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("cluster", "doc_id", "source", "token_start", *carried)
        ]
        sorted_chunks = shard.sort_by(
            [("n_tokens", "descending"), *tie_breakers]
        ).drop_columns("shard")
        source_bits = _bits(sorted_chunks["source"].to_pylist())
        cluster_bits = _bits(sorted_chunks["cluster"].to_pylist())
        bins = OpenBins(capacity, max_per_source)
        bin_indices, offsets = zip(
            *map(
                bins.place,
                sorted_chunks["n_tokens"].to_pylist(),
                source_bits,
                cluster_bits,
            ),
            strict=True,
        )
        bin_indices = np.array(bin_indices)
        if "bin_id" in sorted_chunks.column_names:
            bin_ids = np.unique(sorted_chunks["bin_id"])
            if bin_indices.max() >= len(bin_ids):
                return sorted_chunks
            sorted_chunks = sorted_chunks.drop_columns(list(_PLACEMENT_FIELDS))
        else:
            bin_ids = (shard["shard"][0].as_py() << 32) + np.arange(
                bin_indices.max() + 1
            )
        is_full = (
            np.bincount(bin_indices, sorted_chunks["n_tokens"].to_numpy()) == capacity
        )
        placement_columns = [
            bin_ids[bin_indices],
            np.array(offsets),
            is_full[bin_indices],
        ]
        return pa.table(
            [*sorted_chunks.columns, *placement_columns],
            [*sorted_chunks.column_names, *_PLACEMENT_FIELDS],
        )

    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in [*chunks.drop("shard").dtypes, *_PLACEMENT_FIELDS.items()]
    )
    placements = chunks.groupBy("shard").applyInArrow(pack_shard, schema)
    full_bin_dfs = []
    should_repack = n_shards > 1
    while should_repack:
        placements = materialize(placements)
        full_bin_dfs.append(placements.filter("bin_is_full"))
        chunks_to_repack = placements.filter("NOT bin_is_full")
        prev_n_shards = n_shards
        n_shards = max(math.ceil(chunks_to_repack.count() / shard_pieces), 1)
        resharded = chunks_to_repack.withColumn(
            "shard", pmod(xxhash64("bin_id"), lit(n_shards))
        )
        placements = resharded.groupBy("shard").applyInArrow(pack_shard, schema)
        should_repack = 1 < n_shards <= prev_n_shards / 2
    return reduce(DataFrame.unionByName, full_bin_dfs, placements).drop("bin_is_full")


def _cluster_key(cluster_column: ColumnOrName | None) -> Column:
    return (
        F.hex(_text_hash()) if cluster_column is None else as_column(cluster_column)
    ).alias("cluster")


def _text_hash() -> Column:
    return xxhash64(lower(text_or_empty()))


def _merge_near_duplicate_clusters(
    docs: DataFrame, near_copies: JaccardJoin
) -> DataFrame:
    """Map each exact-duplicate ``cluster`` that has near-duplicates to its ``merged`` cluster.

    Texts are keyed by hash because ids may be null or duplicated. The join only case-folds ASCII letters, so one
    cluster may span several of its components, in which case those components are merged.
    """
    components = near_copies.components(
        docs.select(_text_hash().alias("doc_id"), "text")
    )
    roots = connected_components(components.select("doc_id", "component_id"))
    return write_and_reload(
        roots.select(F.hex("node").alias("cluster"), F.hex("root").alias("merged"))
    )


def _piece_starts(capacity: int) -> Column:
    return sequence(lit(0), greatest(col("n_tokens") - 1, lit(0)), lit(capacity))


@dataclass
class _Bin:
    number: int
    residual: int
    full_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


@dataclass
class _BinGroup:
    """Bins with the same residual capacity. Conflict bits shared by all of them let a search skip the whole group."""

    bins: list[_Bin] = field(default_factory=list)
    full_sources: int = -1
    clusters: int = -1

    def add(self, bin_: _Bin) -> None:
        self.bins.append(bin_)
        self.full_sources &= bin_.full_sources
        self.clusters &= bin_.clusters

    def take(self, source: int, cluster: int) -> _Bin | None:
        """Remove and return the most recently added compatible bin, or None if there is none."""
        if self.full_sources & source or self.clusters & cluster:
            return None
        full_sources = clusters = -1
        for index in reversed(range(len(self.bins))):
            bin_ = self.bins[index]
            if not (bin_.full_sources & source or bin_.clusters & cluster):
                return self.bins.pop(index)
            full_sources &= bin_.full_sources
            clusters &= bin_.clusters
        self.full_sources, self.clusters = full_sources, clusters
        return None


class OpenBins:
    """Bins indexed by residual capacity. Each source or cluster is a single-bit mask, or 0 if it cannot conflict."""

    def __init__(self, capacity: int, max_per_source: int):
        self._capacity = capacity
        self._max_per_source = max_per_source
        self._shelves = defaultdict(_BinGroup)
        # Bit r is set while at least one bin has residual capacity r.
        self._residuals = 0
        self._n_bins = 0

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting compatible bin, or a new one. Return the bin index and chunk offset."""
        bin_ = self._take_tightest(size, source, cluster) or self._open()
        offset = self._capacity - bin_.residual
        bin_.residual -= size
        bin_.clusters |= cluster
        bin_.pieces_by_source[source] += 1
        if bin_.pieces_by_source[source] == self._max_per_source:
            bin_.full_sources |= source
        self._shelves[bin_.residual].add(bin_)
        self._residuals |= 1 << bin_.residual
        return bin_.number, offset

    def _take_tightest(self, size: int, source: int, cluster: int) -> _Bin | None:
        candidate_mask = self._residuals >> size << size
        while candidate_mask:
            lowest_bit = candidate_mask & -candidate_mask
            residual = lowest_bit.bit_length() - 1
            if bin_ := self._shelves[residual].take(source, cluster):
                if not self._shelves[residual].bins:
                    del self._shelves[residual]
                    self._residuals ^= lowest_bit
                return bin_
            candidate_mask ^= lowest_bit
        return None

    def _open(self) -> _Bin:
        self._n_bins += 1
        return _Bin(self._n_bins - 1, self._capacity)


def _bits(values: Sequence[str | None]) -> list[int]:
    """Map each repeated non-null value to a unique bit and all others to 0, keeping bitmasks exact but compact."""
    repeated = [
        value
        for value, count in Counter(values).most_common()
        if count > 1 and value is not None
    ]
    bit_by_value = {value: 1 << index for index, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]
