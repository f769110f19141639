"""An exact Jaccard self-join on word n-grams using vertical partitioning (based on Rong et al., 2017).

The global shingle order is range-partitioned into balanced *fragments*, and every set is split at the same
boundaries. A pair's overlap is computed per fragment and then summed. Candidates are pruned before verification:

- Identical sets are deduplicated into one node, and a set with too many unique shingles cannot match any other.
- Two similar sets must share a shingle in their *prefixes*, so candidates come from the prefix posting lists.
- Each member of a posting list is first compared with the list's hub only. This connects a cluster of
  near-duplicates in linear time, and pairs within the same component can then be skipped.
- The first common shingle of two similar sets lies in a half-length prefix of the smaller set, making it a *core*
  member of that posting list. Texts that only share a long passage are therefore never paired.
- Members outside a posting list's largest component are compared with the list in tiles, using length, positional
  and bitmap filters. Each member's top candidates are verified first, with a growing limit until none remain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.components import connected_components
from tillroll.llm.rows import checkpoint_iteration, filter_by_decisions
from tillroll.llm.runs import (
    run_offsets,
    positions_in_runs,
    concat_ranges,
    run_lengths,
    run_starts,
)
from tillroll.llm.shingles import KEY_HASH_BITS, shingle_sets
from tillroll.operators.skew import join_dimension, salted_join
from tillroll.session import run_concurrently

_PAIR = ["left", "right"]
_BITMAP_BITS = 1024
_PARTNER_GROWTH = 16
_PAIRS_PER_SCREEN = 200_000


class SimilarPairs(NamedTuple):
    """The full join result. Documents with identical sets form a *class*, identified by its smallest ``doc_id``.

    ``pairs`` has one row per pair of similar classes: ``left_id`` < ``right_id``, ``n_common`` and ``n_union``.
    ``members`` has one row per document: ``doc_id``, ``class_id`` and ``n_links``, the number of documents it matches.
    """

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold_pct``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n`` words has one shingle;
    a text with no words has none and matches nothing. Shingles are compared by 57-bit hashes. The other settings
    only control partitioning: ``bucket_words`` is the number of shingles a task counts at a time.
    """

    n: int = 5
    threshold_pct: int = 80
    fragments: int = 4
    tile_members: int = 256
    bucket_words: int = 2_000_000

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold_pct <= 100:
            raise ValueError("n must be positive, and threshold_pct between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_hash`` for each document.

        ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags the row with that id.
        Null ids sort last. Rows with the same id and text get the same keep decision.
        """
        sets, classes, nodes = self._classes(docs)
        classes_with_root = _with_root(classes, self._connect(nodes))

        first_docs = classes_with_root.groupBy("root").agg(
            F.min("first").alias("first")
        )
        representatives = checkpoint_iteration(
            first_docs.selectExpr(
                "root", "first.doc_id AS first_id", "first.row_hash AS first_hash"
            )
        )
        labels = checkpoint_iteration(
            join_dimension(
                classes_with_root.select("root", "set_hash"), representatives, "root"
            )
        )
        is_singleton = isnull("root")
        return join_dimension(sets.drop("shared"), labels, "set_hash", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(is_singleton, col("doc_id"))
            .otherwise(col("first_id"))
            .alias("component_id"),
            (
                is_singleton | expr("doc_id <=> first_id AND row_hash = first_hash")
            ).alias("kept"),
            "row_hash",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unmodified row per component: the one with the smallest ``doc_id``."""
        return filter_by_decisions(docs, self.components(docs))

    def similar_pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return all similar pairs, with exact duplicates collapsed into one class.

        Ids are ordered as in ``components``, and duplicate rows are all counted. The cost scales with the output
        size, which is quadratic in a cluster of distinct near-duplicates. ``components`` finds the clusters
        without that cost.
        """
        sets, classes, nodes = self._classes(docs)
        postings, segments = self._index(nodes)
        active_postings = self._open_lists(
            postings, roots=nodes.selectExpr("node", "node AS root").limit(0)
        )
        edges = self._links(
            self._screened(active_postings, nodes, n_partners=math.inf), nodes, segments
        )
        labeled_edges = edges
        for side in ("left", "right"):
            side_classes = classes.select("node", "first", "n_rows").toDF(
                side, f"{side}_first", f"{side}_rows"
            )
            labeled_edges = salted_join(
                labeled_edges, side_classes, [side], probe=edges
            )
        labeled_edges = checkpoint_iteration(labeled_edges)

        endpoints = labeled_edges.selectExpr(
            "left AS node", "right_rows AS n_rows"
        ).union(labeled_edges.select("right", "left_rows"))
        degrees = endpoints.groupBy("node").agg(F.sum("n_rows").alias("n_partners"))
        labels = classes.join(degrees, "node", "left").selectExpr(
            "set_hash",
            "first.doc_id AS first_id",
            "n_rows - 1 + zeroifnull(n_partners) AS n_links",
        )
        members = join_dimension(
            sets.select("doc_id", "set_hash"),
            checkpoint_iteration(labels),
            "set_hash",
            "left",
        )
        return SimilarPairs(
            labeled_edges.selectExpr(
                "least(left_first, right_first).doc_id AS left_id",
                "greatest(left_first, right_first).doc_id AS right_id",
                "overlap AS n_common",
                "sizes - overlap AS n_union",
            ),
            members.selectExpr(
                "doc_id",
                "if(n_links IS NULL, doc_id, first_id) AS class_id",
                "zeroifnull(n_links) AS n_links",
            ),
        )

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's shingle set, the classes of identical sets that may match, and one set per class."""
        sets = shingle_sets(docs, self.n, self.threshold_pct, self.bucket_words)
        first_doc = F.min(
            struct(isnull("doc_id").alias("no_id"), "doc_id", "row_hash")
        ).alias("first")
        grouped_sets = sets.filter(size("shared") > 0).groupBy("set_hash")
        classes = checkpoint_iteration(
            grouped_sets.agg(
                F.min("node").alias("node"), first_doc, F.count("*").alias("n_rows")
            )
        )
        nodes = join_dimension(
            sets.select("node", "size", "shared"),
            classes.select("node"),
            "node",
            "left_semi",
        )
        return sets, classes, checkpoint_iteration(nodes)

    def _index(self, nodes: DataFrame) -> tuple[DataFrame, Column]:
        steps = partial(self._prefix_postings, nodes), partial(
            self._cut_into_fragments, nodes
        )
        return tuple(run_concurrently(nodes.sparkSession, *steps))

    def _connect(self, nodes: DataFrame) -> DataFrame:
        postings, segments = self._index(nodes)
        roots = connected_components(
            self._links(self._hub_pairs(postings), nodes, segments).select(_PAIR)
        )
        n_partners, has_more = 1, True
        while has_more:
            n_partners *= _PARTNER_GROWTH
            postings = self._open_lists(postings, roots)
            nodes = join_dimension(
                nodes,
                checkpoint_iteration(postings.select("node").distinct()),
                "node",
                "left_semi",
            )
            candidates = self._screened(postings, nodes, n_partners)
            has_more = candidates.select(F.max("has_more")).first()[0]
            if has_more is not None:
                roots = connected_components(
                    roots.union(self._links(candidates, nodes, segments).select(_PAIR))
                )
        return roots

    def _screened(
        self, postings: DataFrame, nodes: DataFrame, n_partners: float
    ) -> DataFrame:
        filter_fn = partial(_filter_candidates, self.threshold_pct, n_partners)
        return checkpoint_iteration(
            _tiles(postings, nodes).mapInArrow(
                filter_fn, "left long, right long, has_more boolean"
            )
        )

    def _prefix_postings(self, nodes: DataFrame) -> DataFrame:
        """Build a posting list for each ``shingle`` that occurs in the prefix of at least two sets.

        ``rest`` is the length of the set's suffix starting at that shingle. A list's ``hub`` is the set with the
        highest ratio of ``rest`` to ``size``, which the others most likely derive from.
        """
        min_overlap = ceil(col("size") * self.threshold_pct / 100)
        prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
        exploded = nodes.select(
            "node",
            "size",
            size("shared").alias("n_shared"),
            posexplode(prefix).alias("place", "shingle"),
        )
        postings = exploded.select(
            "shingle", "node", "size", (col("n_shared") - col("place")).alias("rest")
        )
        hub = F.max(struct(col("rest") / col("size"), "node", "size", "rest")).alias(
            "hub"
        )
        list_stats = (
            postings.groupBy("shingle")
            .agg(hub, F.count("*").alias("n"))
            .filter("n > 1")
        )
        hubs = list_stats.selectExpr(
            "shingle", "hub.node AS hub", "hub.size AS hub_size", "hub.rest AS hub_rest"
        )
        return checkpoint_iteration(salted_join(postings, hubs, ["shingle"]))

    def _hub_pairs(self, postings: DataFrame) -> DataFrame:
        is_candidate = _meets_threshold(
            self.threshold_pct, least("rest", "hub_rest"), col("size") + col("hub_size")
        )
        return (
            postings.filter(is_candidate)
            .filter("node != hub")
            .select("node", "hub")
            .toDF("left", "right")
        )

    def _cut_into_fragments(self, nodes: DataFrame) -> Column:
        """Return a column that splits each set into segments, with pivots that balance shingles across fragments."""
        bucket_shift = KEY_HASH_BITS - 4
        histogram = (
            nodes.select(explode("shared").alias("key"))
            .groupBy(shiftright("key", bucket_shift))
            .count()
        )
        bucket_ids, counts = np.array(sorted([(0, 0), *histogram.collect()])).T
        split_indices = np.searchsorted(
            counts.cumsum(),
            counts.sum() * np.arange(1, self.fragments) / self.fragments,
        )
        pivots = [0, *(bucket_ids[split_indices] << bucket_shift).tolist(), 2**63 - 1]

        def filter_key_range(low: int, high: int) -> Column:
            return F.filter("shared", lambda key: (key >= low) & (key < high))

        return array(*[filter_key_range(*bounds) for bounds in pairwise(pivots)])

    def _links(
        self, candidates: DataFrame, nodes: DataFrame, segments: Column
    ) -> DataFrame:
        """Return candidates whose summed fragment overlaps meet the threshold, with ``overlap`` and ``sizes``."""
        fragment = explode(sequence(lit(0), lit(self.fragments - 1)))
        pairs = pair_segments = checkpoint_iteration(
            candidates.select(_PAIR).distinct()
        ).withColumn("fragment", fragment)
        node_segments = nodes.select("node", "size", posexplode(segments))
        for side in ("right", "left"):
            side_segments = node_segments.toDF(
                side, f"{side}_size", "fragment", f"{side}_keys"
            )
            pair_segments = salted_join(
                pair_segments, side_segments, [side, "fragment"], probe=pairs
            )
        overlaps = pair_segments.groupBy(
            "left", "right", (col("left_size") + col("right_size")).alias("sizes")
        ).agg(F.sum(size(array_intersect("left_keys", "right_keys"))).alias("overlap"))
        is_match = _meets_threshold(self.threshold_pct, col("overlap"), col("sizes"))
        return checkpoint_iteration(overlaps.filter(is_match))

    def _open_lists(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Select posting lists that have a core member and span multiple components, and hash members into strips.

        Lists with identical members are deduplicated to the first one, since its bounds are the loosest.
        """
        is_core = _meets_threshold(
            self.threshold_pct, col("rest"), 2 * col("size")
        ).alias("is_core")
        postings_with_root = _with_root(
            postings.select("shingle", "node", "size", "rest", is_core), roots
        )
        fingerprints = {
            f"members_{seed}": xxhash64(lit(seed), "node") for seed in range(2)
        }
        component_stats = postings_with_root.groupBy("shingle", "root").agg(
            F.count("*").alias("n"),
            count_if("is_core").alias("n_core"),
            *[bit_xor(value).alias(name) for name, value in fingerprints.items()],
        )
        list_stats = component_stats.groupBy("shingle").agg(
            F.max(struct("n", "n_core", "root")).alias("largest"),
            *[F.sum(name).alias(name) for name in ("n", "n_core")],
            *[bit_xor(name).alias(name) for name in fingerprints],
        )
        by_fingerprint = list_stats.filter("n > largest.n AND n_core > 0").groupBy(
            *fingerprints
        )
        active_lists = by_fingerprint.agg(
            F.min(struct("shingle", "n", "n_core", "largest")).alias("first")
        ).select("first.*")
        strip_columns = self._strips()
        members = join_dimension(
            postings_with_root, checkpoint_iteration(active_lists), "shingle"
        ).withColumns(strip_columns)
        return checkpoint_iteration(
            members.select(*postings_with_root.columns, *strip_columns)
        )

    def _strips(self) -> dict[str, Column]:
        """Return columns for a member's ``strip`` (hash bucket) and the range of strips to compare it with.

        Strips are numbered across four categories: core and non-core members outside the list's largest component,
        then non-core and core members inside it. The first category is compared with its own strip and all later
        ones; the second is compared with the last category only.
        """
        in_largest = col("root") == col("largest.root")
        is_core = col("is_core")
        category = (
            when(~in_largest & is_core, 0)
            .when(~in_largest, 1)
            .when(~is_core, 2)
            .otherwise(3)
        )
        n_largest_core = col("largest.n_core")
        n_largest_non_core = expr("largest.n - largest.n_core")
        counts = [
            col("n_core") - n_largest_core,
            expr("n - n_core") - n_largest_non_core,
            n_largest_non_core,
            n_largest_core,
        ]
        offsets = array(
            *accumulate(
                (ceil(count / self.tile_members) for count in counts), initial=lit(0)
            )
        )
        strip = offsets[category] + pmod(
            xxhash64("node"), offsets[category + 1] - offsets[category]
        )
        first_strip = when(category == 0, strip).when(category == 1, offsets[3])
        return {
            "strip": strip,
            "first_strip": first_strip,
            "last_strip": offsets[4] - 1,
        }


def _meets_threshold(
    threshold_pct: int, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Check whether two sets with the given overlap and combined size meet the Jaccard threshold."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_dimension(df, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _tiles(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per pair of strips to compare: the probe side in ``askers`` and the other in ``members``."""
    bitmap = arrow_udf(_build_bitmaps, "array<long>")("shared").alias("bitmap")
    enriched = postings.join(
        nodes.select("node", size("shared").alias("n_shared"), bitmap), "node"
    )
    members = collect_list(
        struct("node", "root", "size", "rest", "n_shared", "bitmap")
    ).alias("members")
    strips = checkpoint_iteration(
        enriched.groupBy("shingle", "strip", "first_strip", "last_strip").agg(members)
    )
    target_strip = explode(sequence("first_strip", "last_strip")).alias("strip")
    probes = strips.filter("first_strip <= last_strip").select(
        "shingle", target_strip, col("members").alias("askers")
    )
    return probes.join(strips, ["shingle", "strip"]).select("askers", "members")


def _build_bitmaps(sets: pa.Array) -> pa.Array:
    """Build an XOR bitmap per set. The Hamming distance is a lower bound on the size of the symmetric difference."""
    n_words = _BITMAP_BITS // 64
    bits = (
        pc.list_parent_indices(sets).to_numpy() * _BITMAP_BITS
        + sets.flatten().to_numpy() % _BITMAP_BITS
    )
    words = np.zeros(len(sets) * n_words, np.int64)
    np.bitwise_xor.at(words, bits // 64, 1 << (bits % 64))
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1) * n_words, words)


def _filter_candidates(
    threshold_pct: int, n_partners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each probe in each tile, yield the top ``n_partners`` members of other components that pass all filters."""
    for batch in batches:
        left = _fields(batch["askers"])
        right = _fields(batch["members"])
        tile_ids = pc.list_parent_indices(batch["askers"]).to_numpy()
        widths = pc.list_value_length(batch["members"]).to_numpy()
        for probes in np.array_split(
            np.arange(len(tile_ids)),
            math.ceil(widths[tile_ids].sum() / _PAIRS_PER_SCREEN),
        ):
            left_idx = np.repeat(probes, widths[tile_ids[probes]])
            right_idx = concat_ranges(
                run_offsets(widths)[tile_ids[probes]], widths[tile_ids[probes]]
            )
            size_sum = left["size"][left_idx] + right["size"][right_idx]
            min_suffix = np.minimum(left["rest"][left_idx], right["rest"][right_idx])
            eligible = (
                left["root"][left_idx] != right["root"][right_idx]
            ) & _meets_threshold(threshold_pct, min_suffix, size_sum)
            left_idx = left_idx[eligible]
            right_idx = right_idx[eligible]
            size_sum = size_sum[eligible]

            hamming = np.bitwise_count(
                left["bitmap"][left_idx] ^ right["bitmap"][right_idx]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = (
                left["n_shared"][left_idx] + right["n_shared"][right_idx] - hamming
            ) // 2
            eligible = np.flatnonzero(
                _meets_threshold(threshold_pct, max_overlap, size_sum)
            )
            ranked = eligible[np.lexsort([hamming[eligible], left_idx[eligible]])]
            ranks = positions_in_runs(run_lengths(run_starts(left_idx[ranked])))
            selected = ranked[ranks < n_partners]
            pairs = np.unique(
                np.sort(
                    [
                        left["node"][left_idx[selected]],
                        right["node"][right_idx[selected]],
                    ],
                    axis=0,
                ),
                axis=1,
            )
            has_more = np.full(pairs.shape[1], len(selected) < len(eligible))
            yield pa.record_batch(
                {"left": pairs[1], "right": pairs[0], "has_more": has_more}
            )


def _fields(strips: pa.Array) -> dict[str, np.ndarray]:
    members = strips.flatten()
    names = ("node", "root", "size", "rest", "n_shared")
    bitmaps = (
        members.field("bitmap")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )
    return {name: members.field(name).to_numpy().astype(np.int64) for name in names} | {
        "bitmap": bitmaps
    }
