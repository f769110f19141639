"""Exact top-k maximum inner product search, with both queries and data indexed by cover trees.

Each side is split into partitions of bounded size, and one tree per partition is built and materialised. Before any
trees are shuffled, the dual-tree traversal starts on their *summaries* (``outline``), a few dozen upper nodes each:

1. Each query summary node selects its highest-scoring data tree. Searching those trees gives initial k-th scores.
2. Any other tree pair is searched only if the bound for a node pair reaches that query node's lowest k-th score.

Each task searches one query tree against a batch of data trees (a ``lane``). Scores from one tree prune the next, and
only ``k`` rows per query and lane are shuffled to the merge.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions import constant_array
from tillroll.llm.cover_tree import (
    HIGHEST,
    LOWEST,
    Balls,
    CoverTree,
    TopKSearch,
    padded_inner_products,
)
from tillroll.llm.runs import run_offsets, positions_in_runs
from tillroll.operators.ranking import top_per_group
from tillroll.operators.skew import salted_join
from tillroll.session import run_concurrently, materialize, shuffle_partitions

_PAIR = ["query_tree", "data_tree"]
_HITS = ["query_tree", "query_place", "query_id", "vec_id", "score"]
_OUTLINE_NODES, _OUTLINES_PER_BLOCK = 64, 128
_GUIDE_ROWS_PER_TREE, _GUIDE_LEAF_SIZE = 32, 2


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``, clipped to a long.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    vector = transform(
        values, lambda x: floor(greatest(least(x * scale, lit(HIGHEST)), lit(LOWEST)))
    )
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


class _Forest(NamedTuple):
    """Serialised trees as (``number``, ``tree``) rows. Query rows may also have ``last_hits``, the k-th hits so far."""

    trees: DataFrame
    n_trees: int


class _TreeSummary(NamedTuple):
    number: int
    balls: Balls
    worst_scores: np.ndarray


@dataclass(frozen=True)
class DualTreeSearch:
    """Dual-tree top-k search. Only ``k`` and ``exclude_own_id`` affect results; other settings control partitioning.

    Each tree holds about ``tree_rows`` rows. Partition boundaries come from a sample of at most ``tree_rows`` rows.
    """

    k: int = 20
    exclude_own_id: bool = True
    leaf_size: int = 96
    tree_rows: int = 8192
    trees_per_lane: int = 8

    def top_k(self, queries: DataFrame, data: DataFrame) -> DataFrame:
        """Return each query's top-k inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need a ``vec_id`` and an integer ``vector``; rows with a null in either are dropped. Ties go
        to the smaller id. Shorter vectors are zero-padded, and scores are clipped to the long range. Queries are
        deduplicated, whereas a duplicate data row can be returned once per occurrence.
        """
        sides = _filter_valid_vectors(queries).distinct(), _filter_valid_vectors(data)
        query_forest, data_forest = run_concurrently(
            data.sparkSession, *[partial(self._forest, side) for side in sides]
        )
        candidates = _compare_summaries(
            query_forest,
            data_forest,
            _find_best_trees,
            "query_tree long, node long, data_tree long, promise double",
        )
        best_trees = candidates.groupBy("query_tree", "node").agg(
            max_by("data_tree", "promise").alias("data_tree")
        )
        initial_pairs = materialize(best_trees.select(_PAIR).distinct())
        initial_hits = materialize(
            self._best(self._search(initial_pairs, query_forest, data_forest))
        )

        kth_hits = collect_list(struct("query_place", "score", "vec_id")).alias(
            "last_hits"
        )
        thresholds = (
            initial_hits.filter(col("rank") == self.k)
            .groupBy(col("query_tree").alias("number"))
            .agg(kth_hits)
        )
        query_forest = query_forest._replace(
            trees=materialize(query_forest.trees.join(thresholds, "number", "left"))
        )
        unpruned = _compare_summaries(
            query_forest,
            data_forest,
            _find_unpruned_pairs,
            "query_tree long, data_tree long",
        )
        extra_hits = self._search(
            materialize(unpruned.join(initial_pairs, _PAIR, "left_anti")),
            query_forest,
            data_forest,
        )
        return self._best(initial_hits.select(_HITS).union(extra_hits)).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _forest(self, df: DataFrame) -> _Forest:
        """Range-partition rows by their cell in a sample tree, splitting hot cells, and build a tree per partition.

        Small inputs get more partitions than their size requires, so there are enough tree pairs for all shuffle tasks.
        """
        n_rows = max(df.count(), 1)
        leaf_size = self.leaf_size
        n_trees = max(
            math.ceil(n_rows / self.tree_rows),
            min(_min_partitions(df), n_rows // leaf_size + 1),
        )
        n_cells = min(_GUIDE_ROWS_PER_TREE * n_trees, self.tree_rows)
        sample = df.sample(min(n_cells / n_rows, 1.0), seed=0).limit(n_cells).toArrow()
        with_cells = materialize(df.withColumn("cell", _assign_cell(sample)))

        counts = dict(with_cells.groupBy("cell").count().collect())
        offsets = constant_array(
            run_offsets([counts.get(cell, 0) for cell in range(n_cells)]).tolist(),
            "bigint",
        )
        start = offsets[col("cell")]
        end = offsets[col("cell") + 1]
        position = start + pmod(xxhash64(monotonically_increasing_id()), end - start)
        with_tree_ids = with_cells.select(
            "vec_id", "vector", floor(position / n_rows * n_trees).alias("number")
        )

        def build_tree_row(group: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "number": group["number"][:1],
                    "tree": [pickle.dumps(tuple(_build_tree(group, leaf_size)))],
                }
            )

        groups = with_tree_ids.repartition(
            min(n_trees, shuffle_partitions(df)), "number"
        ).groupBy("number")
        return _Forest(
            materialize(
                groups.applyInArrow(build_tree_row, "number long, tree binary")
            ),
            n_trees,
        )

    def _search(
        self, pairs: DataFrame, query_forest: _Forest, data_forest: _Forest
    ) -> DataFrame:
        k, exclude_own_id = self.k, self.exclude_own_id

        def search_lane(queries: pa.Table, lane: pa.Table) -> pa.Table:
            (row,) = queries.to_pylist()
            query_tree, search = _restore_search(row, k, exclude_own_id)
            for data_tree in lane["tree"]:
                search.visit(CoverTree(*pickle.loads(data_tree.as_buffer())))
            query_indices = np.nonzero(search.filled)[0]
            hit_columns = [
                query_tree.ids[query_indices],
                search.ids[search.filled],
                search.scores[search.filled],
            ]
            return pa.table(
                [
                    np.full(len(query_indices), row["query_tree"]),
                    query_indices,
                    *hit_columns,
                ],
                _HITS,
            )

        trees_per_lane = min(
            self.trees_per_lane, math.ceil(data_forest.n_trees / _min_partitions(pairs))
        )
        lane_pairs = pairs.withColumn("lane", floor(col("data_tree") / trees_per_lane))
        tasks = lane_pairs.select("query_tree", "lane").distinct()
        # Serialised tree rows are far larger than the planner estimates, so neither side may be broadcast.
        queries = tasks.join(
            query_forest.trees.withColumnRenamed("number", "query_tree").hint("merge"),
            "query_tree",
        )
        lanes = salted_join(
            lane_pairs,
            data_forest.trees.withColumnRenamed("number", "data_tree").hint("merge"),
            ["data_tree"],
        )
        n_tasks = query_forest.n_trees * math.ceil(data_forest.n_trees / trees_per_lane)
        schema = ", ".join(f"{name} long" for name in _HITS)
        return _cogroup_apply(
            queries, lanes, tasks.columns, n_tasks, search_lane, schema
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        return top_per_group(
            hits, ["query_tree", "query_place"], [desc("score"), "vec_id"], self.k
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _min_partitions(df: DataFrame) -> int:
    return math.ceil(math.sqrt(shuffle_partitions(df)))


def _to_points(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    points = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    points[np.repeat(np.arange(len(lengths)), lengths), positions_in_runs(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return points


def _build_tree(table: pa.Table, leaf_size: int) -> CoverTree:
    return CoverTree.build(
        table["vec_id"].to_numpy(),
        _to_points(table["vector"].combine_chunks()),
        leaf_size,
    )


def _assign_cell(sample: pa.Table) -> Column:
    """Return each vector's cell in a tree built on ``sample``: an index below the sample size, or 0 if it is empty."""
    if not len(sample):
        return lit(0)
    sample_tree = _build_tree(sample, _GUIDE_LEAF_SIZE)

    @arrow_udf("long")
    def find_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(sample_tree.locate(_to_points(vectors)))

    return find_cells("vector")


def _restore_search(
    row: dict, k: int, exclude_own_id: bool
) -> tuple[CoverTree, TopKSearch]:
    tree = CoverTree(*pickle.loads(row["tree"]))
    search = TopKSearch(tree, k, exclude_own_id)
    if kth_hits := row.get("last_hits"):
        search.require(*np.array([list(hit.values()) for hit in kth_hits]).T)
    return tree, search


def _cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    n_groups: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` per cogroup. A fixed partition count stops Spark coalescing small but compute-heavy partitions."""
    n_tasks = min(n_groups, shuffle_partitions(left))
    # Re-alias the columns to avoid ambiguous keys when both sides derive from the same DataFrame.
    sides = left, right.toDF(*right.columns)
    left_groups, right_groups = (
        side.repartition(n_tasks, *keys).groupBy(keys) for side in sides
    )
    return left_groups.cogroup(right_groups).applyInArrow(func, schema)


def _compare_summaries(
    query_forest: _Forest,
    data_forest: _Forest,
    compare: Callable[[_TreeSummary, list[_TreeSummary]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of a query tree summary and a block of data tree summaries."""

    def assign_blocks(forest: _Forest, block_col: str, other_col: str) -> DataFrame:
        summaries = forest.trees.mapInArrow(
            _summarise_trees, "number long, outline binary"
        )
        other_blocks = explode(sequence(lit(0), lit(n_blocks[other_col] - 1)))
        return summaries.select(
            "*",
            (col("number") % n_blocks[block_col]).cast("int").alias(block_col),
            other_blocks.alias(other_col),
        )

    def compare_blocks(queries: pa.Table, data: pa.Table) -> pa.Table:
        block = list(_deserialise_summaries(data))
        results = [
            compare(summary, block)
            for summary in _deserialise_summaries(queries)
            if block
        ]
        return pa.concat_tables(results) if results else pa.table({})

    sides = {"query_block": query_forest, "data_block": data_forest}
    n_blocks = {
        name: math.ceil(forest.n_trees / _OUTLINES_PER_BLOCK)
        for name, forest in sides.items()
    }
    left = assign_blocks(query_forest, "query_block", "data_block")
    right = assign_blocks(data_forest, "data_block", "query_block")
    return _cogroup_apply(
        left, right, list(sides), math.prod(n_blocks.values()), compare_blocks, schema
    )


def _summarise_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        tree, search = _restore_search(row, k=1, exclude_own_id=False)
        nodes = tree.outline(_OUTLINE_NODES)
        summary = pickle.dumps(
            (*tree.balls(nodes), np.array([search.worst(node) for node in nodes]))
        )
        yield pa.record_batch({"number": [row["number"]], "outline": [summary]})


def _deserialise_summaries(table: pa.Table) -> Iterator[_TreeSummary]:
    for row in table.to_pylist():
        *balls, worst_scores = pickle.loads(row["outline"])
        yield _TreeSummary(row["number"], Balls(*balls), worst_scores)


def _find_best_trees(queries: _TreeSummary, block: list[_TreeSummary]) -> pa.Table:
    """For each query node, find the data tree with the highest centre-to-centre inner product."""
    scores = np.array(
        [
            padded_inner_products(queries.balls.centres, data.balls.centres).max(axis=1)
            for data in block
        ]
    )
    best_trees = np.array([data.number for data in block])[scores.argmax(axis=0)]
    columns = [
        np.full(len(best_trees), queries.number),
        np.arange(len(best_trees)),
        best_trees,
        scores.max(axis=0),
    ]
    return pa.table(columns, ["query_tree", "node", "data_tree", "promise"])


def _find_unpruned_pairs(queries: _TreeSummary, block: list[_TreeSummary]) -> pa.Table:
    unpruned = [
        data.number
        for data in block
        if (queries.balls.bounds(data.balls).T >= queries.worst_scores).any()
    ]
    return pa.table(
        [np.full(len(unpruned), queries.number), np.array(unpruned, np.int64)], _PAIR
    )
