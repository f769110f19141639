import math
import random

import numpy as np

from tests.comparison import assert_matches_sql
from tests.llm.corpora import sorted_rows, with_conflicting_columns
from tillroll.llm import queries, queries_sql, vector_search
from tillroll.llm.cover_tree import HIGHEST, LOWEST, CoverTree, TopKSearch
from tillroll.llm.vector_search import DualTreeSearch, quantise
from tillroll.session import create_small_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(query_rows, corpus_rows, k):
    hits = []
    for query_id, query in set(query_rows):
        dot_products = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in corpus_rows
        ]
        ranked = sorted(
            (-min(max(score, LOWEST), HIGHEST), vec_id)
            for score, vec_id in dot_products
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def make_clustered_points(rng, n_points):
    centres = np.random.default_rng(0).normal(0, 100, (40, 12))
    return (
        centres[rng.integers(40, size=n_points)] + rng.normal(0, 4, (n_points, 12))
    ).astype(np.int64)


def test_cover_tree_satisfies_covering_partition_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(3000),
        make_clustered_points(np.random.default_rng(1), 3000),
        leaf_size=8,
    )
    assert sorted(tree.ids) == list(range(3000))
    for node in np.arange(len(tree.radii))[:, None]:
        distances = np.linalg.norm(
            tree.points[tree.members(node)] - tree.centres[node], axis=1
        )
        assert distances.min() == 0 and distances.max() <= tree.radii[node] + 1e-9
        if len(children := tree.children(node)):
            assert list(tree.members(children)) == list(tree.members(node))
            sibling_distances = np.linalg.norm(
                tree.centres[children, None] - tree.centres[children], axis=2
            )
            assert (
                sibling_distances[np.triu_indices(len(children), 1)].min()
                > tree.radii[node] / 1.3
            )


def test_prunes_most_clustered_vector_pairs_without_losing_recall():
    rng = np.random.default_rng(2)
    query_points = make_clustered_points(rng, 1000)
    corpus_points = make_clustered_points(rng, 20_000)
    tree = CoverTree.build(np.arange(1000), query_points, 32)
    search = TopKSearch(tree, k=5, exclude_own_id=False)
    for ids in np.split(np.arange(20_000), 2):
        search.visit(CoverTree.build(ids, corpus_points[ids], 32))
    assert (
        search.ids == np.argsort(-(tree.points @ corpus_points.T), kind="stable")[:, :5]
    ).all()
    assert search.n_scored < 0.2 * 1000 * 20_000


def test_matches_brute_force_across_trees_with_ties_and_edge_cases(spark):
    rng = random.Random(3)
    rows = [
        (n, [0.5] * 4 if n % 3 == 0 else [rng.randint(-8, 8) / 128 for _ in range(4)])
        for n in range(600)
    ]
    rows += [
        (600, []),
        (605, [1.0]),
        (610, [1.0] * 6),
        (615, [2.0**40] * 4),
        (620, [-(2.0**100)] * 4),
        *rows[:11],
    ]
    invalid_rows = [
        (None, [1.0] * 4),
        (700, None),
        (705, [1.0, None]),
        (710, [math.nan]),
        (715, [-math.inf]),
    ]
    vectors = with_conflicting_columns(
        quantise(
            with_conflicting_columns(
                create_small_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA)
            )
        )
    )
    search = DualTreeSearch(k=7, leaf_size=4, tree_rows=50, trees_per_lane=5)
    quantised_rows = [
        (vec_id, tuple(max(math.floor(64 * x), LOWEST) for x in vector))
        for vec_id, vector in rows
    ]
    expected = brute_force_top_k(
        [row for row in quantised_rows if row[0] % 5 == 0], quantised_rows, 7
    )
    assert sorted_rows(
        search.top_k(vectors.filter("vec_id % 5 = 0"), vectors)
    ) == sorted_rows(expected)


def test_prunes_most_tree_pairs_for_clustered_vectors(spark, monkeypatch):
    pair_fractions = []
    original_search = DualTreeSearch._search

    def search_spy(self, pairs, query_forest, corpus_forest):
        pair_fractions.append(
            pairs.count() / (query_forest.n_trees * corpus_forest.n_trees)
        )
        return original_search(self, pairs, query_forest, corpus_forest)

    monkeypatch.setattr(DualTreeSearch, "_search", search_spy)
    monkeypatch.setattr(vector_search, "_OUTLINES_PER_BLOCK", 7)
    points = make_clustered_points(np.random.default_rng(4), 20_000)
    vectors = create_small_df(
        spark, enumerate(points.tolist()), "vec_id long, vector array<long>"
    )
    actual = DualTreeSearch(5, False, leaf_size=8, tree_rows=200).top_k(
        vectors.filter("vec_id < 2000"), vectors
    )
    expected = np.argsort(-(points[:2000] * 1.0 @ points.T), kind="stable")[:, :5]
    assert [row.vec_id for row in sorted(actual.collect())] == expected.ravel().tolist()
    assert sum(pair_fractions) < 0.4


def test_handles_fewer_than_k_rows_and_empty_inputs(spark):
    vectors = quantise(
        create_small_df(spark, [(1, [1.0]), (2, [-0.01])], EMBEDDINGS_SCHEMA)
    )
    assert sorted_rows(DualTreeSearch().top_k(vectors, vectors)) == [
        (1, 1, 2, -64),
        (2, 1, 1, -64),
    ]
    assert DualTreeSearch().top_k(vectors, vectors.limit(0)).collect() == []
    assert DualTreeSearch().top_k(vectors.limit(0), vectors).collect() == []


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries_sql.NEAREST_VECTORS,
        sample_dir,
    )
