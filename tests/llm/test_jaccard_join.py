import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tillroll.llm import jaccard_join, queries, queries_sql
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.session import create_small_df


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def build_shingle_graph(rows, n, threshold_pct):
    tokenized = [tokenize_words(text) for _, text in rows]
    shingles = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}
        for words in tokenized
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return shingles, edges


def brute_force_near_duplicates(rows, n, threshold_pct):
    shingles, edges = build_shingle_graph(rows, n, threshold_pct)
    return [
        (
            rows[index][0],
            len(shingles[index]),
            min({rows[member][0] for member in component} - {None}, default=None),
        )
        for index, component in brute_force_components(range(len(rows)), edges).items()
    ]


def make_near_duplicate_corpus(seed):
    """Generate near-duplicate chains and clusters above and below the threshold, plus texts that are mostly boilerplate."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [mutate_text(rng, base_text, rng.randint(1, 4)) for _ in range(150)] + [
        boilerplate
    ] * 30
    texts += [
        f"{generate_text(rng, rng.randrange(9))} {boilerplate} {generate_text(rng, rng.randrange(9))}"
        for _ in range(60)
    ]
    for _ in range(6):
        texts.append(generate_text(rng, rng.randint(40, 200)))
        for _ in range(15):
            texts.append(mutate_text(rng, texts[-1], rng.randint(1, 3)))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)] + [
        long_text,
        mutate_text(rng, long_text, 200),
    ]
    rng.shuffle(texts)
    return EDGE_CASE_TEXTS + list(enumerate(texts, 100))


def assert_matches_brute_force(spark, join, rows):
    actual = join.components(
        with_conflicting_columns(documents(spark, rows, 3))
    ).select("doc_id", "n_shingles", "component_id")
    assert sorted_rows(actual) == sorted_rows(
        brute_force_near_duplicates(rows, join.n, join.threshold_pct)
    )


def test_matches_brute_force(spark):
    assert_matches_brute_force(
        spark, JaccardJoin(n=4, threshold_pct=85), make_near_duplicate_corpus(1)
    )


def test_matches_brute_force_with_small_tiles_and_several_rounds(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_PARTNER_GROWTH", 3)
    assert_matches_brute_force(
        spark,
        JaccardJoin(fragments=7, tile_members=8, bucket_words=9000),
        make_near_duplicate_corpus(2),
    )


@pytest.mark.parametrize(
    "rows", [make_near_duplicate_corpus(5), []], ids=["tangled", "empty"]
)
def test_similar_pairs_lists_edges_between_distinct_sets_and_counts_all_edges(
    spark, rows
):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingles, edges = build_shingle_graph(rows, 5, 80)
    canonical = [
        shingles.index(shingle_set) if shingle_set else index
        for index, shingle_set in enumerate(shingles)
    ]
    degrees = Counter(index for edge in edges for index in edge)
    canonical_edges = {
        tuple(sorted([canonical[a], canonical[b]]))
        for a, b in edges
        if canonical[a] != canonical[b]
    }

    actual = JaccardJoin(tile_members=16).similar_pairs(
        with_conflicting_columns(documents(spark, rows, 3))
    )
    assert sorted_rows(actual.pairs) == sorted_rows(
        [
            (
                rows[a][0],
                rows[b][0],
                len(shingles[a] & shingles[b]),
                len(shingles[a] | shingles[b]),
            )
            for a, b in canonical_edges
        ]
    )
    assert sorted_rows(actual.members) == sorted_rows(
        [
            (doc_id, rows[canonical[index]][0], degrees[index])
            for index, (doc_id, _) in enumerate(rows)
        ]
    )


def test_skips_pairwise_comparison_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(4)
    tile_counts = []
    original_tiles = jaccard_join._tiles
    base_text = generate_text(rng, 300)
    boilerplate = generate_text(rng, 88)
    texts = [mutate_text(rng, base_text, 1) for _ in range(2000)]
    texts += [f"{boilerplate} {generate_text(rng, 18, 'bb')}" for _ in range(2000)]

    def spy_on_tiles(*tables):
        tile_counts.append((result := original_tiles(*tables)).count())
        return result

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    actual = (
        JaccardJoin(tile_members=16)
        .components(documents(spark, list(enumerate(texts))))
        .collect()
    )
    assert sorted(row.component_id for row in actual) == [0] * 2000 + list(
        range(2000, 4000)
    )
    assert tile_counts == [0]


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:17])),
        (1, " ".join(words[4:])),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[1]]))
    deduplicated = JaccardJoin(n=1, threshold_pct=85).drop_near_copies(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2, 4, 5]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_tables_without_words(spark, rows):
    assert_matches_brute_force(spark, JaccardJoin(), rows)


def test_connected_components_with_long_path_and_high_degree_node(spark):
    path = random.Random(3).sample(range(1000, 1040), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(500, n) for n in range(300)],
        (2000, 2001),
        (2001, 2000),
        (7, 7),
    ]
    nodes = {node for edge in edges for node in edge}
    roots = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    assert len(roots) == len(nodes) - 3 and len({row.root for row in roots}) == 3
    assert brute_force_components(nodes, roots) == brute_force_components(nodes, edges)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries_sql.NEAR_DUPLICATES,
        sample_dir,
    )
