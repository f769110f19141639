import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tillroll.llm import queries
from tillroll.llm.packing import (
    OpenBins,
    pack_items,
    pack_documents,
    build_training_sequences,
)
from tillroll.session import create_small_df

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster string"
ENCODED_SCHEMA = "doc_id long, text string, source string, ids array<int>"


def eligible_bin_residuals(bins, chunk, capacity, max_per_source):
    """Return the remaining capacity of each bin that can accept the chunk."""
    size, source, cluster = chunk
    return {
        bin_id: capacity - sum(item[0] for item in items)
        for bin_id, items in bins.items()
        if sum(item[0] for item in items) + size <= capacity
        and not (source and sum(item[1] == source for item in items) >= max_per_source)
        and not (cluster and any(item[2] == cluster for item in items))
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), *[st.sampled_from([0, 1, 2, 4])] * 2), max_size=60
    ),
    st.integers(1, 3),
)
def test_assigns_each_chunk_to_best_fit_eligible_bin(chunks, max_per_source):
    open_bins = OpenBins(12, max_per_source)
    bins = defaultdict(list)
    for chunk in chunks:
        residuals = eligible_bin_residuals(bins, chunk, 12, max_per_source)
        bin_id, offset = open_bins.place(*chunk)
        assert (
            residuals[bin_id] == min(residuals.values()) == 12 - offset
            if residuals
            else (bin_id, offset) == (len(bins), 0)
        )
        bins[bin_id].append(chunk)


def assert_valid_packing(packed, capacity, max_per_source):
    bins = defaultdict(list)
    for row in sorted(packed, key=lambda row: (row.bin_offset, row.n_tokens)):
        assert (
            row.bin_offset
            == sum(item.n_tokens for item in bins[row.bin_id])
            <= capacity - row.n_tokens
        )
        bins[row.bin_id].append(row)
    for rows in bins.values():
        assert (
            max(Counter(row.source for row in rows if row.source).values(), default=0)
            <= max_per_source
        )
        assert (
            max(Counter(row.cluster for row in rows if row.cluster).values(), default=0)
            <= 1
        )
    return len(bins)


def test_sharded_packing_is_complete_efficient_and_order_independent(spark):
    rng = random.Random(1)
    sources = ["hot"] * 4 + list("abcdefg") + [None]
    rows = [
        (
            n,
            int(rng.lognormvariate(3.5, 0.9)),
            rng.choice(sources),
            f"c{rng.randrange(900)}",
        )
        for n in range(3000)
    ]
    rows += [(None, None, None, None), (1, -5, "a", None), *[(7, 20, "a", "same")] * 40]
    packed = pack_items(
        create_small_df(spark, rows, ITEMS_SCHEMA), 128, 2, shard_pieces=1000
    ).collect()
    packed_tokens = Counter()
    expected_tokens = Counter()
    for row in packed:
        packed_tokens.update(
            (row.doc_id, row.token_start + offset) for offset in range(row.n_tokens)
        )
    for doc_id, n_tokens, _, _ in rows:
        expected_tokens.update((doc_id, offset) for offset in range(n_tokens or 0))
    assert (
        packed_tokens == expected_tokens
        and len({row.bin_id >> 32 for row in packed}) == 4
    )
    packed_single_shard = pack_items(
        create_small_df(spark, rows, ITEMS_SCHEMA), 128, 2
    ).collect()
    assert assert_valid_packing(packed, 128, 2) < 1.01 * assert_valid_packing(
        packed_single_shard, 128, 2
    )
    packed_default_limit = pack_items(
        create_small_df(spark, rows, ITEMS_SCHEMA), 128, shard_pieces=1000
    ).collect()
    assert (
        packed_tokens.total()
        / (128 * assert_valid_packing(packed_default_limit, 128, 4))
        > 0.97
    )
    assert sorted_rows(
        pack_items(
            create_small_df(spark, rows[::-1], ITEMS_SCHEMA).repartition(3),
            128,
            2,
            1000,
        )
    ) == sorted_rows(packed)


def test_merges_partially_filled_bins_across_shards(spark):
    items = create_small_df(
        spark, [(n, 1, None, None) for n in range(1600)], ITEMS_SCHEMA
    )
    packed = pack_items(items, capacity=16, shard_pieces=50).collect()
    assert sorted(row.doc_id for row in packed) == list(range(1600))
    assert assert_valid_packing(packed, 16, 4) == 100


def test_packs_all_edge_case_documents_and_separates_duplicates(spark):
    rows = [*EDGE_CASE_TEXTS, (9, generate_text(random.Random(2), 50_000))]
    packed = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    ).collect()
    assert_valid_packing(packed, 64, 4)
    assert sum(row.n_tokens for row in packed) == sum(
        len(tokenize_words(text)) + 1 for _, text in rows
    )
    assert len({row.bin_id for row in packed if row.doc_id in (4, 5)}) == 3


def test_custom_cluster_column_assigns_members_to_separate_bins(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(12)]).selectExpr(
        "*", "doc_id % 4 AS component_id"
    )
    assert (
        assert_valid_packing(
            pack_documents(docs, cluster="component_id").collect(), 2048, 4
        )
        == 3
    )


def test_query_separates_near_and_exact_duplicates(spark, tmp_path):
    text = generate_text(random.Random(4), 100, "cc")
    near_duplicates = [
        (doc_id, f"{text} ending{n}") for n, doc_id in enumerate([1, 2, 2, None])
    ]
    rows = [
        *near_duplicates,
        (3, near_duplicates[1][1].upper()),
        (4, f"{text} other".upper()),
        (5, ""),
        (6, None),
        (None, "a"),
        (None, "b"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert len(packed) == len(rows) and assert_valid_packing(packed, 2048, 4) == 6
    assert sorted(Counter(row.cluster for row in packed).values()) == [1, 1, 2, 6]


def test_sequences_contain_each_token_once_and_record_provenance(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (
            n,
            f"t{n % 150}",
            rng.choice("aab"),
            rng.choices(range(1, 99), k=rng.randrange(70)),
        )
        for n in range(200)
    ]
    rows += [
        (None, None, None, None),
        (None, "", "a", [5]),
        (7, "x", "b", [9] * 31),
        (8, "y", "b", [3] * 5000),
    ]
    rows += [rows[0]] * 30
    sequences = build_training_sequences(
        with_conflicting_columns(create_small_df(spark, rows, ENCODED_SCHEMA)),
        "ids",
        0,
        capacity=32,
    ).collect()
    actual = []
    for _, input_ids, segments in sequences:
        assert len(input_ids) == sum(segment.n_tokens for segment in segments) <= 32
        actual += [
            (doc_id, start, input_ids[offset : offset + length])
            for offset, length, doc_id, start in segments
        ]
    docs_with_eos = [(doc_id, [*(ids or []), 0]) for doc_id, _, _, ids in rows]
    expected = [
        (doc_id, start, ids[start : start + 32])
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), 32)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    assert (
        build_training_sequences(
            create_small_df(spark, [], ENCODED_SCHEMA), "ids", 0
        ).collect()
        == []
    )
