import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries, transducer
from tillroll.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from tillroll.llm.pieces import PieceTokenizer
from tillroll.session import create_small_df


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return (tokenizer_dir / "piece_bpe_32k.model").read_bytes()


def field(field_number, payload):
    return bytes([field_number * 8 + 2, len(payload)]) + payload


def make_random_model(rng, is_bpe, adds_prefix, collapses_whitespace, n_bytes=256):
    """Build a serialised SentencePiece model with random pieces, some of which cross word boundaries."""
    texts = sorted(
        {"".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(60)}
        | {*"ab▁"}
    )
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *[(f"<0x{byte:02X}>", 0, BYTE) for byte in range(n_bytes)],
    ]
    pieces += [
        (text, -rng.randint(1, 20 if is_bpe else 20_000) / 1024, NORMAL)
        for text in texts
    ]
    encoded = [
        field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        for text, score, kind in pieces
    ]
    trainer_spec = bytes([24, 1 + is_bpe, 0x98, 2, n_bytes > 0])
    normaliser_spec = bytes([24, adds_prefix, 32, collapses_whitespace])
    return b"".join(
        [
            *[field(1, piece) for piece in encoded],
            field(2, trainer_spec),
            field(3, normaliser_spec),
        ]
    )


def assert_matches_sentencepiece(model_proto, texts):
    encoder = transducer.Encoder(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text in texts:
        assert np.frombuffer(
            encoder.encode(text), np.int32
        ).tolist() == reference.encode(text), text


@pytest.mark.parametrize("remembered_arcs", [50, 1_000_000])
def test_shortest_path_encoding_matches_sentencepiece_bpe(
    model_file, monkeypatch, remembered_arcs
):
    monkeypatch.setattr(transducer, "_REMEMBERED_ARCS", remembered_arcs)
    rng = random.Random(1)
    fragments = [
        piece.text.replace("▁", " ") for piece in PieceModel.parse(model_file).pieces
    ]
    fragments += [
        " ",
        "   ",
        " " * 19,
        "\n",
        "\t",
        "▁",
        "\U0001f9ff",
        "\0",
        "aa",
        "--",
        "=",
    ] * 800
    assert_matches_sentencepiece(
        model_file, ["".join(rng.choices(fragments, k=n % 15)) for n in range(1500)]
    )


@pytest.mark.parametrize("is_bpe", [False, True])
@pytest.mark.parametrize(
    ("adds_prefix", "squeezes_spaces"), [(True, True), (False, True), (False, False)]
)
def test_matches_sentencepiece_across_model_types_and_normalisers(
    is_bpe, adds_prefix, squeezes_spaces
):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabbc  é", k=n % 25)) for n in range(500)]
    assert_matches_sentencepiece(
        make_random_model(rng, is_bpe, adds_prefix, squeezes_spaces), texts
    )


@pytest.mark.parametrize("is_bpe", [False, True])
def test_merges_consecutive_unknown_characters_without_byte_fallback(is_bpe):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aabbc  éü▁", k=n % 25)) for n in range(500)]
    assert_matches_sentencepiece(
        make_random_model(rng, is_bpe, True, True, n_bytes=0), texts
    )


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_applies_model_normalisation_rules(model_file, rules, squeezes_spaces):
    normaliser = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes_spaces,
    )
    rng = random.Random(6)
    fragments = [
        *"  eAßﬁ①㍿Ａｶﾞ▁´\u0301\u0323\u1100\u1161\u11a8\xa0\u3000\u200b\ufdfa\t\n\0\1\U0001d400",
        "The",
        " word",
    ]
    texts = fragments + ["".join(rng.choices(fragments, k=n % 12)) for n in range(1500)]
    assert_matches_sentencepiece(
        model_file + normaliser.serialized_model_proto(), texts
    )


def test_decoding_random_ids_matches_sentencepiece(model_file):
    rng = random.Random(7)
    ids = [0, 1, 2, 3 + ord(" "), 3 + ord("a")] * 10 + rng.sample(
        range(259, 32_000), 100
    )
    id_sequences = [rng.choices(ids, k=n % 6) for n in range(1000)]
    decoded = transducer.Decoder(PieceModel.parse(model_file)).decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == list(
        map(SentencePieceProcessor(model_proto=model_file).decode, id_sequences)
    )


def test_rejects_model_with_incomplete_byte_fallback():
    with pytest.raises(ValueError, match="incomplete byte fallback"):
        PieceModel.parse(
            make_random_model(random.Random(3), True, True, True, n_bytes=100)
        )


def test_round_trips_edge_case_and_long_texts(spark, model_file):
    rows = [
        *EDGE_CASE_TEXTS,
        (9, generate_text(random.Random(4), 50_000, "cc")),
        (10, "ab" * 200_000),
        (11, "<s> <0x41>"),
    ]
    tokenizer = PieceTokenizer(spark)
    reference = SentencePieceProcessor(model_proto=model_file)
    encoded = tokenizer.with_piece_ids(
        with_conflicting_columns(documents(spark, [*rows, (12, "a▁b")]))
    )
    actual = tokenizer.with_text(encoded.drop("text")).select(
        "doc_id", "text", "piece_ids", "round_trip"
    )
    expected = [
        (doc_id, text or "", reference.encode(text or ""), doc_id != 12)
        for doc_id, text in [*rows, (12, "a b")]
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert tokenizer.with_piece_ids(documents(spark, [])).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, model_file):
    id_sequences = [None, [], [1, 2], [0], [None, -4, 10**6], [3 + 0xFF]]
    decoded = PieceTokenizer(spark).with_text(
        create_small_df(spark, enumerate(id_sequences), "n int, piece_ids array<int>")
    )
    expected = [None, "", "", " ⁇ ", " ⁇  ⁇  ⁇ ", "�"]
    assert [row.text for row in decoded.orderBy("n").collect()] == expected


def test_query_matches_sentencepiece(spark, sample_dir, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    docs = queries.read_documents(spark, sample_dir)
    rows = queries.piece_encodings(spark, sample_dir).join(docs, "doc_id").collect()
    assert rows and all(
        row.round_trip and row.piece_ids == reference.encode(row.text) for row in rows
    )
