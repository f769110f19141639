"""All credentials in these tests are fake."""

import hashlib
import random
import string

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.secret_scan import (
    MIN_NOVELTY,
    SecretScanner,
    build_identifier_dictionary,
    mask_secrets,
    with_secrets,
)

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def random_key(rng, length):
    return "x7" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=length - 2)
    )


def spans(spark, texts):
    rows = (
        with_secrets(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_fixed_patterns_enforce_minimum_lengths(spark):
    expected = {
        f'\U0001f600 TOKEN" = "{HEX_SECRET}"': [
            ("assign", f'TOKEN" = "{HEX_SECRET}'),
            ("hex", HEX_SECRET),
        ],
        "api_key:abcdef passwd=abcde": [("assign", "api_key:abcdef")],
        f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}": [("access", FAKE_ACCESS_KEY)],
        f"{HEX_SECRET[:24]} {HEX_SECRET[:23]} {HEX_SECRET.upper()}": [
            ("hex", HEX_SECRET[:24])
        ],
        "to\u212aen=abcdefg \u017fecret=abcdefg": [],
        "token=token :abcdefg": [],
    }
    assert spans(spark, list(expected)) == list(expected.values())


def test_random_strings_are_reported_only_in_a_sensitive_context(spark):
    rng = random.Random(2)
    keys = [random_key(rng, rng.randint(16, 60)) for _ in range(60)]
    templates = [
        "Authorization: Bearer {}",
        "the signing key is {} for now",
        "postgres://app:{}@db.example/main",
    ]
    texts = [
        f"{generate_text(rng, 80)}\n{templates[n % 3].format(key)}\n{generate_text(rng, 80)}"
        for n, key in enumerate(keys)
    ]
    actual = spans(
        spark,
        [
            *texts,
            f"commit {keys[0]}",
            f"see ghp_{keys[1]}",
            f"key {keys[2]} and again {keys[2]}",
        ],
    )
    assert actual[:60] == [[("novel", key)] for key in keys]
    assert (
        actual[60] == []
        and actual[61] == [("novel", f"ghp_{keys[1]}")]
        and ("novel", keys[2]) in actual[62]
    )


def test_sensitive_context_extends_across_newlines_and_adjacent_segments(spark):
    # These keys and tokens are fake.
    rng = random.Random(6)
    lines = [random_key(rng, 64) for _ in range(30)]
    key = random_key(rng, 43)
    jwt_segments = [f"eyJ{random_key(rng, 33)}", f"eyJ{random_key(rng, 90)}", key]
    pem_header = "-----BEGIN PRIVATE KEY-----"
    pem_footer = "-----END PRIVATE KEY-----"
    expected = {
        "\n".join([pem_header, *lines, "q7Zw==", pem_footer]): [
            *lines[:-1],
            f"{lines[-1]}\nq7Zw==",
        ],
        "\r\n".join(
            [
                pem_header,
                "Proc-Type: 4,ENCRYPTED",
                "Comment: made up",
                "",
                *lines,
                pem_footer,
            ]
        ): lines,
        f"api_key:\n\n  '{key}'": [key],
        f"- name: API_KEY\n  value: {key}": [key],
        f"Bearer {'.'.join(jwt_segments)}": jwt_segments,
        f"see {jwt_segments[0]}.e30.{key}": [jwt_segments[0], key],
        f"the password {generate_text(rng, 200)} is {key}": [key],
        f"postgres://{'u' * 60}:{key}@db.example": [key],
        f"api_key:\n{key}\nfixed in commit {lines[0]}": [key],
    }
    assert spans(spark, list(expected)) == [
        [("novel", part) for part in parts] for parts in expected.values()
    ]


def test_identifier_dictionary_excludes_multiline_keys(spark):
    # This key is fake.
    docs = documents(spark, [(1, "key:\nx7Qzmwvplkd9R2t\nx7Hjqxbnrsy4T8w")])
    assert build_identifier_dictionary(docs) == build_identifier_dictionary(
        docs.limit(0)
    )


def test_ignores_compressible_identifiers_and_placeholders(spark):
    texts = [
        "auth = getDefaultCredentialsProvider()",
        "Bearer YourAccessTokenHere",
        "key a1a1a1a1a1a1a1a1a1a1a1",
        "class QuokkaZyxwvuBlorp: pass\nclass Frobnic8Wug: pass\nauth(QuokkaZyxwvuBlorpFrobnic8Wug)",
    ]
    assert spans(spark, texts) == [[]] * 4
    assert spans(spark, ["auth(QuokkaZyxwvuBlorpFrobnic8Wug)"]) != [[]]


def test_dictionary_learns_corpus_identifiers_but_not_keys(spark):
    leaked_key = random_key(random.Random(3), 30)
    identifier_text = "key ZorblaxQuuxifyGrommet"
    docs = documents(
        spark, [(n, f"Zorblax Quuxify Grommet key {leaked_key}") for n in range(20)]
    )
    trained, untrained = (
        SecretScanner(build_identifier_dictionary(corpus), MIN_NOVELTY)
        for corpus in (docs, docs.limit(0))
    )
    assert untrained.scan(identifier_text) and not trained.scan(identifier_text)
    assert trained.scan(f"key {leaked_key}")


def test_masking_replaces_only_secrets_even_at_large_offsets(spark):
    long_text = generate_text(random.Random(4), 200_000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                (9, f"{long_text} é token={HEX_SECRET} {FAKE_ACCESS_KEY}."),
            ],
        )
    )
    masked = mask_secrets(docs)
    assert masked.dtypes == docs.dtypes
    assert sorted_rows(masked.select("doc_id", "text")) == sorted_rows(
        [*EDGE_CASE_TEXTS, (9, f"{long_text} é [SECRET] [SECRET].")]
    )
    assert sorted(len(row.secrets) for row in with_secrets(docs).collect()) == [
        0
    ] * len(EDGE_CASE_TEXTS) + [3]


def test_empty_table(spark):
    assert with_secrets(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_fixed_pattern_spans(spark, tmp_path):
    text = f"é secret={HEX_SECRET}\nbearer {random_key(random.Random(5), 20)}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2:41,hex:9:41"
    assert sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},novel:49:69",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
