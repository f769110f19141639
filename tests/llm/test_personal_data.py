"""All addresses and numbers in these tests are synthetic."""

import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.edits import spans_to_edits, apply_text_edits
from tillroll.llm.personal_data import (
    PLACEHOLDER,
    find_mentions,
    mask_personal_data,
    with_personal_data,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_seed_spans(row):
    return [
        (span.kind, span.start, span.end)
        for span in row.personal_data
        if span.kind in REFERENCE_RULES
    ]


def test_seed_spans_match_reference_regexes_on_random_text(spark, as_if_large):
    rng = random.Random(1)
    fragments = (
        "a@b.c 1 25 007 256 . . - + @ _ é \U0001f600 ( ) 10.0.0.1 4111111111111111 +49301234567".split()
        + [" "] * 3
    )
    rows = EDGE_CASE_TEXTS + [
        (n % 400, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(600)
    ]
    rows += rows[-20:]
    actual = with_personal_data(
        with_conflicting_columns(documents(spark, rows)), rounds=1
    ).collect()
    expected = [(doc_id, text, brute_force_spans(text)) for doc_id, text in rows]
    assert sorted_rows(
        [(row.doc_id, row.text, get_seed_spans(row)) for row in actual]
    ) == sorted_rows(expected)
    assert {row["kind"] for row in actual} == {"extra"}


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    prefixes = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "b." * 150_000,
        "1.1.1.1 x " * 30_000,
    ]
    docs = documents(
        spark, [(n, f"{prefix}; me@host.example") for n, prefix in enumerate(prefixes)]
    )
    actual = with_personal_data(docs).orderBy("doc_id").collect()
    assert [get_seed_spans(row)[-1] for row in actual] == [
        ("email", 300_002, 300_017)
    ] * 5
    assert [len(get_seed_spans(row)) for row in actual] == [1, 1, 1, 1, 30_001]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    texts = [f"Please ring +44 20 7946 {n:04d} today" for n in range(400)]
    texts += [
        f"please ring 020 7946 {n:04d} today. My landline 020 7946 {n:04d} works"
        for n in range(25)
    ]
    texts += [
        "My landline 0117 496 0001 works",
        "Also 0117 496 0001.",
        "Invoice 2024-0001-77 paid",
    ]
    # A single distinct seed is not enough to accept a pattern, however often it is duplicated.
    texts += ["Order +44 20 7946 0000 sent"] * 50 + ["Order 5500-1234 sent"]
    docs = documents(spark, list(enumerate(texts)))

    def discover_identifiers(rounds):
        rows = with_personal_data(docs, rounds).collect()
        spans = [
            (row, span)
            for row in rows
            for span in row.personal_data
            if span.confidence < 1
        ]
        assert {span.kind for _, span in spans} == {"contextual_phone"}
        return sorted(row.text[span.start : span.end] for row, span in spans)

    first_round = sorted([f"020 7946 {n:04d}" for n in range(25)] * 2)
    assert discover_identifiers(1) == first_round
    assert discover_identifiers(2) == ["0117 496 0001"] * 2 + first_round


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "é",
        "\U0001f600",
        "\n",
        " ",
        " word ",
        "10.0.0.1",
        "4111111111111111",
        "+49301234567",
    ]
    rows = EDGE_CASE_TEXTS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(0, 600, 7)
    ]
    rows += [
        (1000, "a@b.c"),
        (1001, f"{' ' * 507}a@b.c"),
        (1002, "1.1.1.1 é " * 30_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    masked = mask_personal_data(docs, rounds=0)
    assert masked.dtypes == docs.dtypes
    expected = [
        (
            doc_id,
            text
            and apply_text_edits(
                text,
                spans_to_edits(
                    [span[1:] for span in brute_force_spans(text)], PLACEHOLDER
                ),
            ),
            "extra",
        )
        for doc_id, text in rows
    ]
    assert sorted_rows(masked.select("doc_id", "text", "personal_data")) == sorted_rows(
        expected
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    docs = documents(spark, [])
    assert (
        with_personal_data(docs).collect() == [] == mask_personal_data(docs).collect()
    )
    plan = (
        find_mentions(documents(spark, EDGE_CASE_TEXTS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_query_matches_reference_spans_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    report = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = brute_force_spans(texts[row.doc_id])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
