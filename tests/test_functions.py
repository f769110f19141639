import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from tests.shops import parse_date
from tillroll.features.layout import sanitize_name, deduplicate_names
from tillroll.functions.categories import (
    age_group,
    normalize_category,
    to_binary_flag,
    collapse_unlisted,
    one_hot,
)
from tillroll.functions.dates import epoch_seconds, month_label, parse_day
from tillroll.functions.draws import seeded_randint, seeded_hash
from tillroll.functions.keys import format_article_id, compact_key
from tillroll.functions.numbers import finite_or_null, round_half_away
from tillroll.functions.prices import discount_band, apply_discount, price_cents
from tillroll.models.metrics import log_loss
from tillroll.session import create_small_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on a list of values loaded as column ``x``."""

    def evaluate(expression, data_type, values):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_compact_key_parses_twos_complement(apply):
    suffixes = [
        "00000000000000ff",
        "7fffffffffffffff",
        "8000000000000000",
        "FFFFffffffffffff",
    ]
    assert apply(
        compact_key("x"), "string", ["zz" + suffix for suffix in suffixes]
    ) == [255, 2**63 - 1, -(2**63), -1]


def test_compact_key_is_null_for_malformed_ids(apply):
    ids = [
        "f" * 15,
        "f" * 16 + "\n",
        "-" + "1" * 15,
        "f" * 15 + "g",
        "\u0661" * 16,
        None,
    ]
    assert apply(compact_key("x"), "string", ids) == [None] * len(ids)


def test_format_article_id_does_not_truncate(apply):
    assert apply(format_article_id("x"), "bigint", [7, 123456789, 2**40]) == [
        "07",
        "0123456789",
        f"0{2**40}",
    ]


def test_age_groups_are_right_inclusive(apply):
    ages = [16.0, 16.5, 20.0, 20.5, 70.0, 71.0, math.inf, math.nan, None]
    expected = [None, "16-20", "16-20", "20-30", "60-70", "70+", None, None, None]
    assert apply(age_group("x"), "double", ages) == expected
    assert apply(age_group("x", include_lowest=True), "double", [15.0, 16.0]) == [
        None,
        "16-20",
    ]


def test_category_normalization_and_encoding(apply):
    assert apply(
        to_binary_flag("x"), "double", [None, math.nan, -0.0, 1.0, -math.inf]
    ) == [0, 0, 0, 1, 1]
    normalized = normalize_category("x", "None", {"NONE": "None"})
    assert apply(normalized, "string", [None, "NONE", "none", ""]) == [
        "None",
        "None",
        "none",
        "",
    ]
    assert apply(collapse_unlisted("x", ["a"]), "string", ["a", "A", None]) == [
        "a",
        "other",
        None,
    ]
    assert apply(array(one_hot("x", ["a", "b"])), "string", ["b", "c", None]) == [
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_parse_day_accepts_only_valid_iso_dates(apply):
    date_strings = [
        "2020-02-29",
        "2019-02-29",
        "2020-2-9",
        "2020-02-29 ",
        "2020-02-29\n",
        "0000-01-01",
        "2020",
    ]
    assert (
        apply(parse_day("x"), "string", date_strings)
        == [parse_date("2020-02-29")] + [None] * 6
    )


def test_date_expressions_are_time_zone_independent(apply):
    dates = [parse_date("1970-01-02"), parse_date("2040-01-01")]
    assert apply(epoch_seconds("x"), "date", dates) == [86_400, 2_208_988_800]
    assert apply(month_label("x"), "date", dates) == ["1970-01", "2040-01"]


def test_round_half_away_matches_decimal_rounding(apply):
    values = [0.5, -0.5, 1.5, 2.5, -2.5, 0.49999999999999994, 2.0**52 + 1, 1234.4999]
    expected = [float(Decimal(value).quantize(1, ROUND_HALF_UP)) for value in values]
    assert apply(round_half_away("x"), "double", values) == expected


def test_invalid_prices_become_null(apply):
    assert apply(
        finite_or_null("x"), "double", [math.nan, math.inf, -math.inf, 1.5]
    ) == [None, None, None, 1.5]
    assert apply(price_cents("x"), "double", [19.99 / 590, math.nan, 1e300]) == [
        1999,
        None,
        None,
    ]


def test_discount_arithmetic_is_exact(apply):
    list_prices = [1, 10, 1999, 2**62 + 30]
    expected = [
        math.floor(Fraction(cents * 95, 100) + Fraction(1, 2)) for cents in list_prices
    ]
    assert apply(apply_discount("x", 5), "bigint", list_prices) == expected
    assert apply(discount_band("x", lit(1000)), "bigint", [1000, 976, 975, 26, 25]) == [
        0,
        0,
        5,
        95,
        100,
    ]


def test_log_loss_stays_finite(apply):
    assert apply(log_loss("x", lit(1)), "double", [0.0, 1e4, -1e4]) == pytest.approx(
        [math.log(2), 0, 1e4]
    )


def test_seeded_hash_distinguishes_null_positions(spark):
    df = create_small_df(spark, [(None, 1), (1, None)], "a int, b int")
    assert df.select(seeded_hash(1, "test", "a", "b")).distinct().count() == 2


def test_seeded_randint_is_uniform(spark):
    counts = dict(
        spark.range(30_000)
        .groupBy(seeded_randint(3, 1, "test", "id"))
        .count()
        .collect()
    )
    assert counts == pytest.approx({1: 10_000, 2: 10_000, 3: 10_000}, rel=0.04)


def test_sanitize_name_keeps_only_ascii_word_characters():
    assert sanitize_name("status_N/A \u00e9-1") == "status_NA1"


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(["a", "A", "a_2", "A_2", "a_3", "a_2_2", "b"])))
def test_deduplicate_names_changes_only_colliding_names(names):
    result = deduplicate_names(names)
    lowercase_names = [name.lower() for name in names]
    assert len({name.lower() for name in result}) == len(names)
    for before, after in zip(names, result, strict=True):
        assert (
            after == before
            if lowercase_names.count(before.lower()) == 1
            else after.startswith(before)
        )
